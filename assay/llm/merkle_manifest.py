"""A Merkle manifest of a dataset, and proofs that single rows belong to it.

Each group of rows is a binary tree of SHA-256 digests, and the groups' roots are the leaves of one tree
above them. The manifest is a table of all nodes, built in blocks of consecutive nodes, several levels at
a time. Proofs are made for many rows at once: each block of rows works out the smallest set of nodes that
it can't derive from its own rows, fetches each of them once, derives the nodes that its proofs share and
writes out every row's own proof.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from assay.llm.stored import stored

#: A task works on blocks of 2 ** BLOCK_LEVELS consecutive nodes.
BLOCK_LEVELS = 11
#: The tree above the groups' trees, which are counted from 0.
TOP = -1

_NODES = pa.schema([("tree", pa.int64()), ("level", pa.int32()), ("at", pa.int64()), ("digest", pa.string())])
_NODE = "tree long, level int, at long, digest string"
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def row_digest(*fields: Column) -> Column:
    """The digest of a row: each field's UTF-8 byte count, a colon and its value as text, or ``-`` for a null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def height(leaves: int) -> int:
    """The levels above the leaves of a tree."""
    return max(leaves - 1, 0).bit_length()


def _parent(*children: str) -> str:
    return sha256("".join(children).encode()).hexdigest()


def missing_nodes(positions: Iterable[int], leaves: int) -> list[tuple[int, int]]:
    """Level and place of the fewest nodes that, with the leaves at ``positions``, give the tree's root."""
    held, missing = set(positions), []
    for level in range(height(leaves)):
        last = (leaves - 1) >> level
        missing += [(level, at ^ 1) for at in sorted(held) if at ^ 1 not in held and at ^ 1 <= last]
        held = {at >> 1 for at in held}
    return missing


def _climb(held: dict[int, str], fetched: dict[tuple[int, int], str], leaves: int) -> list[dict[int, str]]:
    """Per level, from the leaves to the root, the nodes held or fetched and those derived from them."""
    levels = [held]
    for level in range(height(leaves)):
        nodes = levels[-1]
        nodes |= {at: digest for (of, at), digest in fetched.items() if of == level}
        levels.append({at: _parent(nodes[2 * at], nodes.get(2 * at + 1, "")) for at in {at >> 1 for at in nodes}})
    return levels


def _steps(levels: list[dict[int, str]], at: int) -> list[tuple[str, str]]:
    """The digests to the left and right of a leaf's path; a node without a sibling has two empty ones."""
    return [(nodes.get((at >> level) - 1, ""), "") if at >> level & 1 else ("", nodes.get((at >> level) + 1, ""))
            for level, nodes in enumerate(levels[:-1])]


def _numbered(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """The rows with ``at``, their place in their group's order, and ``leaves``, the group's size.

    Rows are sorted in ranges, whatever their groups, so no task sorts a whole group. Rows equal in
    ``order`` are divided by a number of their own.
    """
    tie = F.monotonically_increasing_id().alias("tie")
    ordered = stored(rows.select("*", tie).repartitionByRange(*groups, *order, "tie")
                     .sortWithinPartitions(*groups, *order, "tie").drop("tie")
                     .select("*", F.monotonically_increasing_id().alias("id")), "ordered")
    part = F.shiftright("id", 33)
    counts = ordered.groupBy(*groups, part.alias("part")).agg(F.count("*").alias("n"), F.min("id").alias("first"))
    line = Window.partitionBy(*groups)
    starts = stored(counts.select(*[F.col(g).alias(f"of {g}") for g in groups], "part", "first", F.sum("n").over(line).alias("leaves"),
                           (F.sum("n").over(line.orderBy("part")) - F.col("n")).alias("start")), "starts")
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"`of {g}`")) for g in groups], part == F.col("part"))
    return ordered.join(starts, same).select(*[F.col(f"`{c}`") for c in rows.columns], (F.col("id") - F.col("first") + F.col("start")).alias("at"), "leaves")


def _tree_nodes(leaves: DataFrame, block_levels: int) -> DataFrame:
    """All nodes, leaves included, of the trees whose leaves are given as ``tree``, ``at``, ``leaves`` and ``digest``."""
    def grow(block: pa.Table) -> pa.Table:
        tree, size, base = (block[name][0].as_py() for name in ("tree", "leaves", "level"))
        nodes = dict(zip(block["at"].to_pylist(), block["digest"].to_pylist()))
        made = []
        for level in range(base, min(base + block_levels, height(size))):
            nodes = {at: _parent(nodes[2 * at], nodes.get(2 * at + 1, "")) for at in sorted({at >> 1 for at in nodes})}
            made += [(tree, level + 1, at, digest, size) for at, digest in nodes.items()]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*made) if made else [[]] * 5, [*_NODES.types, pa.int64()])],
                                    names=[*_NODES.names, "leaves"])

    level, parts = leaves.select("tree", F.lit(0).alias("level"), "at", "digest", "leaves"), []
    parts.append(level)
    for base in range(0, 64, block_levels):
        unfinished = level.where(F.expr(f"level = {base} and shiftright(leaves - 1, level) > 0"))
        if base and unfinished.isEmpty():
            break
        level = stored(unfinished.withColumn("block", F.shiftright("at", block_levels)).groupBy("tree", "block")
                       .applyInArrow(grow, f"{_NODE}, leaves long"), "nodes")
        parts.append(level)
    return reduce(DataFrame.unionByName, parts)


@dataclass
class Manifest:
    """``leaves``: the rows kept, with ``leaf``, ``tree``, ``at`` and ``leaves`` (the tree's size); ``nodes``: every node.

    Tasks work on blocks of ``2 ** block_levels`` nodes.
    """

    leaves: DataFrame
    nodes: DataFrame
    trees: int
    block_levels: int


def build_manifest(rows: DataFrame, digest: Column, group: str, order: list[str], keep: list[str],
                   block_levels: int = BLOCK_LEVELS) -> Manifest:
    """The manifest of ``rows``: a tree per value of ``group``, null first, whose leaves ascend by ``order``.

    ``digest`` is a row's digest, as from ``row_digest``. Leaves that tie in ``order`` ascend by digest, and a repeated row is a
    leaf each time. An empty table has no nodes.
    """
    fields = [F.col(f"`{name}`") for name in keep]
    narrow = rows.select(F.struct(F.lit(0).alias("no column"), *fields).alias("row"), F.col(f"`{group}`").alias("group"),
                         *[F.col(f"`{name}`").alias(f"order {k}") for k, name in enumerate(order)], digest.alias("digest"))
    numbered = _numbered(narrow, ["group"], [*[f"order {k}" for k in range(len(order))], "digest"])
    # The groups' trees are counted in the groups' order.
    groups = stored(_numbered(numbered.where("at = 0").select("group"), [], ["group"])
                    .select(F.col("group").alias("of"), F.col("at").alias("tree"), F.col("leaves").alias("trees")), "trees")
    leaves = stored(numbered.join(groups, F.col("group").eqNullSafe(F.col("of")))
                    .select("row", "digest", "tree", "at", "leaves", "trees"), "leaves")
    trees = (leaves.agg(F.max("trees")).first()[0] or 0)
    lower = _tree_nodes(leaves, block_levels)
    roots = lower.where("shiftright(leaves - 1, level) = 0").select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"),
                                                                   F.lit(trees).cast("long").alias("leaves"), "digest")
    nodes = stored(lower.unionByName(_tree_nodes(roots, block_levels)).select("tree", "level", "at", "digest"), "manifest")
    return Manifest(leaves.select(*[F.col("row")[name].alias(name) for name in keep], F.col("digest").alias("leaf"), "tree", "at", "leaves"), nodes, trees, block_levels)


def prove(manifest: Manifest, rows: DataFrame | None = None) -> DataFrame:
    """The rows (default: all leaves; else some of them) with ``subroot``, ``root`` and ``proof``.

    ``proof`` has a step per level, first of the group's tree and then of the top one: the digests to the
    ``left`` and ``right`` of the row's path, of which one or, for a node without a sibling, both are empty.
    """
    rows = manifest.leaves if rows is None else rows
    trees = manifest.trees
    made = StructType([StructField("subroot", StringType()), StructField("root", StringType()),
                       StructField("proof", ArrayType(StructType([StructField("left", StringType()), StructField("right", StringType())])))])
    names = [*rows.columns, *made.names]

    def wanted(block: pa.Table) -> pa.Table:
        tree, number, size = (block[name][0].as_py() for name in ("tree", "block", "leaves"))
        found = [(tree, *node) for node in missing_nodes(block["at"].to_pylist(), size)]
        found += [(TOP, *node) for node in missing_nodes([tree], trees)]
        columns = [*zip(*[(tree, number, *node) for node in found])] or [[]] * 5
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["for tree", "for block", "tree", "level", "at"])

    def expand(block: pa.Table, fetched: pa.Table) -> pa.Table:
        tree, size = block["tree"][0].as_py(), block["leaves"][0].as_py()
        nodes: dict[int, dict[tuple[int, int], str]] = {tree: {}, TOP: {}}
        for of, level, at, digest in zip(*[fetched[name].to_pylist() for name in _NODES.names]):
            nodes[of][level, at] = digest
        places = block["at"].to_pylist()
        lower = _climb(dict(zip(places, block["leaf"].to_pylist())), nodes[tree], size)
        upper = _climb({tree: lower[-1][0]}, nodes[TOP], trees)
        above = _steps(upper, tree)
        steps = [step for at in places for step in [*_steps(lower, at), *above]]
        each = len(lower) + len(upper) - 2
        sides = [pa.array(side, pa.string()) for side in zip(*steps)] or [pa.array([], pa.string())] * 2
        proofs = pa.ListArray.from_arrays(pa.array([k * each for k in range(len(places) + 1)], pa.int32()), pa.StructArray.from_arrays(sides, fields=list(_STEP)))
        roots = [pa.array([root] * len(places), pa.string()) for root in (lower[-1][0], upper[-1][0])]
        return pa.Table.from_arrays([*block.drop_columns(["block"]).columns, *roots, proofs], names=names)

    blocks = rows.withColumn("block", F.shiftright("at", manifest.block_levels))
    asked = (blocks.select("tree", "block", "at", "leaves").groupBy("tree", "block")
             .applyInArrow(wanted, "`for tree` long, `for block` long, tree long, level long, at long"))
    fetched = asked.join(manifest.nodes, ["tree", "level", "at"]).select("for tree", "for block", "tree", F.col("level").cast("int"), "at", "digest")
    return blocks.groupBy("tree", "block").cogroup(fetched.groupBy("for tree", "for block")).applyInArrow(
        expand, StructType([*rows.schema.fields, *made.fields]))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; the leaf belongs to the dataset if it is the known root."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
