"""The dataset manifest against trees built one node at a time."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from assay.llm.merkle_manifest import build_manifest, folded, missing_nodes, prove, row_digest
from tests.llm.corpora import DOCUMENTS, documents


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_digest("".join(levels[-1][k:k + 2])) for k in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> str:
    return "".join("".join(nodes[(at >> k) ^ 1:((at >> k) ^ 1) + 1]) for k, nodes in enumerate(levels[:-1]))


def _expected(rows: list[tuple]) -> list[tuple]:
    """Leaf, subroot, root and joined siblings of each row (id, group, text)."""
    groups: dict = {}
    for row in rows:
        leaf = _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
        groups.setdefault(row[1], []).append((row[0] is not None, row[0], leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_levels([leaf for _, _, leaf in sorted(groups[name], key=lambda x: (x[0], x[1] or 0, x[2]))]) for name in names]
    top = _levels([tree[-1][0] for tree in trees])
    return sorted((leaf, tree[-1][0], top[-1][0], _siblings(tree, at) + _siblings(top, k))
                  for k, tree in enumerate(trees) for at, leaf in enumerate(tree[0]))


def _manifest(spark, rows: list[tuple], block_levels: int = 2):
    df = spark.createDataFrame(rows, "id long, group string, text string")
    return build_manifest(df, row_digest(*map(F.col, df.columns)), "group", ["id"], ["id", "text"], block_levels)


def _found(proofs) -> list[tuple]:
    joined = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return sorted(map(tuple, proofs.select("leaf", "subroot", "root", joined).collect()))


def test_every_proof_equals_that_of_a_plain_tree(spark):
    rng = random.Random(3)
    for sizes in ([1], [2], [1, 1], [7, 1, 37, 2], [3] * 9):
        rows = [(rng.choice([None, *range(50)]), None if not g else "é" * g, rng.choice([None, "", str(rng.random())]))
                for g, n in enumerate(sizes) for _ in range(n)]
        rows += rows[:2] * 3
        proofs = prove(_manifest(spark, rows))
        assert _found(proofs) == _expected(rows)
        assert proofs.where(folded(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()


def test_some_rows_alone_get_the_same_proofs(spark):
    rows = [(k, f"g{k % 3}", str(k)) for k in range(100)]
    manifest = _manifest(spark, rows, block_levels=3)
    some = _found(prove(manifest, manifest.leaves.where("id % 7 = 1")))
    assert len(some) == 15 and set(some) <= set(_expected(rows))


def test_a_changed_row_does_not_verify(spark):
    proofs = prove(_manifest(spark, [(k, "g", str(k)) for k in range(9)]))
    claimed = row_digest(F.col("id"), F.lit("g"), F.when(F.col("id") == 4, "changed").otherwise(F.col("text")))
    assert [r.id for r in proofs.where(folded(claimed, F.col("proof")) != F.col("root")).collect()] == [4]


def test_only_nodes_that_cannot_be_derived_are_missing():
    assert missing_nodes(range(8), 8) == [] and missing_nodes([0, 1, 2, 3], 8) == [(2, 1)]
    assert missing_nodes([0, 5], 6) == [(0, 1), (0, 4), (1, 1)]
    assert missing_nodes([4], 5) == [(2, 0)] and missing_nodes([0], 1) == []


def test_tables_with_clashing_names_or_no_rows(spark):
    docs = documents(spark, ["x" * 300_000, None, "", ""]).withColumnsRenamed({"size": "row", "items": "tree_"})
    proofs = prove(build_manifest(docs, row_digest(F.col("text")), "lang", ["text"], ["doc_id", "text", "row"]))
    assert proofs.count() == 4 and proofs.select("root").distinct().count() == 1
    empty = build_manifest(spark.createDataFrame([], DOCUMENTS), row_digest(F.col("text")), "lang", ["doc_id"], ["doc_id"])
    assert prove(empty).count() == 0
