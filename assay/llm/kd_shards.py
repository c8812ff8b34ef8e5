"""Shards of near-equal size that keep documents with similar metadata together.

A k-d tree over the metadata: the table is split again and again at the weighted median of the
dimension in which a part is widest, until every leaf holds about the target bytes. The medians come
from sums over a fixed grid per dimension, so splitting all nodes of a level costs two small aggregations
of the whole table. A level's cuts are a table of one row per node, and a join gives each row its next
node, so the driver holds nothing of the tree, whatever its number of leaves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay.llm.columns import free_name
from assay.llm.stored import stored

#: Cells per dimension.
CELLS = 1 << 12
#: Cells into which a split divides the rows that share the median's cell.
TIE_CELLS = 1 << 16
#: Levels of the tree after which the rows' places are written, so that plans stay short.
STORED_LEVELS = 4
#: Rows numbered together within a shard.
SLOT_GROUP_ROWS = 100_000


def _cell(df: DataFrame, name: str) -> Column:
    """The column's place on a grid of ``CELLS`` cells; a null lies in the first.

    Numbers are placed by value on a log scale, anything else by a hash of its string.
    """
    if dict(df.dtypes)[name].split("(")[0] in ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal"):
        value = F.coalesce(F.col(f"`{name}`").cast("double"), F.lit(0.0))
        place = F.log2(F.greatest(F.nanvl(value, F.lit(0.0)), F.lit(0.0)) + 1) * (CELLS / 64)
        return F.least(place.cast("int"), F.lit(CELLS - 1))
    return F.coalesce(F.pmod(F.xxhash64(F.col(f"`{name}`").cast("string")), F.lit(CELLS)).cast("int"), F.lit(0))


def _shares(rows: DataFrame, at: str) -> DataFrame:
    """The share of all bytes that lies before each cell in use, by dimension."""
    cells = rows.select("size", F.posexplode(F.col(at)["cells"]).alias("dim", "cell")).groupBy("dim", "cell").agg(F.sum("size").alias("bytes"))
    line = Window.partitionBy("dim")
    return cells.select("dim", "cell", ((F.sum("bytes").over(line.orderBy("cell")) - F.col("bytes")) / F.sum("bytes").over(line)).alias("share"))


def _cuts(rows: DataFrame, at: str, shares: DataFrame) -> DataFrame:
    """For each node that still splits: the widest dimension, and the cell and tie cell where it is cut.

    A node is as wide in a dimension as the share of all bytes between its first and last cell. The part
    before the cut gets half of the node's leaves. Nodes without bytes have no cut.
    """
    splitting = rows.select("size", f"{at}.*").where("leaves > 1")
    cells = (splitting.select("node", "leaves", "size", F.posexplode("cells").alias("dim", "cell"))
             .groupBy("node", "leaves", "dim", "cell").agg(F.sum("size").alias("bytes")).join(F.broadcast(shares), ["dim", "cell"]))
    line = Window.partitionBy("node", "dim")
    upto = F.sum("bytes").over(line.orderBy("cell"))
    medians = stored(
        cells.select("node", "dim", "cell", upto.alias("upto"), (upto - F.col("bytes")).alias("before"),
                     (F.sum("bytes").over(line) * F.expr("(leaves div 2) / leaves")).alias("target"),
                     (F.max("share").over(line) - F.min("share").over(line)).alias("width"))
        .where("before <= target AND upto > target")
        .groupBy("node").agg(F.max(F.struct("width", "dim", "cell", (F.col("target") - F.col("before")).alias("left"))).alias("cut"))
        .select("node", "cut.dim", "cut.cell", "cut.left"), "kd-medians")
    # Rows in the median's own cell are cut by a hash, so that one value may hold any share of the bytes.
    ties = (splitting.join(F.broadcast(medians), "node").where(F.get("cells", "dim") == F.col("cell"))
            .groupBy("node", "left", "tie").agg(F.sum("size").alias("bytes"))
            .withColumn("upto", F.sum("bytes").over(Window.partitionBy("node").orderBy("tie")))
            .where(F.col("upto") - F.col("bytes") / 2 <= F.col("left"))
            .groupBy("node").agg((F.max("tie") + 1).alias("tie")))
    return stored(medians.join(ties, "node", "left").select("node", "dim", "cell", F.coalesce("tie", F.lit(0)).alias("tie")), "kd-cuts")


def _descend(rows: DataFrame, at: str, cuts: DataFrame) -> DataFrame:
    """The rows, with their place ``at`` one level further down. ``cuts`` has a few numbers per node, so it is broadcast."""
    place, cut, half = F.col(at), F.col(f"{at} cut"), F.expr(f"`{at}`.leaves div 2")
    cell = F.get(place["cells"], cut["dim"])
    before = F.coalesce((cell < cut["cell"]) | (cell == cut["cell"]) & (place["tie"] < cut["tie"]), F.lit(False))
    down = F.when(before, F.struct(place["node"].alias("node"), half.alias("leaves"))).otherwise(
        F.struct((place["node"] + half).alias("node"), (place["leaves"] - half).alias("leaves")))
    return (rows.join(F.broadcast(cuts.select(F.struct("*").alias(f"{at} cut"))), place["node"] == cut["node"], "left")
            .withColumn(at, F.when(place["leaves"] > 1, place.withField("node", down["node"]).withField("leaves", down["leaves"])).otherwise(place))
            .drop(f"{at} cut"))


def kd_shards(docs: DataFrame, dims: list[str], size: Column, tie: Column, target_bytes: float | None = None,
              shards: int | None = None) -> DataFrame:
    """The rows with ``shard`` (or a free name like it), a leaf of the k-d tree over the columns ``dims``.

    Give either the number of ``shards`` or the ``target_bytes`` of each. ``size`` is a row's bytes;
    ``tie`` should differ between documents, for it divides those that agree in a dimension. Shards
    are near equal in bytes as long as no document, or set of rows equal in ``tie``, weighs a good part
    of one. Nulls are values like any other, repeated rows share a shard, an empty table stays empty.
    """
    if (target_bytes is None) == (shards is None):
        raise ValueError("give either target_bytes or shards")
    at, shard = free_name(docs, "place"), free_name(docs, "shard")
    cells = [F.pmod(F.xxhash64(tie, F.lit("tie")), F.lit(TIE_CELLS)).cast("int").alias("tie"),
             F.array(*[_cell(docs, d) for d in dims]).alias("cells")]
    rows = stored(docs.select(F.coalesce(size.cast("long"), F.lit(0)).alias("size"), F.struct(*cells).alias(at)), "kd-rows")
    if shards is None:
        shards = max(1, math.ceil((rows.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    # The root is node 0. A plain 0 would be optimised away, and the first join be left without a key.
    placed, rows = [df.withColumn(at, F.struct(f"{at}.*", F.least(F.col(at)["tie"], F.lit(0)).cast("long").alias("node"), F.lit(shards).cast("long").alias("leaves")))
                    for df in (docs.withColumn(at, F.struct(*cells)), rows)]
    shares = stored(_shares(rows, at), "kd-shares")
    for level in range((shards - 1).bit_length()):
        cuts = _cuts(rows, at, shares)
        placed, rows = _descend(placed, at, cuts), _descend(rows, at, cuts)
        if level % STORED_LEVELS == STORED_LEVELS - 1:
            rows = stored(rows, "kd-rows")
    return placed.withColumn(shard, F.col(at)["node"].cast("int")).drop(at)


def number_slots(sharded: DataFrame, shard: str, order: list[str]) -> DataFrame:
    """The rows with ``slot`` (or a free name like it), which counts each shard's rows from 0 without gaps.

    A shard is numbered in groups by hash, so no task sorts a whole shard.
    """
    slot, group, start = (free_name(sharded, x) for x in ("slot", "slot_group", "slot_start"))
    of = f"{group}_shard"
    most = sharded.groupBy(shard).count().agg(F.max("count")).first()[0] or 0
    groups = math.ceil(most / SLOT_GROUP_ROWS) or 1
    grouped = sharded.withColumn(group, F.pmod(F.xxhash64(*order), F.lit(groups)))
    starts = (grouped.groupBy(F.col(shard).alias(of), F.col(group).alias(f"{group}_of")).count()
              .withColumn(start, F.sum("count").over(Window.partitionBy(of).orderBy(f"{group}_of")) - F.col("count")))
    numbered = grouped.withColumn(slot, F.row_number().over(Window.partitionBy(shard, group).orderBy(*order)) - 1)
    return (numbered.join(starts, (F.col(shard) == F.col(of)) & (F.col(group) == F.col(f"{group}_of")))
            .select(*[F.col(f"`{c}`") for c in sharded.columns], (F.col(slot) + F.col(start)).cast("long").alias(slot)))
