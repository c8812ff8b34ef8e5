"""Near-duplicate embeddings: candidates from random-hyperplane signs, verified by exact cosine.

Each vector gets one code per table, the signs of its products with random planes. Vectors that share a
code in any table are compared. Equal vectors are first folded into one, and a code that many vectors
share is cut into blocks that are compared pair by pair, each in a task of its own. Of a block pair only
counts and a few links per vector come back, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.llm.components import connected_components, spanning_pairs
from assay.llm.stored import stored

MIN_COSINE = 0.98
#: Signs per code and number of codes: a pair at cosine 0.98 misses all of them once in 38 million.
BITS, TABLES = 20, 56
#: Vectors compared with each other in one task.
BLOCK_ROWS = 512
SEED = 20


def _planes(size: int) -> np.ndarray:
    return np.random.default_rng(SEED).standard_normal((size, TABLES * BITS))


def _codes(vectors: np.ndarray) -> np.ndarray:
    """One row of codes, one per table, for each vector."""
    if not len(vectors):
        return np.zeros((0, TABLES), np.int64)
    signs = (vectors @ _planes(vectors.shape[1]) > 0).reshape(len(vectors), TABLES, BITS)
    return signs @ (1 << np.arange(BITS))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of one width as unit rows."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


FOUND = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("links", pa.int64())])


def _compare(group: pa.Table, min_cosine: float) -> pa.Table:
    """For a pair of blocks: links that span it (a, b), and how many rows each vector links with (a, links)."""
    node, copies, block = group["node"].to_pylist(), group["copies"].to_numpy(), group["block"].to_numpy()
    table, first, second = (group[c][0].as_py() for c in ("table", "first", "second"))
    vectors = _matrix(group["vector"].combine_chunks())
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    near = vectors[left] @ vectors[right].T >= min_cosine
    if first == second:
        np.fill_diagonal(near, False)
    if not near.any():
        return FOUND.empty_table()
    # A pair counts only in the first table where its codes agree.
    codes = _codes(vectors)
    near &= codes[left, table][:, None] == codes[right, table]
    for t in range(table):
        near &= codes[left, t][:, None] != codes[right, t]
    links = [(node[left[a]], node[right[b]], None) for a, b in spanning_pairs(near)]
    links += [(node[a], None, n) for a, n in zip(left, (near @ copies[right]).tolist()) if n]
    if first != second:
        links += [(node[b], None, n) for b, n in zip(right, (copies[left] @ near).tolist()) if n]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*links), FOUND.types)], schema=FOUND) if links else FOUND.empty_table()


def link_embeddings(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                    min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows link when their labels are equal and the cosine of their vectors is at least ``min_cosine``, which
    must not lie much below 0.98. Rows with a null label or vector, or one that is zero, empty or not
    finite in every component, link with nothing and form components of their own. ``n_links`` counts the
    other rows linked directly, repeated rows included; ``component_id`` is the smallest id reachable.
    """
    usable = (F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).cast("string").alias("label"),
                          F.col(embedding).cast("array<double>").alias("vector"))
    # Nodes are sets of equal vectors under one label.
    rows = rows.withColumn("node", F.when(F.coalesce(usable, F.lit(False)),
                                          F.unhex(F.md5(F.to_json(F.struct("label", "vector"))))))
    nodes = stored(rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("lowest"), F.first("label").alias("label"), F.first("vector").alias("vector")), "vectors")

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.array([len(v) for v in batch.column(2)])
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                found = _codes(_matrix(part.column(2)))
                buckets = [f"{name} {width} ".encode() for name in part.column(1).to_pylist()]
                for t in range(TABLES):
                    keys = [bucket + b"%d %d" % (t, code) for bucket, code in zip(buckets, found[:, t].tolist())]
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(keys, pa.binary()), pa.array([t] * len(keys), pa.int32())],
                                                     names=["node", "bucket", "table"])

    coded = stored(nodes.select("node", "label", "vector").mapInArrow(codes, "node binary, bucket binary, table int")
                   .select("node", F.xxhash64("bucket").alias("bucket"), "table"), "codes")
    shared = (coded.groupBy(F.col("bucket").alias("of")).count().where("count > 1")
              .select("of", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node", "table"), F.col("blocks")).cast("int")
    # Each block meets every block of its bucket, itself included, once.
    meetings = (coded.join(shared, F.col("bucket") == F.col("of")).withColumn("block", block)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("node", "bucket", "table", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))
    compared = stored(
        meetings.join(nodes.select("node", "copies", "vector"), "node").groupBy("bucket", "first", "second")
        .applyInArrow(lambda group: _compare(group, min_cosine), "a binary, b binary, links long"), "compared")
    components = connected_components(compared.where("b is not null").select("a", "b"))
    counts = compared.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    found = (nodes.select("node", "copies", "lowest").join(components, "node", "left").join(counts, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    lowest = found.groupBy("component").agg(F.min("lowest").alias("component_id"))
    found = found.join(lowest, "component").select(F.col("node").alias("of"), "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, F.col("node") == F.col("of"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
