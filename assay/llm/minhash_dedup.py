"""Near-duplicate documents by DartMinHash signatures of their word shingles.

Every shingle throws darts: points on a line of ranks, drawn from a hash, whose number grows with the
shingle's weight. Only the region in which a document needs darts is drawn, so a long document costs no
more than a few darts. Each coordinate of the signature keeps the document's earliest dart.

Documents whose signatures agree in a band are candidates. Equal texts are folded into one first. In
each bucket the others are compared with one chosen text. Buckets whose texts are still in different
components then have all their pairs compared, in blocks of bounded size, each pair once. All links rest
on the exact weighted Jaccard similarity of the whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from assay.llm.arrow_columns import with_arrow_columns
from assay.llm.columns import free_name
from assay.llm.components import connected_components, spanning_pairs
from assay.llm.stored import stored
from assay.llm.text_arrays import blocks, mix, shingles, words

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Sums of weights may differ by this much in different orders.
ROUNDING = 1e-9
#: Bands and coordinates in each: a pair at similarity 0.8 misses all bands once in 14,000.
BANDS, BAND_SIZE = 24, 5
#: Orders in which a bucket's comparison text is chosen; each band uses one.
ORDERS = 4
#: Texts compared with each other in one task, and shingles looked at together.
BLOCK_ROWS, BLOCK_SHINGLES = 256, 4096
_ELEMENT_BITS = 48


def weight(counts: np.ndarray) -> np.ndarray:
    """A shingle's weight by how often the document has it: repeats count, but far less than new words."""
    return 1 + np.log2(counts) / 4


def _darts(elements: np.ndarray, weights: np.ndarray, limits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The darts of each element below its weight and its limit of rank: element positions, ranks, dart hashes.

    An element's darts arrive at random distances along the ranks, separately for each unit of weight.
    They depend on nothing but the element, so documents that share it share them.
    """
    for layer in range(math.ceil(weights.max(initial=0))):
        at = np.flatnonzero(weights > layer)
        reached, first, count = np.zeros(len(at)), 0, 1
        while len(at):
            number = np.arange(first, first + count, dtype=np.uint64) + np.uint64(layer << 32)
            darts = mix(elements[at][:, None] + mix(number + np.uint64(1)))
            ranks = reached[:, None] - np.cumsum(np.log(((darts >> np.uint64(11)) + np.uint64(1)).astype(float) * 2.0 ** -53), 1)
            height = layer + (mix(darts) >> np.uint64(11)).astype(float) * 2.0 ** -53
            row, column = np.nonzero((ranks < limits[at][:, None]) & (height < weights[at][:, None]))
            yield at[row], ranks[row, column], darts[row, column]
            more = ranks[:, -1] < limits[at]
            at, reached, first, count = at[more], ranks[more, -1], first + count, 2 * count


def signatures(elements: np.ndarray, counts: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """A signature of ``size`` dart hashes for each of ``n_rows`` weighted sets; rows without elements are zero."""
    weights = weight(counts)
    totals = np.bincount(rows, weights, n_rows)
    best = np.full(n_rows * size, np.iinfo(np.uint64).max, np.uint64)
    open_rows, wanted = totals > 0, size * (math.log(size) + 3)
    while open_rows.any():
        use = np.flatnonzero(open_rows[rows])
        limits = wanted / totals[rows[use]]
        for at, ranks, darts in _darts(elements[use], weights[use], limits):
            place = rows[use[at]] * size + (mix(darts + np.uint64(1)) % np.uint64(size)).astype(np.int64)
            order = ranks.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(best, place, order | darts & np.uint64(0xFFFFFFFF))
        open_rows &= (best == np.iinfo(np.uint64).max).reshape(n_rows, size).any(1)
        wanted *= 2
    best[np.repeat(totals == 0, size)] = 0
    return (best & np.uint64(0xFFFFFFFF)).reshape(n_rows, size)


def _bands() -> Callable[[pa.Array], list[pa.Array]]:
    """The hash of each band of a text's signature; none for a text without words."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        out: list[np.ndarray | None] = []
        for block in blocks(texts):
            values, rows = shingles(words(block), SHINGLE_WORDS)
            keys = rows.astype(np.uint64) << np.uint64(_ELEMENT_BITS) | values >> np.uint64(64 - _ELEMENT_BITS)
            keys, counts = np.unique(keys, return_counts=True)
            rows = (keys >> np.uint64(_ELEMENT_BITS)).astype(np.int64)
            found = signatures(keys & np.uint64((1 << _ELEMENT_BITS) - 1), counts, rows, len(block), BANDS * BAND_SIZE)
            found = found.reshape(len(block), BANDS, BAND_SIZE)
            hashes = np.tile(np.arange(BANDS, dtype=np.uint64), (len(block), 1))
            for k in range(BAND_SIZE):
                hashes = mix(hashes + mix(found[..., k] + np.uint64(k + 1)))
            has = np.bincount(rows, minlength=len(block)) > 0
            out += [h if ok else h[:0] for h, ok in zip(hashes.view(np.int64), has)]
        return [pa.array(out, pa.list_(pa.int64()))]

    return compute


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingle hashes, sorted, as bytes; a repeated shingle is repeated."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            values, rows = shingles(words(block), SHINGLE_WORDS)
            order = np.lexsort([values, rows])
            ends = np.searchsorted(rows[order], np.arange(len(block) + 1))
            values = values[order]
            sets = [values[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, len(block)), pa.array(sets, pa.binary())],
                                             names=["node", "shingles"])


def similarity(left: bytes, right: bytes) -> float:
    """The weighted Jaccard similarity of two shingle sets."""
    (a, n), (b, m) = (np.unique(np.frombuffer(x, np.uint64), return_counts=True) for x in (left, right))
    v, w = weight(n), weight(m)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    both = np.minimum(v[i], w[j]).sum()
    return both / (v.sum() + w.sum() - both)


def _similar(pairs: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs (a, b) that are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            yield batch.select(["a", "b"]).filter(pa.array([similarity(x, y) >= min_similarity - ROUNDING for x, y in zip(left, right)], pa.bool_()))

    half = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
    both = half.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    return both.select("a", "b", "left", "right").mapInArrow(check, "a binary, b binary")


LINKS = pa.schema([("a", pa.binary()), ("b", pa.binary())])


def similarities(sets: list[bytes]) -> np.ndarray:
    """The weighted Jaccard similarity of every two of the shingle sets."""
    values = np.concatenate([np.frombuffer(x, np.uint64) for x in sets])
    rows = np.repeat(np.arange(len(sets)), [len(x) // 8 for x in sets])
    # A set's weight is a sum over its first, second, third... occurrences of each shingle.
    new = np.append(True, (values[1:] != values[:-1]) | (rows[1:] != rows[:-1]))
    occurrence = np.arange(len(values)) - np.maximum.accumulate(np.where(new, np.arange(len(values)), 0)) + 1
    worth = np.where(new, 1.0, weight(occurrence) - weight(np.maximum(occurrence - 1, 1)))
    totals = np.bincount(rows, worth, len(sets))
    _, column, holders = np.unique(mix(values + occurrence.astype(np.uint64)), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(holders[column] > 1)
    shared = shared[np.argsort(column[shared], kind="stable")]
    column = np.unique(column[shared], return_inverse=True)[1]
    both = np.zeros((len(sets), len(sets)))
    for first in range(0, column.max(initial=-1) + 1, BLOCK_SHINGLES):
        part = slice(*np.searchsorted(column, [first, first + BLOCK_SHINGLES]))
        held = np.zeros((len(sets), BLOCK_SHINGLES))
        held[rows[shared[part]], column[part] - first] = np.sqrt(worth[shared[part]])
        both += held @ held.T
    return both / (totals[:, None] + totals - both)


def _link_blocks(group: pa.Table, min_similarity: float) -> pa.Table:
    """Links between two blocks of a bucket, enough to connect whatever is similar enough."""
    node, block, bands = group["node"].to_pylist(), group["block"].to_numpy(), np.array(group["bands"].to_pylist())
    left, right = (np.flatnonzero(block == group[side][0].as_py()) for side in ("first", "second"))
    near = similarities(group["shingles"].to_pylist())[np.ix_(left, right)] >= min_similarity - ROUNDING
    # A pair counts only in the first bucket that it shares.
    band = int(np.argmax(bands[0] == group["bucket"][0].as_py()))
    for k in range(band):
        near &= bands[left, k][:, None] != bands[right, k]
    pairs = [(node[left[a]], node[right[b]]) for a, b in spanning_pairs(near) if left[a] != right[b]]
    return pa.Table.from_arrays([pa.array(c, pa.binary()) for c in zip(*pairs)], schema=LINKS) if pairs else LINKS.empty_table()


def _pair(left: str, right: str) -> list:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``class_id`` and ``group_id``.

    ``text_key`` identifies the text; ``class_id`` is the smallest id of the documents with that text, and
    ``group_id`` the smallest of all that links of at least ``min_similarity`` reach. Documents with null
    or empty texts are groups of their own, each by itself. A text without words is like its exact copies
    only, and one of fewer than five words is one shingle. Repeated rows are copies like any other; a null id is never the smallest of several.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.unhex(F.md5(text)).alias("node"))
    sketched = stored(with_arrow_columns(rows, ["text"], StructType([StructField("bands", ArrayType(LongType()))]), _bands,
                                         ["doc_id", "node"]), "signatures")
    classes = stored(sketched.where(F.col("node") != F.unhex(F.md5(F.lit("")))).groupBy("node").agg(
        F.min("doc_id").alias("class_id"), F.first("bands").alias("bands")), "texts")
    banded = classes.select("node", F.posexplode("bands").alias("band", "bucket")).select(
        "node", "bucket", F.xxhash64("node", F.col("band") % ORDERS).alias("rank"))
    firsts = banded.groupBy(F.col("bucket").alias("of")).agg(F.count("*").alias("n"), F.min("rank").alias("first")).where("n > 1")
    shared = stored(banded.join(firsts, F.col("bucket") == F.col("of")).select("node", "bucket", (F.col("rank") == F.col("first")).alias("chosen")), "buckets")

    wanted = shared.select("node").distinct().join(classes.select("node", "class_id"), "node").select(F.col("node").alias("of"), "class_id")
    texts = (rows.join(wanted, (F.col("node") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("class_id")), "left_semi")
             .select("node", "text").mapInArrow(_shingle_sets, "node binary, shingles binary"))
    sets = stored(texts.dropDuplicates(["node"]), "shingles")

    chosen = shared.where("chosen").select(F.col("bucket").alias("of"), F.col("node").alias("chosen_node"))
    compared = stored(shared.join(chosen, F.col("bucket") == F.col("of")).where("node != chosen_node")
                      .select(*_pair("node", "chosen_node")).distinct(), "pairs")
    links = stored(_similar(compared, sets, min_similarity), "links")
    components = connected_components(links)

    # Buckets of two are done: one of them was the chosen text.
    placed = stored(shared.join(components, "node", "left").select("node", "bucket", F.xxhash64(F.coalesce("component", "node")).alias("component")), "placed")
    mixed = (placed.groupBy(F.col("bucket").alias("of")).agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
             .where("low != high and n > 2").select("of", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")))
    meetings = (placed.join(mixed, F.col("bucket") == F.col("of"))
                .withColumn("block", F.pmod(F.xxhash64("node", "bucket"), F.col("blocks")).cast("int"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("node", "bucket", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))
    more = stored(meetings.join(sets, "node").join(classes.select("node", "bands"), "node").groupBy("bucket", "first", "second")
                  .applyInArrow(lambda group: _link_blocks(group, min_similarity), "a binary, b binary"), "more-links")
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))

    grouped = classes.select("node", "class_id").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = grouped.groupBy("component").agg(F.min("class_id").alias("group_id"))
    # Written first, so that Spark can split the many copies of one text among tasks.
    found = stored(grouped.join(lowest, "component").select(F.col("node").alias("of"), "class_id", "group_id"), "groups")
    return sketched.join(found, F.col("node") == F.col("of"), "left").select(
        "doc_id", F.lower(F.hex("node")).alias("text_key"), F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("group_id", "doc_id").alias("group_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The documents, in their own columns, with one left of each group of near duplicates: the smallest id.

    Documents with null or empty texts all stay. Of rows that repeat an id and a text one stays.
    """
    key, of_id, of_key, copy = (free_name(docs, x) for x in ("text_key", "kept_id", "kept_key", "copy"))
    kept = (near_duplicates(docs, doc_id, text, min_similarity).where(F.col("doc_id").eqNullSafe(F.col("group_id")))
            .select(F.col("doc_id").alias(of_id), F.col("text_key").alias(of_key)).distinct())
    same = F.col(doc_id).eqNullSafe(F.col(of_id)) & F.col(key).eqNullSafe(F.col(of_key))
    copies = Window.partitionBy(doc_id, key).orderBy(F.lit(0))
    empty = F.col(text).isNull() | (F.col(text) == "")
    return (docs.withColumn(key, F.md5(text)).join(kept, same, "left_semi")
            .withColumn(copy, F.row_number().over(copies)).where((F.col(copy) == 1) | empty)
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
