"""Skew-aware joins of a large child table to a parent reduced to one row per key.

Book data is heavily skewed on join keys: a group scheme can own a tenth of all premium rows, a
placeholder customer id can be shared by the whole book, and NULL keys pile up together. A plain
shuffle join sends every row of such a key to one task, and adaptive execution can't split it
when the parent was just aggregated by that key.

``lookup_join`` salts the hot keys instead:

* hot keys are all keys with more than ``hot_rows`` rows, counted on a seeded sample of the key
  column sized so that a key at the threshold is expected about ``SAMPLE_HITS`` times. A key near the
  threshold may fall either way, which only changes how its rows are spread, never the result;
* the list is written to shared storage once, so both sides of the join agree on it. It may be of any
  length: Spark broadcasts it only while its measured size allows, and shuffles it otherwise;
* each row of a hot key gets a salt in ``0..s-1``, with ``s`` about ``rows / hot_rows``, and the
  parent row of that key is replicated ``s`` times, once per salt, so the key is spread over ``s``
  tasks. Rows with a NULL key never match, so they are spread freely;
* the join then runs on ``(key, salt)`` as an ordinary join, free of heavy keys. Without any hot key a
  stored parent stays as it is, so Spark knows its size and doesn't shuffle the child for a small one.

Salts come from a hash of the row plus the input partition index, so identical copies in different
splits spread out and a retried task assigns the same salts. Because the parent is replicated to
every salt of its key, any salt finds exactly the one parent row: the result never depends on salts.

The parent must hold at most one row per key (reduce it with ``groupBy`` first), so the join never
multiplies child rows. Pass ``hot`` (from ``hot_keys``) to reuse a key profile, e.g. one computed
on the base table when the child is a later stage of the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.session import scratch_path

# A key is hot when it holds more rows than one task should join; each salt gets about this many.
HOT_ROWS = 200_000
# Expected sample hits of a key holding exactly ``hot_rows`` rows; sets the sampling fraction.
SAMPLE_HITS = 100
SAMPLE_SEED = 17

_SALT = "__assay_salt"
_NSALT = "__assay_nsalt"
_ANY_INT = 2**31 - 1


def _all_present(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def hot_keys(source: DataFrame, keys: str | list[str], hot_rows: int = HOT_ROWS) -> DataFrame:
    """Every key of ``source`` with more than ``hot_rows`` rows, with its number of salts.

    Row counts are estimated from a sample of ``SAMPLE_HITS / hot_rows`` of the rows (exact when
    that is 1 or more). The result is stored, so every reader sees the same keys even when the
    sampled input would not replay row for row (after a shuffle, say).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if hot_rows < 1:
        raise ValueError(f"hot_rows must be at least 1, got {hot_rows}")
    fraction = min(SAMPLE_HITS / hot_rows, 1.0)
    present = source.where(_all_present(keys)).select(*keys)
    if fraction < 1:
        present = present.sample(withReplacement=False, fraction=fraction, seed=SAMPLE_SEED)
    rows = F.count(F.lit(1)) / F.lit(fraction)
    hot = (present.groupBy(*keys).agg(rows.alias("__n")).where(F.col("__n") > hot_rows)
           .select(*keys, F.ceil(F.col("__n") / hot_rows).cast("int").alias(_NSALT)))
    path = scratch_path(source.sparkSession, "hot-keys")
    hot.write.parquet(path)
    return source.sparkSession.read.schema(hot.schema).parquet(path)


def lookup_join(child: DataFrame, parent: DataFrame, keys: str | list[str], how: str = "left",
                hot: DataFrame | None = None, hot_rows: int = HOT_ROWS, stored: bool = False) -> DataFrame:
    """Join ``child`` to ``parent`` (unique on ``keys``) with ``how`` in left, inner, left_semi, left_anti.

    Returns the child's columns followed by the parent's non-key columns (for left and inner). ``stored``
    says that the parent is read from storage as it is, so that its size is known.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if hot is None:
        hot = hot_keys(child, keys, hot_rows)
    hot = hot.select(*keys, _NSALT)

    # Only rows of hot or NULL keys are hashed; every other row takes salt 0.
    spread = F.xxhash64(*[F.col(c) for c in child.columns]) + F.spark_partition_id()
    salt = F.when(~_all_present(keys), F.pmod(spread, F.lit(_ANY_INT)))
    parent = parent.where(_all_present(keys))
    if how in ("left_semi", "left_anti"):
        parent = parent.select(*keys)
    if stored and hot.isEmpty():
        salted_child = child.withColumn(_SALT, salt.otherwise(F.lit(0)).cast("int"))
        salted_parent = parent.withColumn(_SALT, F.lit(0))
    else:
        salt = salt.when(F.col(_NSALT).isNotNull(), F.pmod(spread, F.col(_NSALT))).otherwise(F.lit(0))
        salted_child = child.join(hot, keys, "left").withColumn(_SALT, salt.cast("int")).drop(_NSALT)
        replicas = F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_NSALT), F.lit(1)) - 1))
        salted_parent = parent.join(hot, keys, "left").select("*", replicas.alias(_SALT)).drop(_NSALT)

    joined = salted_child.join(salted_parent, keys + [_SALT], how).drop(_SALT)
    order = child.columns + [c for c in joined.columns if c not in child.columns]
    return joined.select(*order)
