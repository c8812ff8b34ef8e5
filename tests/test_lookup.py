"""The skew-aware lookup join gives the plain join's rows, with and without salted hot keys."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from assay.operators.lookup import hot_keys, lookup_join
from assay.operators.rules import flag_surplus


def _sorted(rows):
    return sorted(map(tuple, rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def skewed(spark):
    # One key owns most rows; some keys are NULL and some have no parent row.
    child = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 6, F.lit("hot")).when(F.col("id") % 10 == 6, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"),
        F.col("id").alias("v"))
    parent = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i) for i in range(0, 50, 2)], "k string, p int")
    return child, parent


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_rows", [1, 10**9])
def test_matches_plain_join(spark, skewed, how, hot_rows):
    child, parent = skewed
    got = lookup_join(child, parent, "k", how, hot_rows=hot_rows)
    want = child.join(parent, "k", how).select(*got.columns)
    assert _sorted(got.collect()) == _sorted(want.collect())


def test_a_small_stored_parent_spares_the_child_a_shuffle(spark, capsys):
    child = spark.range(9_000).select((F.col("id") % 7_000).alias("k"), F.col("id").alias("v"))
    parent = spark.range(5_000).select(F.col("id").alias("k"), (F.col("id") * 3).alias("p"))
    joined = lookup_join(child, parent, "k", stored=True)
    joined.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert _sorted(joined.collect()) == _sorted(child.join(parent, "k", "left").collect())


def test_every_hot_key_and_null_is_spread(spark):
    # 1,200 keys of 20 rows each and 30,000 NULL keys, with at most 5 rows of a key wanted per task.
    child = spark.range(54_000, numPartitions=6).select(
        F.when(F.col("id") < 24_000, F.col("id") % 1200).alias("k"), F.col("id").alias("v"))
    parent = spark.range(0, 1200, 2).select(F.col("id").alias("k"), (F.col("id") * 3).alias("p"))
    assert hot_keys(child, "k", hot_rows=5).count() == 1200
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = lookup_join(child, parent, "k", "left", hot_rows=5).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert _sorted((r.k, r.v, r.p) for r in got) == _sorted(child.join(parent, "k", "left").select("k", "v", "p").collect())
    tasks = {}
    for r in got:
        tasks.setdefault(r.k, []).append(r.task)
    assert max(tasks[None].count(t) for t in set(tasks[None])) < 10_000
    assert sum(len(set(t)) > 1 for t in tasks.values()) > 1150


def test_hot_keys_from_a_sample(spark, skewed):
    # With a threshold of 500 rows the counts come from a 20% sample: the key owning 3000 rows is
    # found, the keys of about 100 rows are not, and the join still equals the plain join.
    child, parent = skewed
    hot = hot_keys(child, "k", hot_rows=500).collect()
    assert [r.k for r in hot] == ["hot"] and hot[0]["__assay_nsalt"] >= 5
    got = lookup_join(child, parent, "k", "left", hot_rows=500)
    want = child.join(parent, "k", "left").select(*got.columns)
    assert _sorted(got.collect()) == _sorted(want.collect())


def test_surplus_flags_in_a_salted_group(spark):
    # 3000 identical copies of one row plus two other versions of the same key and a NULL-key group.
    rows = [("a", 1)] * 3000 + [("a", 0), ("a", 2), (None, 5), (None, 5), ("b", 1)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(6)
    flagged = flag_surplus(df, ["k"])
    kept = _sorted((r.k, r.v) for r in flagged.where(~F.col("__surplus")).collect())
    assert kept == _sorted([(None, 5), ("a", 0), ("b", 1)])
    assert flagged.count() == len(rows)


def test_hot_list_is_fixed_once(spark, skewed):
    # The list is stored when it is built, so both sides of a salted join read the same keys even
    # when the input would not replay row for row.
    child, _ = skewed
    hot = hot_keys(child.repartition(4), "k", hot_rows=500)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        hot.explain()
    plan = out.getvalue()
    assert "Sample" not in plan and "Exchange" not in plan and "Aggregate" not in plan
    assert hot.collect() == hot.collect()
