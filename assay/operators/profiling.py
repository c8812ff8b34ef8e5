"""Profiles of the book: duplicates, orphans, completeness, arrears, approximate screens.

All of them are aggregations: child tables are reduced per key (combined map-side) before any
join, so a key holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.functions.rounding import percent, round_ratio
from assay.operators.rules import Rule, UniqueCheck
from assay.operators.suite import evaluate


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicates(df: DataFrame, key: str) -> DataFrame:
    """Each key value on more than one row: ``copies``, ``distinct_versions`` and ``conflicting``.

    NULL keys form one group. Versions are counted by first collapsing identical rows (NULLs equal),
    then counting the collapsed rows per key: two aggregations, no row-level window.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy(key)
            .agg(F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("copies") > 1)
            .withColumn("conflicting", F.col("distinct_versions") > 1))


def duplicate_customers(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Repeated customer ids, with the number of policy rows that reference each."""
    dups = duplicates(customers, "customer_id")
    refs = (policies.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("policy_rows")))
    return (dups.join(refs, "customer_id", "left")
            .select("customer_id", "copies", "distinct_versions", "conflicting",
                    F.coalesce(F.col("policy_rows"), F.lit(0)).cast("long").alias("policy_rows")))


def orphans(child: DataFrame, child_table: str, ref: str, parent: DataFrame, parent_table: str,
            parent_key: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key: counts and the busiest orphan key."""
    per_key = child.groupBy(ref).agg(F.count(F.lit(1)).alias("n"))
    keys = (parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias(ref)).distinct()
            .withColumn("__found", F.lit(True)))
    joined = per_key.join(keys, ref, "left")
    orphan = F.col(ref).isNotNull() & F.col("__found").isNull()
    return joined.agg(
        F.lit(child_table).alias("child_table"), F.lit(parent_table).alias("parent_table"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col(ref).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
        # Most rows first, then the smallest key: max over (n, -key) expressed as min over (-n, key).
        F.min(F.when(orphan, F.struct((-F.col("n")).alias("neg_n"), F.col(ref).alias("k")))).getField("k")
        .alias("top_orphan_key"))


def orphan_references(customers: DataFrame, policies: DataFrame, premiums: DataFrame,
                      claims: DataFrame) -> DataFrame:
    return _union([
        orphans(policies, "policies", "customer_id", customers, "customers", "customer_id"),
        orphans(premiums, "premiums", "policy_id", policies, "policies", "policy_id"),
        orphans(claims, "claims", "policy_id", policies, "policies", "policy_id"),
    ])


def column_completeness(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count and rate of every column of every table, one scan per table."""
    parts = []
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_values"))
                            for i, c in enumerate(df.columns)])
        parts.append(one.select(F.lit(name).alias("table_name"), "rows", F.inline(entries))
                     .select("table_name", "column_name", "rows", "null_values",
                             percent(F.col("null_values"), F.col("rows")).alias("null_pct")))
    return _union(parts)


def premium_arrears(premiums: DataFrame, missed_status: str = "Missed") -> DataFrame:
    """Per policy id in the premium table (orphans included): payments, missed and the last payment date."""
    return (premiums.where(F.col("policy_id").isNotNull()).groupBy("policy_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_if(F.col("status") == missed_status).alias("missed"),
                 F.max("payment_date").alias("last_payment_date"))
            .select("policy_id", "payments", "missed",
                    percent(F.col("missed"), F.col("payments")).alias("missed_pct"), "last_payment_date"))


# Relative standard deviation of the HyperLogLog++ sketch; 1% keeps estimates well inside 5%.
APPROX_RSD = 0.01


def approx_distinct_keys(tables: dict[str, DataFrame], keys: dict[str, str], rsd: float = APPROX_RSD) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct non-NULL keys, per table.

    The sketch is mergeable, so each task summarises its split and only sketches are shuffled.
    """
    return _union([
        df.agg(F.lit(name).alias("table_name"), F.lit(keys[name]).alias("key_column"),
               F.count(F.lit(1)).alias("rows"),
               F.approx_count_distinct(keys[name], rsd).cast("long").alias("approx_distinct_keys"))
        for name, df in tables.items()])


# Accuracy of percentile_approx: the rank error is at most about 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def claim_amount_percentiles(claims: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of claim amounts per claim type and decision (mergeable sketches)."""
    pct = F.percentile_approx("claim_amount", [0.5, 0.9, 0.99], accuracy)
    return (claims.where(F.col("claim_amount").isNotNull()).groupBy("claim_type", "decision")
            .agg(F.count(F.lit(1)).alias("claims"), pct.alias("p"))
            .select("claim_type", "decision", "claims",
                    F.col("p")[0].cast("decimal(14,2)").alias("p50"),
                    F.col("p")[1].cast("decimal(14,2)").alias("p90"),
                    F.col("p")[2].cast("decimal(14,2)").alias("p99")))


# Sampling resolution: rows are kept when a hash of their contents falls below fraction x this.
SAMPLE_BUCKETS = 1_000_000


def sample_rows(df: DataFrame, fraction: float, seed: int, by: tuple[str, ...] | None = None) -> DataFrame:
    """Rows whose hash (with ``seed``) falls in the first ``fraction`` of the hash range.

    The hash covers the row's contents, or only the ``by`` columns to keep or drop whole groups of
    equal ``by`` values together. The choice depends on the data and the seed only, so the same
    rows are kept under any partitioning and after any retry.
    """
    cols = list(by) if by else df.columns
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(SAMPLE_BUCKETS))
    return df.where(bucket < F.lit(int(fraction * SAMPLE_BUCKETS)))


def estimate_failure_rates(tables: dict[str, DataFrame], rules: list[Rule], fraction: float = 0.1,
                           seed: int = 7) -> DataFrame:
    """Each rule's failure rate from a seeded sample of the table it checks, with a 95% interval.

    Rules that check the same table are evaluated together on one sample of it (row rules then share
    one scan); parent tables used for lookups stay whole, so sampling never invents orphans.
    Uniqueness rules sample whole key groups (by a hash of the key), so a group's surplus copies are
    kept or dropped with it and the surplus rate is estimated without bias.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"sample fraction must lie in (0, 1], got {fraction}")
    groups: dict[tuple[str, tuple[str, ...] | None], list[Rule]] = {}
    for r in rules:
        by = r.check.cols if isinstance(r.check, UniqueCheck) else None
        groups.setdefault((r.check.table, by), []).append(r)
    parts = []
    for (table, by), rs in groups.items():
        sampled = dict(tables)
        sampled[table] = sample_rows(tables[table], fraction, seed, by)
        parts.append(evaluate(sampled, rs))
    order = {r.rule_id: i for i, r in enumerate(rules)}
    rank = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    counts = _union(parts).withColumn("__o", rank[F.col("rule_id")]).orderBy("__o").drop("__o")
    return failure_rate_estimate(counts)


# Normal quantile of a two-sided 95% interval.
Z95 = 1.96


def failure_rate_estimate(counts: DataFrame, z: float = Z95) -> DataFrame:
    """Failure rate and its Wilson score interval (95% by default) from sampled rule counts.

    The Wilson interval stays informative when a sample finds no failures (the upper bound is then
    about z^2 / n), where the plain normal approximation would claim a margin of zero.
    """
    n = F.col("records_checked").cast("double")
    p = F.try_divide(F.col("records_failed").cast("double"), n)
    z2 = F.lit(z * z)
    denom = F.lit(1.0) + z2 / n
    center = (p + z2 / (F.lit(2.0) * n)) / denom
    half = F.lit(z) / denom * F.sqrt(p * (F.lit(1.0) - p) / n + z2 / (F.lit(4.0) * n * n))
    return counts.select(
        "rule_id", F.col("records_checked").alias("sampled_rows"), F.col("records_failed").alias("sampled_failures"),
        round_ratio(F.col("records_failed") * F.lit(100), F.col("records_checked"), 4, "decimal(9,4)")
        .alias("estimated_failure_pct"),
        F.round(F.greatest(center - half, F.lit(0.0)) * 100, 4).alias("lower_pct"),
        F.round(F.least(center + half, F.lit(1.0)) * 100, 4).alias("upper_pct"))
