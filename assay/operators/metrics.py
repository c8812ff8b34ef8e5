"""Portfolio metrics, each defined once as Spark SQL over the book tables.

Every metric is a SQL template over table names. The same text serves two uses:

* ``annualised_premium(policies)`` and friends run it over any DataFrames (the raw book, or the
  validated book), passing them to ``spark.sql`` as parameters;
* ``publish_views`` registers it as a named view over the stored tables, kept as SQL text, so
  the view stays lazy and reads whatever the tables hold when it is queried.

Metrics read the raw tables, defects included. Text is compared exactly and NULL group values form
their own groups. Percentages are exact half-up roundings (see ``assay.functions.rounding``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

IN_FORCE = "'In-Force'"


def pct_sql(num: str, den: str, result_type: str = "DECIMAL(5,2)", places: int = 2, scale_by: int = 100) -> str:
    """SQL for ``scale_by * num / den`` rounded half away from zero; NULL on a zero or NULL ``den``."""
    n = f"CAST(CAST(({num}) AS DECIMAL(38,2)) * {scale_by * 100} AS DECIMAL(38,0))"
    d = f"CAST(CAST(({den}) AS DECIMAL(38,2)) * 100 AS DECIMAL(38,0))"
    q = f"((abs({n}) * {2 * 10**places} + abs({d})) div (abs({d}) * 2))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    return (f"(CASE WHEN ({d}) <> 0 THEN TRY_CAST(CAST({signed} AS DECIMAL(38,0)) / {10**places} "
            f"AS {result_type}) END)")


def annualised_premium_sql(policies: str, by: tuple[str, ...] = ("product", "channel")) -> str:
    """In-force policies with a positive premium: count and premium x 1 if Annual, else x 12."""
    keys = ", ".join(by)
    return f"""
SELECT {keys},
       count(*) AS policy_count,
       CAST(sum(CASE WHEN payment_frequency = 'Annual' THEN monthly_premium
                     ELSE monthly_premium * 12 END) AS DECIMAL(27,2)) AS annualised_premium_income
FROM {policies}
WHERE status = {IN_FORCE} AND monthly_premium > 0
GROUP BY {keys}"""


def loss_ratio_sql(policies: str, premiums: str, claims: str, by: str = "product") -> str:
    """Approved claims over paid premium per group, each fact joined to every policy row of its id.

    Premiums and claims are first summed per policy id (map-side combined, so a policy holding a
    tenth of all premiums costs one row), then joined to policies. Joining a per-policy sum to each
    policy copy gives the same total as joining every row, so repeated policies still count twice
    and orphans still drop, as in the plain join.
    """
    return f"""
WITH paid AS (
  SELECT policy_id, sum(amount) AS amount
  FROM {premiums} WHERE status = 'Paid' AND policy_id IS NOT NULL GROUP BY policy_id
), approved AS (
  SELECT policy_id, sum(claim_amount) AS amount
  FROM {claims} WHERE decision = 'Approved' AND policy_id IS NOT NULL GROUP BY policy_id
), earned AS (
  SELECT p.{by} AS grp, sum(x.amount) AS earned_premium
  FROM paid x JOIN {policies} p ON p.policy_id = x.policy_id
  GROUP BY p.{by}
), incurred AS (
  SELECT p.{by} AS grp, sum(x.amount) AS claims_paid
  FROM approved x JOIN {policies} p ON p.policy_id = x.policy_id
  GROUP BY p.{by}
)
SELECT e.grp AS {by},
       CAST(e.earned_premium AS DECIMAL(24,2)) AS earned_premium,
       CAST(coalesce(i.claims_paid, 0) AS DECIMAL(24,2)) AS claims_paid,
       {pct_sql('coalesce(i.claims_paid, 0)', 'e.earned_premium', 'DECIMAL(18,2)')} AS loss_ratio_pct
FROM earned e LEFT JOIN incurred i ON i.grp = e.grp"""


def lapse_rate_sql(policies: str, by: str = "product") -> str:
    """Lapsed policies over all policy rows per group, cancelled policies and repeats included."""
    return f"""
SELECT {by},
       count(*) AS total_policies,
       count_if(status = 'Lapsed') AS lapsed_policies,
       {pct_sql("count_if(status = 'Lapsed')", 'count(*)')} AS lapse_rate_pct
FROM {policies}
GROUP BY {by}"""


def persistency_sql(policies: str) -> str:
    """Share of each start-year cohort now in force (a snapshot, not a survival curve)."""
    return f"""
SELECT year(start_date) AS cohort_year,
       count(*) AS policies_written,
       count_if(status = {IN_FORCE}) AS still_in_force,
       {pct_sql(f"count_if(status = {IN_FORCE})", 'count(*)')} AS persistency_pct
FROM {policies}
WHERE start_date IS NOT NULL
GROUP BY year(start_date)"""


def claims_summary_sql(claims: str) -> str:
    """Count, mean (exact, six places) and total of claims by type and decision."""
    mean = pct_sql("sum(claim_amount)", "count(claim_amount)", "DECIMAL(18,6)", places=6, scale_by=1)
    return f"""
SELECT claim_type, decision,
       count(*) AS claim_count,
       {mean} AS avg_claim_amount,
       CAST(sum(claim_amount) AS DECIMAL(24,2)) AS total_claim_amount
FROM {claims}
GROUP BY claim_type, decision"""


def exec_summary_sql(policies: str, premiums: str, claims: str) -> str:
    """One row of headline figures; the loss ratio here has no policy join (orphans count once)."""
    return f"""
WITH p AS (
  SELECT count_if(status = {IN_FORCE}) AS inforce_policies,
         sum(CASE WHEN status = {IN_FORCE} THEN sum_assured END) AS total_exposure,
         sum(CASE WHEN status = {IN_FORCE} AND monthly_premium > 0 THEN
               CASE WHEN payment_frequency = 'Annual' THEN monthly_premium ELSE monthly_premium * 12 END
             END) AS annual_premium_income,
         count_if(status = 'Lapsed') AS lapsed,
         count(*) AS total
  FROM {policies}
), c AS (
  SELECT sum(claim_amount) AS approved FROM {claims} WHERE decision = 'Approved'
), r AS (
  SELECT sum(amount) AS paid FROM {premiums} WHERE status = 'Paid'
)
SELECT p.inforce_policies,
       CAST(p.total_exposure AS DECIMAL(24,2)) AS total_exposure,
       CAST(p.annual_premium_income AS DECIMAL(27,2)) AS annual_premium_income,
       {pct_sql('p.lapsed', 'p.total')} AS overall_lapse_rate_pct,
       {pct_sql('(SELECT approved FROM c)', '(SELECT paid FROM r)', 'DECIMAL(18,2)')} AS overall_loss_ratio_pct
FROM p"""


def _run(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    return spark.sql(text, **tables)


def annualised_premium(policies: DataFrame, by: tuple[str, ...] = ("product", "channel")) -> DataFrame:
    return _run(policies.sparkSession, annualised_premium_sql("{policies}", by), policies=policies)


def loss_ratio(policies: DataFrame, premiums: DataFrame, claims: DataFrame, by: str = "product") -> DataFrame:
    return _run(policies.sparkSession, loss_ratio_sql("{policies}", "{premiums}", "{claims}", by),
                policies=policies, premiums=premiums, claims=claims)


def lapse_rate(policies: DataFrame, by: str = "product") -> DataFrame:
    return _run(policies.sparkSession, lapse_rate_sql("{policies}", by), policies=policies)


def persistency(policies: DataFrame) -> DataFrame:
    return _run(policies.sparkSession, persistency_sql("{policies}"), policies=policies)


def claims_summary(claims: DataFrame) -> DataFrame:
    return _run(claims.sparkSession, claims_summary_sql("{claims}"), claims=claims)


def exec_summary(policies: DataFrame, premiums: DataFrame, claims: DataFrame) -> DataFrame:
    return _run(policies.sparkSession, exec_summary_sql("{policies}", "{premiums}", "{claims}"),
                policies=policies, premiums=premiums, claims=claims)


def view_queries(policies: str, premiums: str, claims: str) -> dict[str, str]:
    """The six published views and the SQL that defines each over the given tables."""
    return {
        "vw_api": annualised_premium_sql(policies),
        "vw_loss_ratio": loss_ratio_sql(policies, premiums, claims),
        "vw_lapse_rate": lapse_rate_sql(policies),
        "vw_persistency": persistency_sql(policies),
        "vw_claims_summary": claims_summary_sql(claims),
        "vw_exec_summary": exec_summary_sql(policies, premiums, claims),
    }


def publish_views(spark: SparkSession, tables: dict[str, str], database: str | None = None) -> list[str]:
    """Create or replace the six metric views; returns their names.

    ``tables`` gives the SQL name of each book table: a catalog table or a stored folder, as
    ``assay.sources.book.sql_names`` lists them. The views name the tables in their text, so each
    read sees the current rows, also after an append or an overwrite. No other view is touched.

    With a ``database``, made if need be, the views last in the catalog and every session can read
    them; without one they are this session's own.
    """
    views = view_queries(**tables)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        views = {f"{database}.{view}": text for view, text in views.items()}
    for view, text in views.items():
        spark.sql(f"CREATE OR REPLACE {'' if database else 'TEMPORARY '}VIEW {view} AS {text}")
    return list(views)


#: The columns that group each view; all its others are figures.
VIEW_GROUPS = {"vw_api": ("product", "channel"), "vw_loss_ratio": ("product",), "vw_lapse_rate": ("product",),
               "vw_persistency": ("cohort_year",), "vw_claims_summary": ("claim_type", "decision"), "vw_exec_summary": ()}


def view_figures(views: dict[str, DataFrame]) -> DataFrame:
    """One row per view row and figure: ``view_name``, the row's groups as text, ``measure`` and ``value``."""
    parts = []
    for name, view in views.items():
        groups = [F.col(c).cast("string") for c in VIEW_GROUPS[name]] + [F.lit(None).cast("string")] * 2
        figures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("decimal(38,6)").alias("value"))
                            for c in view.columns if c not in VIEW_GROUPS[name]])
        parts.append(view.select(F.lit(name).alias("view_name"), groups[0].alias("group_1"), groups[1].alias("group_2"), F.inline(figures)))
    return reduce(DataFrame.unionByName, parts)
