"""Boilerplate lines: those that an unusual share of a site's pages contain.

Lines are counted per site as 64-bit hashes, so only short keys are shuffled, and each site's counts
are summed before they move. The few lines over the limit come back to the pages as one array of
hashes per site: at most ``distinct lines per page / max_share`` of them, however many pages it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assay.llm.columns import free_name
from assay.llm.stored import stored

#: A line on more than this share of a site's pages is boilerplate.
MAX_SHARE = 0.05
#: On fewer pages than this, a line is boilerplate only if most of the site's pages have it, two at least.
MIN_PAGES = 5


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(F.regexp_replace(line, "\r$", "")))


def boilerplate_lines(pages: DataFrame, text: str = "text", site: str = "source",
                      max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``site`` and ``line_keys``, the hashes of its boilerplate lines, for each site that has any.

    Pages with equal texts count once per site: a page copied many times isn't boilerplate. Blank
    lines and null texts have no lines; pages without a site form one site of their own. A line is
    boilerplate on more than ``max_share`` of the pages and at least ``min_pages``, or on more than half of a
    smaller site's pages, at least two.
    """
    seen = pages.where(F.col(text).isNotNull()).select(
        F.col(site).alias("site"), F.xxhash64(text).alias("page"), F.col(text).alias("text"))
    totals = seen.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("site_pages"))
    per_line = (seen.select("site", "page", F.explode(F.array_distinct(F.transform(
                    F.filter(_lines(F.col("text")), lambda line: F.trim(line) != ""), _key))).alias("line"))
                .distinct()
                .groupBy("site", "line").agg(F.count("*").alias("pages"))
                .where("pages > 1"))
    common = (F.col("pages") >= min_pages) & (F.col("pages") > max_share * F.col("site_pages"))
    return (per_line.alias("l").join(totals.alias("t"), F.col("l.site").eqNullSafe(F.col("t.site")))
            .where(common | (F.col("pages") > F.greatest(F.lit(max_share), F.lit(0.5)) * F.col("site_pages")))
            .groupBy("l.site").agg(F.collect_list("line").alias("line_keys")))


def drop_boilerplate(pages: DataFrame, text: str = "text", site: str = "source",
                     max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """The pages without their site's boilerplate lines, and ``lines_dropped`` (or a free name like it).

    All other lines, blank ones included, keep their order and ending. Null texts stay null, repeated
    rows stay, and a page of nothing but boilerplate becomes empty.
    """
    of_site, keys, dropped = (free_name(pages, x) for x in ("boilerplate_site", "boilerplate_keys", "lines_dropped"))
    # Once written, the list has a known size: Spark broadcasts a small one and splits hot sites for a large one.
    found = stored(boilerplate_lines(pages, text, site, max_share, min_pages)
                   .select(F.col("site").alias(of_site), F.col("line_keys").alias(keys)), "boilerplate")
    kept = F.filter(_lines(F.col(text)), lambda line: ~F.array_contains(F.col(keys), _key(line)))
    cleaned = F.when(F.col(keys).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    count = F.when(F.col(keys).isNull() | F.col(text).isNull(), 0).otherwise(F.size(_lines(F.col(text))) - F.size(kept))
    return (pages.join(found, F.col(site).eqNullSafe(F.col(of_site)), "left")
            .select(*[cleaned.alias(c) if c == text else F.col(f"`{c}`") for c in pages.columns],
                    count.cast("long").alias(dropped)))
