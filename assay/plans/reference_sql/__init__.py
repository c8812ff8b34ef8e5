"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each ``<query>.sql`` file in this folder computes what the query of the same name returns, over
the book tables registered as views under their table names, with the valuation date pinned at
2026-07-01. The test suite runs the Spark query and this SQL over the same Parquet files and
compares the rows. Percentages are computed in integer hundredths, ``(20000 * a + b) // (2 * b)``,
which is exact half-up rounding for non-negative operands.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    folder = resources.files(__package__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
