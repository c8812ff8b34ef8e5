"""Exact half-up rounding of ratios.

Percentages are reported to two places, rounded half away from zero. Computing ``100 * a / b`` with
decimal division and then rounding rounds twice (the quotient is first cut to the division's result
scale), and a double loses exactness altogether. Here both operands are scaled to whole units and the
rounded quotient is taken with exact integral division, so the result is right for any table size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operands are brought to integers at this scale; money has two decimals, counts none.
_OPERAND_SCALE = 2


def _as_units(c: Column) -> Column:
    return (c.cast("decimal(38,2)") * F.lit(10**_OPERAND_SCALE)).cast("decimal(38,0)")


def round_ratio(num: Column, den: Column, places: int, result_type: str) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, cast to ``result_type``.

    NULL when either side is NULL or ``den`` is zero. Operands must be integers or decimals with at
    most two decimals (counts and money), which keeps the arithmetic exact.
    """
    n = _as_units(num)
    d = _as_units(den)
    scale = F.lit(2 * 10**places).cast("decimal(38,0)")
    q = F.call_function("div", F.abs(n) * scale + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed.cast("decimal(38,0)") / F.lit(10**places).cast("decimal(38,0)")
    return F.when(d != 0, value.try_cast(result_type))


def percent(num: Column, den: Column, result_type: str = "decimal(5,2)") -> Column:
    """``100 * num / den`` rounded half up to two places; NULL on a zero or NULL denominator."""
    return round_ratio(num.cast("decimal(38,2)") * F.lit(100), den, 2, result_type)
