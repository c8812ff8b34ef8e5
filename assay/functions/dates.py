"""Date helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_date(as_of: dt.date | str | None) -> dt.date:
    """The check date: the given date, or today in UTC."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def calendar_age(birth: Column, as_of: dt.date) -> Column:
    """Age counted in calendar-year boundaries: ``year(as_of) - year(birth)``; birthdays ignored."""
    return F.lit(as_of.year) - F.year(birth)
