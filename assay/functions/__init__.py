"""Column functions shared by the operators: exact rounding, seeded draws and calendar ages."""

from assay.functions.dates import calendar_age
from assay.functions.draws import draw
from assay.functions.rounding import percent, round_ratio

__all__ = ["calendar_age", "draw", "percent", "round_ratio"]
