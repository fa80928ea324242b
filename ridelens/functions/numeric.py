"""Numeric helpers: rounding and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Means are rounded through a fixed-point decimal so that a value such as
# 1.005 rounds half away from zero the same way in every engine.
ROUNDING_DECIMAL = "decimal(28,8)"


def round_half_up(col: Column | str, scale: int = 2) -> Column:
    """Round a double half away from zero; NaN, infinite or huge values give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.try_cast(ROUNDING_DECIMAL), scale).try_cast("double")


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """part * 100 / whole, rounded half away from zero; NULL when whole is 0 or NULL."""
    return round_half_up(F.try_divide(part * F.lit(100.0), whole), scale)
