"""The low-output rule and capacity percentages, in double arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_low(value="value", nominal="nominal", ratio: float = config.LOW_RATIO) -> Column:
    """value < ratio x nominal with nominal > 0; never null.

    Negative values are low, exactly the ratio is not, -inf is low and +inf
    is not. The ratio stays a double literal: as a decimal its product with
    an integral capacity would round differently.
    """
    v, n = _col(value), _col(nominal)
    cond = v.isNotNull() & n.isNotNull() & (n > 0) & (v < F.lit(float(ratio)) * n)
    return F.coalesce(cond, F.lit(False))


def at_or_above(value="value", nominal="nominal", ratio: float = config.LOW_RATIO) -> Column:
    """A non-null value that reaches the low threshold (the unit was fine)."""
    v, n = _col(value), _col(nominal)
    return F.coalesce(v.isNotNull() & (v >= F.lit(float(ratio)) * n), F.lit(False))


def pct_of_nominal(value="value", nominal="nominal") -> Column:
    """100 x value / nominal, null when either is null or the capacity is 0."""
    v, n = _col(value), _col(nominal)
    return F.when(n != 0, F.lit(100.0) * v / n)
