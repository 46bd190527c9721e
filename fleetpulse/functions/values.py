"""Column expressions for reading MW values from provider and export text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse import config

# A plain decimal number, optionally signed, with an optional exponent.
# 'inf', 'nan', '1.234,5' and '12..5' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text) -> Column:
    """True when a value cell means "no reading": null, empty, 'nan' or '-nan'."""
    t = _col(text)
    return t.isNull() | F.lower(F.trim(t)).isin(*config.BLANK_TOKENS)


def parse_mw(text) -> Column:
    """The number in a value cell, or null when it is not a finite decimal."""
    t = F.trim(_col(text))
    number = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), number)


def is_consumption(metric) -> Column:
    return F.lower(F.trim(_col(metric))) == F.lit(config.CONSUMPTION_METRIC)


def plain_decimal(value: Column) -> Column:
    """Shortest decimal text that reads back, without exponent and with '.0' when
    whole; null when the value is null or not finite."""
    text = value.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))
    return F.when(finite, F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text))


def signed_mw(value, metric) -> Column:
    """Consumption channels are sent positive; store them negative. -0 becomes 0."""
    v = _col(value)
    out = F.when(is_consumption(metric), -v).otherwise(v)
    return F.when(out == 0.0, F.lit(0.0)).otherwise(out)


def joint_order(major, minor) -> Column:
    """One number that sorts like the pair of two whole numbers, ``minor`` not being negative.

    Unlike a struct it can be compared in hash aggregates, which sort no rows.
    """
    return _col(major).cast("decimal(18,0)") * F.lit(Decimal(2 ** 63)) + _col(minor).cast("decimal(19,0)")


def is_kind(production_type, kind: str = config.DEFAULT_KIND) -> Column:
    """Production type contains ``kind``, ignoring case."""
    return F.lower(_col(production_type)).contains(kind.lower())
