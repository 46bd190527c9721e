"""Hourly series and outage outlooks on small made-up fleets."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.outages import return_to_service_outlook
from fleetpulse.operators.series import complete_hourly_series

START = dt.datetime(2024, 1, 1)
READINGS = "unit_id bigint, ts timestamp, value double"


def readings(spark, rows):
    return spark.createDataFrame([(u, START + dt.timedelta(hours=h), v) for u, h, v in rows], READINGS)


def series_of(spark, rows):
    found = complete_hourly_series(readings(spark, rows)).withColumn("h", (F.unix_micros("hour_start") / 3.6e9).cast("int"))
    first = found.agg(F.min("h")).first()[0]
    return [(r.unit_id, r.h - first, r.value, r.status) for r in found.orderBy("unit_id", "h").collect()]


def test_short_holes_lie_on_a_line_and_long_ones_stay_empty(spark):
    rows = [(1, 0, 10.0), (1, 0.5, 20.0), (1, 3, 30.0), (1, 7, 50.0), (1, 8, None), (1, 9, 70.0)]
    assert series_of(spark, rows) == [
        (1, 0, 15.0, "measured"), (1, 1, 20.0, "filled"), (1, 2, 25.0, "filled"), (1, 3, 30.0, "measured"),
        (1, 4, None, "missing"), (1, 5, None, "missing"), (1, 6, None, "missing"), (1, 7, 50.0, "measured"),
        (1, 8, 60.0, "filled"), (1, 9, 70.0, "measured")]


def test_readings_without_a_finite_value_only_extend_the_series(spark):
    rows = [(1, 0, None), (1, 2, 5.0), (1, 3, math.inf), (1, 4, math.nan), (2, 1, None)]
    assert series_of(spark, rows) == [
        (1, 0, None, "missing"), (1, 1, None, "missing"), (1, 2, 5.0, "measured"), (1, 3, None, "missing"),
        (1, 4, None, "missing"), (2, 1, None, "missing")]
    assert complete_hourly_series(readings(spark, [])).count() == 0


def outlook(spark, lengths, open_lengths, **options):
    """Outlooks of units (one outage each) by hours low; the first ``lengths`` have ended."""
    rows, units = [], []
    for unit, (hours, ended) in enumerate([(n, True) for n in lengths] + [(n, False) for n in open_lengths]):
        units.append((unit, f"U {unit}", "A", 100.0))
        rows += [(unit, -1, 90.0), (unit, 0, 1.0), (unit, hours, 90.0 if ended else 1.0), (unit, hours + 1, None)]
    units = spark.createDataFrame(units, "unit_id bigint, name string, area_code string, nominal double")
    found = return_to_service_outlook(readings(spark, rows), units, **options).collect()
    return {r.hours_low: (r.longer_outages, r.return_chance) for r in found}


def test_chance_counts_unended_outages_as_long_as_they_lasted(spark):
    found = outlook(spark, [5, 10, 10, 20, 60], [8, 30, 100])
    # after 8 hours: 2 of the 6 others end at 10 hours, 1 of the remaining 4 at 20
    assert found[8.0] == (6, pytest.approx(1 - 4 / 6 * 3 / 4))
    assert found[30.0] == (2, 0.0)
    assert found[100.0] == (0, None)
    assert outlook(spark, [5, 10, 10, 20, 60], [8, 30, 100], horizon_hours=30)[30.0] == (2, pytest.approx(0.5))


def test_no_outlook_without_an_outage(spark):
    assert outlook(spark, [3, 4], []) == {}
