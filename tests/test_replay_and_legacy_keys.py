"""Queries without a fixed output, checked against brute force."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetpulse import jobs
from fleetpulse.functions.times import parse_local_time
from fleetpulse.sources.tables import Tables
from tests.conftest import data_root


def test_wall_clock_store_keeps_first_inserted(spark):
    d = os.path.join(data_root(), "sf0.01")
    keys = jobs.wall_clock_times(spark, d).collect()
    first = {}
    for r in keys:
        k = (r["unit_id"], r["wall_time"])
        first[k] = min(first.get(k, r["reading_id"]), r["reading_id"])
    got = {(r["unit_id"], r["wall_time"]): r["reading_id"] for r in jobs.wall_clock_store_compat(spark, d).collect()}
    assert got == first


def test_replayed_answers_stay_inside_their_windows(spark):
    d = os.path.join(data_root(), "sf0.001")
    t = Tables(spark, d)
    cells = jobs.fetch_generation(spark, d, as_of=dt.datetime(2024, 4, 2, tzinfo=dt.timezone.utc))
    zones = t.areas.select("area_code", "time_zone")
    placed = (cells.join(zones, "area_code")
              .withColumn("ts", parse_local_time("time_raw", "time_zone"))
              .join(t.fetch_windows.select("window_id", "start_ts", "end_ts"), "window_id"))
    assert placed.count() == cells.count() > 0
    assert placed.filter(F.col("ts").isNull() | (F.col("ts") < F.col("start_ts")) | (F.col("ts") > F.col("end_ts"))) \
        .count() == 0
    assert cells.select("cell_id").distinct().count() == cells.count()
    assert placed.groupBy("window_id", "pos", "ts").count().filter("count > 1").count() == 0
