"""Streams over a stored table in many unordered parts give the result of one ordered file."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetpulse import jobs


def rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else str(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def scattered(spark, small_dir, tmp_path_factory):
    """The tables with those that streams read in 150 parts, dealt at random."""
    folder = str(tmp_path_factory.mktemp("scattered"))
    for name in ("areas", "units", "production", "fetched_cells", "export_files", "export_lines"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        parts = 150 if name in ("production", "fetched_cells", "export_files") else 1
        table.repartition(parts, F.rand(1)).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", ["stream_ingest_cells", "stream_late_readings", "stream_fleet_report", "stream_ingest_exports",
                                 "stream_low_transitions", "stream_area_hourly_output"])
def test_parts_in_any_order_give_the_same_rows(spark, small_dir, scattered, job):
    expected = rows(getattr(jobs, job)(spark, small_dir))
    assert rows(getattr(jobs, job)(spark, scattered)) == expected != []
