"""Time-text parsing agrees with Python's zoneinfo on generated local times."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

from fleetpulse.functions.times import parse_local_time

ZONES = ["Europe/Paris", "Europe/London", "Europe/Helsinki", "Europe/Madrid", "UTC"]


def _expected(local: dt.datetime, zone: str, layout: str):
    if layout == "offset":
        return local - dt.timedelta(hours=1)          # texts below carry +01:00
    if layout == "z":
        return local
    aware = local.replace(tzinfo=ZoneInfo(zone), fold=0)   # repeated hour: earlier offset
    return aware.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_parse_matches_zoneinfo(spark):
    rng = random.Random(7)
    starts = [dt.datetime(2024, 3, 30), dt.datetime(2024, 10, 26), dt.datetime(2025, 3, 29)]
    rows, expected = [], []
    for _ in range(400):
        local = rng.choice(starts) + dt.timedelta(minutes=rng.randrange(0, 3 * 24 * 60, 30))
        zone = rng.choice(ZONES)
        layout = rng.choice(["naive", "naive_t", "no_secs", "offset", "z"])
        text = {"naive": local.strftime("%Y-%m-%d %H:%M:%S"),
                "naive_t": local.strftime("%Y-%m-%dT%H:%M:%S"),
                "no_secs": local.strftime("%Y-%m-%d %H:%M"),
                "offset": local.strftime("%Y-%m-%d %H:%M:%S") + "+01:00",
                "z": local.strftime("%Y-%m-%dT%H:%M:%SZ")}[layout]
        rows.append((text, zone))
        expected.append(_expected(local, zone, "naive" if layout in ("naive_t", "no_secs") else layout))
    df = spark.createDataFrame(rows, "t string, z string")
    got = [r[0] for r in df.select(parse_local_time("t", "z")).collect()]
    assert got == expected
