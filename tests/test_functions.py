"""Column functions: time texts, value texts, the low rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetpulse.functions.thresholds import is_low, pct_of_nominal
from fleetpulse.functions.times import format_local_with_offset, parse_local_time
from fleetpulse.functions.values import is_blank, parse_mw, signed_mw

UTC = dt.timezone.utc


def _ts(*a):
    return dt.datetime(*a)


def test_parse_local_time_forms(spark):
    rows = [
        ("2024-03-30 14:00:00+01:00", "Europe/Paris", _ts(2024, 3, 30, 13)),
        ("2024-03-30T14:00:00+01:00", "Europe/Paris", _ts(2024, 3, 30, 13)),
        ("2024-03-30T13:00:00Z", "Europe/Paris", _ts(2024, 3, 30, 13)),
        ("2024-03-30 14:00:00", "Europe/Paris", _ts(2024, 3, 30, 13)),
        ("2024-03-30 14:00", "Europe/Paris", _ts(2024, 3, 30, 13)),
        ("  2024-03-30 14:00:00+01:00 ", "Europe/Paris", _ts(2024, 3, 30, 13)),
        ("2024-03-31 02:30:00", "Europe/Paris", _ts(2024, 3, 31, 1, 30)),   # skipped hour moves forward
        ("2024-10-27 02:30:00", "Europe/Paris", _ts(2024, 10, 27, 0, 30)),  # repeated hour: earlier offset
        ("2024-03-30 14:00:00", "Europe/Helsinki", _ts(2024, 3, 30, 12)),
        ("2024-02-30 10:00:00", "Europe/Paris", None),
        ("2024-03-28 25:00:00", "Europe/Paris", None),
        ("2024-03-28 10:00:60", "Europe/Paris", None),
        ("31/03/2024 20h", "Europe/Paris", None),
        ("", "Europe/Paris", None),
        (None, "Europe/Paris", None),
    ]
    df = spark.createDataFrame([(r[0], r[1]) for r in rows], "t string, z string")
    got = [r["ts"] for r in df.select(parse_local_time("t", "z").alias("ts")).collect()]
    assert got == [r[2] for r in rows]


def test_parse_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-03-30 14:00:00", "Europe/Paris")], "t string, z string")
    q = df.select(F.unix_micros(parse_local_time("t", "z")).alias("m"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        a = q.first()["m"]
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        b = q.first()["m"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert a == b


def test_format_with_offset(spark):
    df = spark.createDataFrame([(_ts(2024, 3, 31, 1, 0), "Europe/Paris"), (_ts(2024, 3, 30, 13), "Europe/London")],
                               "ts timestamp, z string")
    got = [r[0] for r in df.select(format_local_with_offset("ts", "z")).collect()]
    assert got == ["2024-03-31 03:00:00+02:00", "2024-03-30 13:00:00+00:00"]


def test_value_texts(spark):
    texts = ["12.5", " -3 ", "1e3", "+.5", "0", "-0.0", "inf", "-inf", "nan", "-nan", "NaN", "", "  ",
             None, "oops", "1.234,5", "12..5", "#VALUE!", "1e999", "--"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(is_blank("t").alias("b"), parse_mw("t").alias("v")).collect()
    blank = [r["b"] for r in rows]
    vals = [r["v"] for r in rows]
    assert blank == [False, False, False, False, False, False, False, False, True, True, True, True, True,
                     True, False, False, False, False, False, False]
    assert vals[:6] == [12.5, -3.0, 1000.0, 0.5, 0.0, -0.0]
    assert all(v is None for v in vals[6:])


def test_signed_consumption_and_negative_zero(spark):
    df = spark.createDataFrame([(5.0, " Actual Consumption "), (0.0, "actual consumption"), (-5.0, "ACTUAL CONSUMPTION"),
                                (7.0, "Actual Aggregated")], "v double, m string")
    got = [r[0] for r in df.select(signed_mw("v", "m")).collect()]
    assert got == [-5.0, 0.0, 5.0, 7.0]
    assert str(got[1]) == "0.0"


def test_low_rule(spark):
    rows = [(-5.0, 100.0, True), (20.0, 100.0, False), (19.999, 100.0, True), (float("-inf"), 100.0, True),
            (float("inf"), 100.0, False), (None, 100.0, False), (-5.0, 0.0, False), (-5.0, None, False),
            (176.2, 881.0, True)]   # 0.2 * 881 is 176.20000000000002 in double arithmetic
    df = spark.createDataFrame([(r[0], r[1]) for r in rows], "value double, nominal double")
    got = [r[0] for r in df.select(is_low()).collect()]
    assert got == [r[2] for r in rows]
    pct = [r[0] for r in df.select(pct_of_nominal()).collect()]
    assert pct[0] == -5.0 and pct[6] is None and pct[7] is None
