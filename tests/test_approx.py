"""Approximate aggregates stay within their stated error of exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from fleetpulse.operators import approx, cells
from fleetpulse.sources.tables import Tables
from tests.conftest import data_root


def _within_rank(sorted_vals, value, q, n):
    target = math.ceil(q * n)
    lo, hi = max(1, target - math.floor(0.01 * n)), min(n, target + math.floor(0.01 * n))
    return value in sorted_vals[lo - 1:hi]


def test_reporting_units_within_five_percent(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    est = {(r["area_code"], r["day"]): r["units_estimate"]
           for r in approx.approx_reporting_units_daily(t.production, t.units).collect()}
    rows = t.production.join(t.units, "unit_id").groupBy("area_code", F.to_date("ts").alias("day")) \
        .agg(F.count_distinct("unit_id").alias("n")).collect()
    exact = {(r["area_code"], r["day"]): r["n"] for r in rows}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_output_percentiles_rank_error(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    got = {r["area_code"]: r for r in approx.approx_output_percentiles(t.production, t.units).collect()}
    rows = (t.production.join(t.units, "unit_id")
            .filter((F.col("nominal") > 0) & F.col("value").isNotNull() & (F.abs("value") != float("inf")))
            .select("area_code", (100.0 * F.col("value") / F.col("nominal")).alias("p")).collect())
    vals = {}
    for r in rows:
        vals.setdefault(r["area_code"], []).append(r["p"])
    for area, v in vals.items():
        v.sort()
        g = got[area]
        assert g["n"] == len(v)
        for q, c in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert _within_rank(v, g[c], q, len(v)), (area, c)


def test_fetch_delay_quantiles_rank_error(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.01"))
    got = {(r["area_code"], r["mode"]): r
           for r in cells.approx_fetch_delay_quantiles(t.fetched_cells, t.areas, t.fetch_windows).collect()}
    vals = {}
    for r in cells._delays(t.fetched_cells, t.areas, t.fetch_windows).collect():
        vals.setdefault((r["area_code"], r["mode"]), []).append(r["delay_hours"])
    assert set(got) == set(vals)
    for k, v in vals.items():
        v.sort()
        assert got[k]["n"] == len(v)
        assert _within_rank(v, got[k]["p50"], 0.5, len(v)) and _within_rank(v, got[k]["p95"], 0.95, len(v))
