"""Approximate aggregates cheap enough to run over the whole stored history.

Both use mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), so partial aggregation on each executor sends one small
sketch per group through the shuffle whatever the group's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.thresholds import pct_of_nominal
from fleetpulse.functions.times import utc_day
from fleetpulse.operators.status import registered_readings


def approx_reporting_units_daily(production: DataFrame, units: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting units per area and UTC day (relative error ~``rsd``)."""
    rows = registered_readings(production.select("unit_id", "ts"), units)
    return (rows.groupBy("area_code", utc_day("ts").alias("day"))
            .agg(F.round(F.approx_count_distinct("unit_id", rsd)).cast("double").alias("units_estimate")))


def approx_output_percentiles(production: DataFrame, units: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of output as % of capacity, per area."""
    rows = registered_readings(production.select("unit_id", "value"), units)
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != F.lit(float("inf")))
    pct = rows.filter(finite & (F.col("nominal") > 0)).select("area_code", pct_of_nominal().alias("pct"))
    q = F.percentile_approx("pct", [0.05, 0.5, 0.95], accuracy)
    g = pct.groupBy("area_code").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("area_code", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95"))
