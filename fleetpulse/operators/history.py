"""What each hour of deliveries changed: the report's figures as of every past run.

Runs are not repeated. A unit's newest reading and an area's newest time only
move forward, so running maxima over the runs give their state after each one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse import config
from fleetpulse.functions.thresholds import is_low
from fleetpulse.functions.times import format_local, hour_floor

HISTORY_SCHEMA = ("area_code STRING, run_hour TIMESTAMP, new_readings BIGINT, latest_ts TIMESTAMP, load_factor_pct DOUBLE, "
                  "low_count BIGINT, entered ARRAY<STRING>, recovered ARRAY<STRING>")


def run_history(newest: DataFrame, added: DataFrame, units: DataFrame, ratio: float = config.LOW_RATIO) -> DataFrame:
    """One row per area and UTC hour of ``fetched_at`` that added readings to the area.

    ``newest`` (``unit_id, last_ts, value``) is the newest reading of each unit
    before the first run, ``added`` (``unit_id, ts, value, fetched_at``) what
    the runs added. ``entered`` and ``recovered`` name the units whose newest
    reading became low, or stopped being low.
    """
    before = F.lit(None).cast("timestamp")      # sorts before every run
    readings = (added.select("unit_id", "ts", "value", hour_floor("fetched_at").alias("run_hour"))
                .union(newest.select("unit_id", "last_ts", "value", before))
                .join(units.select("unit_id", "name", "area_code", "nominal"), "unit_id")
                .withColumn("low", is_low("value", "nominal", ratio)))
    so_far = lambda *keys: Window.partitionBy(*keys).orderBy("run_hour").rowsBetween(Window.unboundedPreceding, 0)
    runs = (readings.groupBy("area_code", "run_hour").agg(F.count("*").alias("new_readings"), F.max("ts").alias("top"))
            .withColumn("latest_ts", F.max("top").over(so_far("area_code"))).where(F.col("run_hour").isNotNull()).drop("top"))

    capacity = units.groupBy("area_code").agg(F.sum("nominal").alias("capacity"))
    at_newest = readings.select("area_code", F.col("ts").alias("latest_ts"), "value", "low", F.col("run_hour").alias("came"))
    snapshots = (runs.join(at_newest, ["area_code", "latest_ts"])
                 .where(F.col("came").isNull() | (F.col("came") <= F.col("run_hour")))
                 .groupBy("area_code", "run_hour").agg(F.sum("value").alias("output"), F.count_if("low").alias("low_count")))

    state = F.max(F.struct("ts", "low")).over(so_far("unit_id"))
    steps = (readings.groupBy("unit_id", "area_code", "name", "run_hour")
             .agg(F.max("ts").alias("ts"), F.max_by("low", "ts").alias("low")).withColumn("low", state["low"])
             .withColumn("was_low", F.coalesce(F.lag("low").over(Window.partitionBy("unit_id").orderBy("run_hour")), F.lit(False))))
    names = lambda low: F.array_sort(F.collect_set(F.when((F.col("low") == low) & (F.col("was_low") != low), F.col("name"))))
    changes = (steps.where(F.col("run_hour").isNotNull()).groupBy("area_code", "run_hour")
               .agg(names(True).alias("entered"), names(False).alias("recovered")))
    load = F.when(F.col("capacity") > 0, 100.0 * F.col("output") / F.col("capacity"))
    return (runs.join(snapshots, ["area_code", "run_hour"]).join(changes, ["area_code", "run_hour"])
            .join(capacity, "area_code", "left")
            .select("area_code", "run_hour", "new_readings", "latest_ts", F.coalesce(load, F.lit(0.0)).alias("load_factor_pct"),
                    "low_count", "entered", "recovered"))


def run_messages(history: DataFrame, areas: DataFrame) -> DataFrame:
    """A short message for the first run that reached each newest time of an area."""
    first = history.groupBy("area_code", "latest_ts").agg(
        F.min_by(F.struct("load_factor_pct", "low_count", "entered", "recovered"), "run_hour").alias("r"))
    r = first.join(F.broadcast(areas.select("area_code", "time_zone")), "area_code").select("area_code", "latest_ts", "time_zone", "r.*")
    lines = F.array(
        F.concat(F.lit("📊 Rapport de production - "), format_local("latest_ts", "time_zone")),
        F.format_string("🏭 Facteur de charge du parc : %.1f%%", "load_factor_pct"),
        F.format_string("⚠️ Unités < 20%% de leur nominal : %d", "low_count"),
        F.concat(F.lit("🔸 "), F.array_join("entered", ", ")), F.concat(F.lit("🔹 "), F.array_join("recovered", ", ")))
    return r.select("area_code", F.col("latest_ts").alias("report_ts"), F.array_join(lines, "\n").alias("message"))
