"""Stateful streams over stored readings: low-set transitions and hourly output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse import config
from fleetpulse.functions.times import hour_floor
from fleetpulse.operators.transitions import STATE, status_changes
from fleetpulse.sources.store import Store, path_exists
from fleetpulse.sources.versions import Versions
from fleetpulse.streaming.sources import run_batches, run_until_caught_up

TRANSITION_SCHEMA = "unit_id BIGINT, ts TIMESTAMP, change STRING"
HOURLY_SCHEMA = "area_code STRING, hour_start TIMESTAMP, total_mw DOUBLE, readings BIGINT, units_reporting BIGINT"


def stream_low_transitions(readings, units: DataFrame, store: Store, checkpoint: str,
                           ratio: float = config.LOW_RATIO, wait: bool = True):
    """Record (unit_id, ts, change) whenever a unit enters or leaves the low set.

    ``readings`` is a stream or a replay. The newest counted reading of each
    unit is kept in the store between batches and restarts.
    """
    states = Versions(store, "low_states", STATE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes, state = status_changes(batch, units, states.read(states.latest(batch_id)), ratio)
        changes.write.mode("overwrite").parquet(store.part_path(f"low_transitions/batch={batch_id}"))
        states.save(batch_id, state)

    return run_batches(readings, handle, checkpoint, wait)


def low_transitions_table(store: Store) -> DataFrame:
    """All transitions recorded so far."""
    return store.side_table("low_transitions", TRANSITION_SCHEMA).select("unit_id", "ts", "change")


def stream_area_hourly_output(readings_stream: DataFrame, units: DataFrame, result_dir: str, checkpoint: str,
                              wait: bool = True):
    """Running hourly output per area; hours are updated when late rows arrive.

    No watermark is set, because blocks arrive days late; the aggregation
    state holds one row per (area, hour). Each batch's updated hours are
    written to their own batch folder (overwritten if the batch re-runs) and
    the current figures are the latest version of each hour.
    """
    spark = readings_stream.sparkSession
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    rows = readings_stream.join(units.select("unit_id", "area_code"), "unit_id", "inner")
    agg = (rows.groupBy("area_code", hour_floor("ts").alias("hour_start"))
           .agg(F.sum("value").alias("total_mw"), F.count(F.lit(1)).alias("readings"),
                F.collect_set("unit_id").alias("ids")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.select("area_code", "hour_start", "total_mw", "readings",
                      F.size("ids").cast("bigint").alias("units_reporting"),
                      F.lit(batch_id).cast("bigint").alias("version"))
         .write.mode("overwrite").parquet(os.path.join(result_dir, f"batch={batch_id}")))

    q = (agg.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    if wait:
        run_until_caught_up(q)
    return q


def hourly_output_table(spark, result_dir: str) -> DataFrame:
    """Current hourly figures: the latest written version of each (area, hour)."""
    if not path_exists(spark, result_dir):
        return spark.createDataFrame([], HOURLY_SCHEMA)
    v = spark.read.schema(HOURLY_SCHEMA + ", version BIGINT, batch BIGINT").parquet(result_dir)
    latest = v.groupBy("area_code", "hour_start").agg(F.max(F.struct("version", "total_mw", "readings",
                                                                     "units_reporting")).alias("r"))
    return latest.select("area_code", "hour_start", "r.total_mw", "r.readings", "r.units_reporting")
