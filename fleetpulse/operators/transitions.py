"""When units enter and leave the low-output set, as their readings arrive.

A reading counts if it is newer than all that arrived before it. Arrivals are
first reduced within short stretches of reading ids to those where the status
changes, so that no task holds or passes all readings of a unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse import config
from fleetpulse.functions.thresholds import is_low

STATE = "unit_id BIGINT, last_ts TIMESTAMP, is_low BOOLEAN"
SPAN = 1 << 20      # reading ids


def status_changes(readings: DataFrame, units: DataFrame, state: DataFrame,
                   ratio: float = config.LOW_RATIO) -> tuple[DataFrame, DataFrame]:
    """``unit_id, ts, change`` of a batch in arrival order (``reading_id``), and the new ``state``.

    ``state`` holds each unit's newest counted reading: its time and whether
    it was low. A unit's first reading changes its status only if it is low.
    Readings of unknown units are never low; those without a time don't count.
    """
    rows = (readings.join(units.select("unit_id", "nominal"), "unit_id", "left").where(F.col("ts").isNotNull())
            .select("unit_id", "reading_id", "ts", is_low("value", "nominal", ratio).alias("low"),
                    F.floor(F.col("reading_id") / SPAN).alias("span")))
    before = Window.partitionBy("unit_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.groupBy("unit_id", "span").agg(F.max("ts").alias("top")).join(state, "unit_id", "left").select(
        "unit_id", "span", F.greatest("last_ts", F.max("top").over(before)).alias("top"))
    inside = Window.partitionBy("unit_id", "span").orderBy("reading_id", "ts")
    newest = F.greatest("top", F.max("ts").over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    counted = rows.join(tops, ["unit_id", "span"]).withColumn("newest", newest) \
        .where(F.col("newest").isNull() | (F.col("ts") > F.col("newest")))
    # the first and last one of a stretch stay, so that statuses can be compared across stretches
    steps = counted.withColumns({"was": F.lag("low").over(inside), "next": F.lead("low").over(inside)}) \
        .where(F.col("was").isNull() | F.col("next").isNull() | (F.col("was") != F.col("low"))) \
        .select("unit_id", "ts", "low", F.lit(True).alias("arrived")).checkpoint()
    known = steps.union(state.select("unit_id", "last_ts", "is_low", F.lit(False)))
    was_low = F.coalesce(F.lag("low").over(Window.partitionBy("unit_id").orderBy("ts")), F.lit(False))
    changes = known.withColumn("was_low", was_low).where(F.col("arrived") & (F.col("low") != F.col("was_low"))) \
        .select("unit_id", "ts", F.when(F.col("low"), "entered").otherwise("left").alias("change"))
    newer = known.groupBy("unit_id").agg(F.max("ts").alias("last_ts"), F.max_by("low", "ts").alias("is_low"))
    return changes, newer
