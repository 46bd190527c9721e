"""Unbroken hourly series of stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse import config
from fleetpulse.functions.times import hour_floor, hours_between


def complete_hourly_series(production: DataFrame, longest_fill: int = config.FILL_HOURS) -> DataFrame:
    """One row per unit_id and UTC hour between its first and last reading, none left out.

    ``status`` is ``measured`` for an hour with finite values (``value`` is their
    mean), ``filled`` for one on the straight line between measured hours that
    start at most ``longest_fill`` hours apart, and else ``missing`` (null).

    Only measured hours and the ends of each series are sorted; every one of
    them then brings forth the hours up to the next, so holes cost no shuffle.
    """
    finite = ~F.isnan("value") & (F.abs("value") != float("inf"))
    hours = (production.groupBy("unit_id", hour_floor("ts").alias("first"))
             .agg(F.avg(F.when(finite, F.col("value"))).alias("known")))
    in_time = Window.partitionBy("unit_id").orderBy("first")
    at_an_end = F.lag("first").over(in_time).isNull() | F.lead("first").over(in_time).isNull()
    marks = (hours.withColumn("at_an_end", at_an_end).where(F.col("at_an_end") | F.col("known").isNotNull())
             .withColumn("next", F.lead("first").over(in_time)).withColumn("next_known", F.lead("known").over(in_time))
             .withColumn("span", F.coalesce(hours_between("next", "first"), F.lit(1)).cast("int")))
    each = marks.select("*", F.explode(F.sequence(F.lit(0), F.col("span") - 1)).alias("i"))
    slope = (F.col("next_known") - F.col("known")) / F.col("span")
    line = F.when(F.col("span") <= longest_fill, F.col("known") + F.col("i") * slope)
    value = F.when(F.col("i") == 0, F.col("known")).otherwise(line)
    hour_start = F.timestamp_micros(F.unix_micros("first") + F.col("i") * F.lit(3_600_000_000))
    return (each.select("unit_id", hour_start.alias("hour_start"), value.alias("value"), "i")
            .select("unit_id", "hour_start", "value",
                    F.when(F.col("value").isNull(), "missing").when(F.col("i") == 0, "measured")
                    .otherwise("filled").alias("status")))
