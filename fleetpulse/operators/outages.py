"""How long low-output outages last, and what that says about those still going on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse import config
from fleetpulse.functions.thresholds import is_low
from fleetpulse.session import checkpoint_root

HOUR_MICROS = 3_600_000_000


def outages(production: DataFrame, units: DataFrame, ratio: float = config.LOW_RATIO) -> DataFrame:
    """Maximal runs of low readings of units with a capacity; readings without a value don't count.

    ``ended`` tells whether a later reading is not low. The length ``micros`` runs
    from the first low reading to that later one, or else to the unit's last.
    """
    able = units.where(F.col("nominal") > 0).select("unit_id", "name", "area_code", "nominal")
    rows = (production.where(F.col("value").isNotNull()).join(able, "unit_id")
            .select("unit_id", "name", "area_code", "ts", is_low("value", "nominal", ratio).alias("low")))
    unit = Window.partitionBy("unit_id")
    in_time = unit.orderBy("ts")
    changes = (rows.withColumn("last_ts", F.max("ts").over(unit)).withColumn("before", F.lag("low").over(in_time))
               .where(~F.col("low").eqNullSafe(F.col("before")))
               .withColumn("back_ts", F.lead("ts").over(in_time)))
    until = F.coalesce("back_ts", "last_ts")
    return changes.where("low").select(
        "area_code", "unit_id", "name", F.col("ts").alias("low_since"), F.col("back_ts").isNotNull().alias("ended"),
        (F.unix_micros(until) - F.unix_micros("ts")).alias("micros"))


def return_to_service_outlook(production: DataFrame, units: DataFrame, horizon_hours: float = config.OUTLOOK_HOURS,
                              ratio: float = config.LOW_RATIO) -> DataFrame:
    """For each unit that is low now, the chance that it is back within ``horizon_hours``.

    The chance is a Kaplan-Meier estimate over all outages of the unit's area:
    outages still going on count for as long as they have lasted. It is null when
    no outage of the area has lasted longer. Windows run over one row per area
    and distinct length, of which hourly readings give few.
    """
    checkpoint_root(production.sparkSession)
    found = outages(production, units, ratio).checkpoint()
    lengths = found.groupBy("area_code", "micros").agg(F.count("*").alias("n"), F.count_if("ended").alias("ended"))
    area = Window.partitionBy("area_code")
    longer = area.orderBy(F.desc("micros")).rowsBetween(Window.unboundedPreceding, -1)
    soon = area.orderBy("micros").rangeBetween(1, round(horizon_hours * HOUR_MICROS))
    chances = (lengths.withColumn("longer_outages", F.coalesce(F.sum("n").over(longer), F.lit(0)))
               .withColumn("stays", 1 - F.col("ended") / (F.col("n") + F.col("longer_outages")))
               .withColumn("return_chance", F.when(F.col("longer_outages") > 0,
                                                   1 - F.coalesce(F.product("stays").over(soon), F.lit(1.0))))
               .select("area_code", "micros", "longer_outages", "return_chance"))
    return (found.where(~F.col("ended")).join(chances, ["area_code", "micros"])
            .select("area_code", "unit_id", "name", "low_since", (F.col("micros") / HOUR_MICROS).alias("hours_low"),
                    "longer_outages", "return_chance"))
