"""Fleet status: per-unit summaries, the area snapshot, low and silent units.

Everything here derives from one per-unit summary of the readings: the
production table is shuffled once by ``unit_id`` (with map-side partial
aggregation, so a chatty unit does not overload a task), and every status
figure is computed from that registry-sized table. An area's newest time
``T`` is the largest ``last_ts`` of its units, and because readings are
unique on (unit_id, ts) a unit has a row at ``T`` exactly when its own
``last_ts`` equals ``T``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse import config
from fleetpulse.functions.thresholds import at_or_above, is_low, pct_of_nominal
from fleetpulse.functions.times import days_between, format_local, hour_floor, utc_day
from fleetpulse.session import checkpoint_root

UNIT_COLUMNS = ["unit_id", "name", "area_code", "nominal", "installation_date"]


def _ts_lit(as_of: _dt.datetime):
    return F.lit(as_of).cast("timestamp")


def registered_readings(production: DataFrame, units: DataFrame) -> DataFrame:
    """Readings of registered units, with the unit's area and capacity.

    ``units`` is a registry-sized dimension; the planner broadcasts it when
    its measured size is under the broadcast threshold and falls back to a
    sort-merge join otherwise.
    """
    return production.join(units.select(*UNIT_COLUMNS), "unit_id", "inner")


def unit_summary(production: DataFrame, units: DataFrame,
                 ratio: float = config.LOW_RATIO) -> DataFrame:
    """One row per registered unit with readings: first/last time, newest value,
    the last time it was at or above the low threshold, and counts."""
    rows = registered_readings(production, units)
    return (rows.groupBy("unit_id")
            .agg(F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"),
                 F.max_by("value", "ts").alias("last_value"),
                 F.max(F.when(at_or_above("value", "nominal", ratio), F.col("ts"))).alias("last_ok_ts"),
                 F.count(F.lit(1)).alias("readings"),
                 F.count("value").alias("valued")))


def merge_summaries(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Combine two per-unit summaries of disjoint readings (all parts are mergeable)."""
    both = older.unionByName(newer)
    return (both.groupBy("unit_id")
            .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                 F.max_by("last_value", "last_ts").alias("last_value"),
                 F.max("last_ok_ts").alias("last_ok_ts"),
                 F.sum("readings").alias("readings"), F.sum("valued").alias("valued")))


def newest_status(production: DataFrame, units: DataFrame, ratio: float = config.LOW_RATIO) -> DataFrame:
    """Every registered unit with its summary and ``low_latest``, which need no look at the rest of its area."""
    return (units.select(*UNIT_COLUMNS).join(unit_summary(production, units, ratio), "unit_id", "left")
            .withColumn("low_latest", low_by_newest(ratio)))


def low_by_newest(ratio: float):
    """The unit's own newest reading is low."""
    return F.col("last_ts").isNotNull() & is_low("last_value", "nominal", ratio)


def unit_status(production: DataFrame, units: DataFrame,
                ratio: float = config.LOW_RATIO,
                tolerance_minutes: float = config.SILENCE_TOLERANCE_MINUTES) -> DataFrame:
    """Every registered unit with its summary and status flags.

    Adds the area's newest time ``area_ts``, ``in_snapshot`` (a row at it),
    ``low_now`` (low in the snapshot), ``low_latest`` (own newest row low) and
    ``missing`` (no row within the tolerance of ``area_ts``).
    """
    return status_from_summary(unit_summary(production, units, ratio), units, ratio, tolerance_minutes)


def status_from_summary(summary: DataFrame, units: DataFrame,
                        ratio: float = config.LOW_RATIO,
                        tolerance_minutes: float = config.SILENCE_TOLERANCE_MINUTES) -> DataFrame:
    """Status flags from a per-unit summary (see :func:`unit_status`).

    The registry-sized table is materialized, so whatever is derived from the
    result reads the readings once.
    """
    checkpoint_root(units.sparkSession)
    per_unit = units.select(*UNIT_COLUMNS).join(summary, "unit_id", "left").checkpoint()
    newest = per_unit.groupBy(F.col("area_code").alias("area")).agg(F.max("last_ts").alias("area_ts"))
    cutoff_micros = F.unix_micros(F.col("area_ts")) - F.lit(int(tolerance_minutes * 60_000_000))
    return (per_unit.join(newest, F.col("area_code").eqNullSafe(F.col("area")), "left").drop("area")
            .withColumn("in_snapshot", F.coalesce(F.col("last_ts") == F.col("area_ts"), F.lit(False)))
            .withColumn("low_latest", low_by_newest(ratio))
            .withColumn("low_now", F.col("in_snapshot") & F.col("low_latest"))
            .withColumn("missing", F.col("last_ts").isNull() | (F.unix_micros(F.col("last_ts")) < cutoff_micros)))


def fleet_snapshot_rows(production: DataFrame, units: DataFrame) -> DataFrame:
    """Rows of each area's units at exactly the area's newest time."""
    st = unit_status(production, units)
    return (st.filter("in_snapshot")
            .select("area_code", "unit_id", F.col("last_ts").alias("ts"), F.col("last_value").alias("value")))


def low_units_with_duration(production: DataFrame, units: DataFrame,
                            ratio: float = config.LOW_RATIO) -> DataFrame:
    """Units low in their area's snapshot, with fractional days below the threshold,
    counted from the last time at or above it (or the first reading)."""
    st = unit_status(production, units, ratio)
    return (st.filter("low_now")
            .select("area_code", "unit_id", "name", F.col("last_value").alias("value"), "nominal",
                    days_between(F.col("area_ts"), F.coalesce("last_ok_ts", "first_ts")).alias("days_low")))


def low_units_latest(production: DataFrame, units: DataFrame,
                     ratio: float = config.LOW_RATIO) -> DataFrame:
    """Registered units whose own newest reading is low, however old it is."""
    st = newest_status(production, units, ratio)
    return st.filter("low_latest").select("unit_id", "name", "area_code", "last_ts",
                                          F.col("last_value").alias("value"), "nominal")


def other_units(production: DataFrame, units: DataFrame,
                ratio: float = config.LOW_RATIO) -> DataFrame:
    """Dated units outside the low-by-newest-reading set (the age comparison cohort)."""
    st = newest_status(production, units, ratio)
    return (st.filter(F.col("installation_date").isNotNull() & ~F.col("low_latest"))
            .select("unit_id", "name", "area_code", "installation_date"))


def missing_units(production: DataFrame, units: DataFrame,
                  tolerance_minutes: float = config.SILENCE_TOLERANCE_MINUTES) -> DataFrame:
    """Units with no reading within the tolerance of their area's newest time."""
    st = unit_status(production, units, tolerance_minutes=tolerance_minutes)
    return st.filter("missing").select("area_code", "unit_id", "name", "last_ts")


def missing_units_by_day(production: DataFrame, units: DataFrame, areas: DataFrame,
                         tolerance_minutes: float = config.SILENCE_TOLERANCE_MINUTES) -> DataFrame:
    """Day-granular silence: the unit's newest reading falls on a local date
    before the date of the area's cutoff (``T`` minus the tolerance)."""
    st = unit_status(production, units, tolerance_minutes=tolerance_minutes)
    zones = F.broadcast(areas.select("area_code", "time_zone"))
    cutoff = F.timestamp_micros(F.unix_micros("area_ts") - F.lit(int(tolerance_minutes * 60_000_000)))
    last_day = F.to_date(format_local(F.col("last_ts"), F.col("time_zone"), "yyyy-MM-dd"))
    cutoff_day = F.to_date(format_local(cutoff, F.col("time_zone"), "yyyy-MM-dd"))
    return (st.join(zones, "area_code", "left")
            .filter(F.col("last_ts").isNull() | (last_day < cutoff_day))
            .select("area_code", "unit_id", "name", "last_ts"))


def unit_latest_reading(production: DataFrame) -> DataFrame:
    """Each unit_id's own newest reading, registered or not."""
    return (production.groupBy("unit_id")
            .agg(F.max("ts").alias("last_ts"), F.max_by("value", "ts").alias("value")))


def named_unit_latest(production: DataFrame, units: DataFrame, names: DataFrame) -> DataFrame:
    """Newest reading, however old, of each distinct ``name`` in ``names``; nulls when there is none."""
    asked = names.select("name").distinct().join(units.select("name", "unit_id"), "name", "left")
    latest = unit_latest_reading(production.join(asked.select("unit_id"), "unit_id", "left_semi"))
    return asked.join(latest, "unit_id", "left").select("name", "last_ts", "value")


def estimate_missing_capacities(production: DataFrame, units: DataFrame,
                                ratio: float = config.LOW_RATIO) -> DataFrame:
    """Units without a capacity, with their greatest finite output as an estimate of it.

    The estimate is null unless it is above 0; ``is_low`` judges the newest
    reading against it.
    """
    unknown = units.filter(F.col("nominal").isNull() | ~(F.col("nominal") > 0)).select("unit_id", "name", "area_code")
    finite = ~F.isnan("value") & (F.abs("value") != float("inf"))
    seen = (production.join(unknown.select("unit_id"), "unit_id", "left_semi").groupBy("unit_id")
            .agg(F.max(F.when(finite, F.col("value"))).alias("top"), F.max("ts").alias("last_ts"),
                 F.max_by("value", "ts").alias("last_value")))
    estimate = F.when(F.col("top") > 0, F.col("top"))
    return (unknown.join(seen, "unit_id", "left")
            .select("unit_id", "name", "area_code", estimate.alias("estimated_nominal"), "last_ts", "last_value",
                    F.coalesce(F.col("last_value") < F.lit(ratio) * estimate, F.lit(False)).alias("is_low")))


def with_estimated_capacities(units: DataFrame, estimates: DataFrame) -> DataFrame:
    """The registry with estimates in place of missing capacities, all else unchanged."""
    known = estimates.select("unit_id", "estimated_nominal")
    return (units.join(known, "unit_id", "left")
            .withColumn("nominal", F.coalesce("estimated_nominal", "nominal")).select(*units.columns))


def unit_time_bounds(production: DataFrame) -> DataFrame:
    """First and last time, row count and valued count per unit_id."""
    return (production.groupBy("unit_id")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("readings"), F.count("value").alias("valued")))


def _age_days(as_of: _dt.datetime):
    """Days from installation_date at 00:00 UTC to the instant ``as_of``."""
    start_micros = F.unix_date(F.col("installation_date")).cast("long") * F.lit(86_400_000_000)
    return (F.unix_micros(_ts_lit(as_of)) - start_micros) / F.lit(86_400_000_000.0)


def _whole_days(as_of: _dt.datetime):
    as_of_date = as_of.astimezone(_dt.timezone.utc).date()
    return F.datediff(F.lit(as_of_date), F.col("installation_date"))


def unit_ages(units: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Age of every dated unit: fractional days / 365.25 and whole days / 365.25."""
    return (units.filter(F.col("installation_date").isNotNull())
            .select("unit_id", (_age_days(as_of) / 365.25).alias("age_years"),
                    (_whole_days(as_of) / 365.25).alias("age_years_whole_days")))


def low_units_mean_age(production: DataFrame, units: DataFrame, as_of: _dt.datetime,
                       ratio: float = config.LOW_RATIO) -> DataFrame:
    """Per area, mean whole-day age / 365.25 of dated units low by their newest reading."""
    st = newest_status(production, units, ratio)
    return (st.filter(F.col("low_latest") & F.col("installation_date").isNotNull())
            .groupBy("area_code")
            .agg(F.avg(_whole_days(as_of) / 365.25).alias("avg_age_years"),
                 F.count(F.lit(1)).alias("units")))


def reading_low_flags(production: DataFrame, units: DataFrame,
                      ratio: float = config.LOW_RATIO) -> DataFrame:
    """Every reading with its low flag and percentage of capacity (unknown units: not low)."""
    rows = production.join(units.select("unit_id", "nominal"), "unit_id", "left")
    return rows.select("reading_id", "unit_id", "ts",
                       is_low("value", "nominal", ratio).alias("is_low"),
                       pct_of_nominal("value", "nominal").alias("pct_nominal"))


def unit_daily_summary(production: DataFrame, units: DataFrame,
                       ratio: float = config.LOW_RATIO) -> DataFrame:
    """Per unit_id and UTC day: counts, output range and mean, low readings."""
    rows = production.join(units.select("unit_id", "nominal"), "unit_id", "left")
    return (rows.groupBy("unit_id", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.count("value").alias("valued"),
                 F.min("value").alias("min_mw"), F.max("value").alias("max_mw"),
                 F.avg("value").alias("mean_mw"),
                 F.count_if(is_low("value", "nominal", ratio)).alias("low_readings")))


def unit_capacity_factor(production: DataFrame, units: DataFrame,
                         ratio: float = config.LOW_RATIO) -> DataFrame:
    """Per unit with capacity: mean value / nominal and share of low readings."""
    cap = units.filter(F.col("nominal") > 0).select("unit_id", "nominal")
    rows = production.join(cap, "unit_id", "inner")
    finite = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != F.lit(float("inf")))
    valued = F.count_if(finite)
    return (rows.groupBy("unit_id")
            .agg(F.count(F.lit(1)).alias("readings"), valued.alias("valued"),
                 F.avg(F.when(finite, F.col("value") / F.col("nominal"))).alias("capacity_factor"),
                 (F.count_if(finite & (F.col("value") < F.lit(float(ratio)) * F.col("nominal")))
                  / F.nullif(valued, F.lit(0))).alias("low_share")))


def area_load_factor_hourly(production: DataFrame, units: DataFrame) -> DataFrame:
    """Hourly output per area against the capacity of all the area's units."""
    rows = registered_readings(production, units)
    hourly = (rows.groupBy("area_code", hour_floor("ts").alias("hour_start"))
              .agg(F.sum("value").alias("total_mw"),
                   F.count_distinct("unit_id").alias("units_reporting")))
    capacity = units.groupBy("area_code").agg(F.sum("nominal").alias("capacity_mw"))
    lf = F.coalesce(F.when(F.col("capacity_mw") > 0, F.lit(100.0) * F.col("total_mw") / F.col("capacity_mw")),
                    F.lit(0.0))
    return (hourly.join(capacity, "area_code", "left")
            .select("area_code", "hour_start", "total_mw", "capacity_mw",
                    lf.alias("load_factor_pct"), "units_reporting"))


def area_status_counts(production: DataFrame, units: DataFrame, areas: DataFrame,
                       as_of: _dt.datetime, ratio: float = config.LOW_RATIO,
                       tolerance_minutes: float = config.SILENCE_TOLERANCE_MINUTES) -> DataFrame:
    """One dashboard row per area: registered, reporting, low, missing, never-seen
    unit counts and how many hours the area's data lags behind ``as_of``."""
    st = unit_status(production, units, ratio, tolerance_minutes)
    per_area = (st.groupBy("area_code")
                .agg(F.count(F.lit(1)).alias("units"),
                     F.count_if("in_snapshot").alias("reporting"),
                     F.count_if("low_now").alias("low"),
                     F.count_if("missing").alias("missing"),
                     F.count_if(F.col("last_ts").isNull()).alias("never_reported"),
                     F.max("last_ts").alias("area_ts")))
    behind = (F.unix_micros(_ts_lit(as_of)) - F.unix_micros("area_ts")) / F.lit(3_600_000_000.0)
    out = F.broadcast(areas.select("area_code")).join(per_area, "area_code", "left")
    return out.select("area_code",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("units", "reporting", "low", "missing", "never_reported")],
                      behind.alias("behind_hours"))


def orphan_readings(production: DataFrame, units: DataFrame) -> DataFrame:
    """Readings whose unit_id is not registered, summarised per unknown id."""
    return (production.join(units.select("unit_id"), "unit_id", "left_anti")
            .groupBy("unit_id")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def unit_registry_gaps(units: DataFrame) -> DataFrame:
    """One row per unit and registry-quality issue that applies to it."""
    issues = F.array(
        F.when((F.col("location") == config.PLACEHOLDER_LOCATION)
               & (F.col("production_type") == config.PLACEHOLDER_TYPE)
               & (F.col("installation_date") == F.lit(config.PLACEHOLDER_DATE)), F.lit("placeholder")),
        F.when(F.col("nominal").isNull(), F.lit("no capacity")),
        F.when(F.col("nominal") <= 0, F.lit("zero capacity")),
        F.when(F.col("installation_date").isNull(), F.lit("no date")),
        F.when(F.col("location").isNull(), F.lit("no location")),
    )
    return (units.select("unit_id", "name", F.explode(issues).alias("issue"))
            .filter(F.col("issue").isNotNull()))


def wall_clock_times(production: DataFrame, units: DataFrame, areas: DataFrame) -> DataFrame:
    """Each reading's legacy wall-clock key (area local time, offset dropped)
    and whether another reading of the unit shares it (repeated autumn hour)."""
    zones = F.broadcast(areas.select("area_code", "time_zone"))
    rows = (production.select("reading_id", "unit_id", "ts", "value")
            .join(units.select("unit_id", "area_code"), "unit_id", "inner")
            .join(zones, "area_code", "left")
            .withColumn("wall_time", format_local(F.col("ts"), F.col("time_zone"))))
    same_key = Window.partitionBy("unit_id", "wall_time")
    return rows.withColumn("collides", F.count(F.lit(1)).over(same_key) > 1)


def wall_clock_store(production: DataFrame, units: DataFrame, areas: DataFrame) -> DataFrame:
    """The store keyed by wall-clock text: per unit and key the first inserted reading."""
    w = wall_clock_times(production, units, areas)
    g = w.groupBy("unit_id", "wall_time").agg(F.min(F.struct("reading_id", "ts", "value")).alias("f"))
    return g.select(F.col("f.reading_id").alias("reading_id"), "unit_id", "wall_time",
                    F.col("f.ts").alias("ts"), F.col("f.value").alias("value"))


def low_output_episodes(production: DataFrame, units: DataFrame, ratio: float = config.LOW_RATIO) -> DataFrame:
    """Maximal runs of consecutive low readings per registered unit.

    Gaps and islands: in each unit's time order a low row after a non-low
    row (or first) starts an episode; a running count of starts numbers the
    episodes. One ordered window per unit, bounded by the unit's own series
    (readings are unique per unit and instant).
    """
    rows = (production.select("unit_id", "ts", "value")
            .join(units.select("unit_id", "nominal"), "unit_id", "inner")
            .withColumn("low", is_low("value", "nominal", ratio)))
    in_time = Window.partitionBy("unit_id").orderBy("ts")
    whole = Window.partitionBy("unit_id")
    starts = F.col("low") & ~F.coalesce(F.lag("low").over(in_time), F.lit(False))
    marked = (rows.withColumn("start", starts.cast("int"))
              .withColumn("episode", F.sum("start").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("unit_last", F.max("ts").over(whole)))
    return (marked.filter("low").groupBy("unit_id", "episode")
            .agg(F.min("ts").alias("episode_start"), F.max("ts").alias("episode_end"),
                 F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_mw"),
                 F.max("unit_last").alias("unit_last"))
            .select("unit_id", "episode_start", "episode_end", "readings", "min_mw",
                    (F.col("episode_end") == F.col("unit_last")).alias("ongoing")))


def area_daily_energy(production: DataFrame, units: DataFrame) -> DataFrame:
    """Per area and UTC day: energy from hourly readings (MWh, one hour per
    reading), reporting units, and energy against 24 hours of the capacity of
    all the area's units."""
    rows = registered_readings(production.select("unit_id", "ts", "value"), units)
    daily = (rows.groupBy("area_code", utc_day("ts").alias("day"))
             .agg(F.sum("value").alias("energy_mwh"), F.count_distinct("unit_id").alias("units_reporting")))
    capacity = units.groupBy("area_code").agg(F.sum("nominal").alias("capacity_mw"))
    factor = F.when(F.col("capacity_mw") > 0, F.lit(100.0) * F.col("energy_mwh") / (F.col("capacity_mw") * 24.0))
    return (daily.join(capacity, "area_code", "left")
            .select("area_code", "day", "energy_mwh", "units_reporting",
                    (F.col("capacity_mw") * 24.0).alias("capacity_mwh"), factor.alias("energy_factor_pct")))
