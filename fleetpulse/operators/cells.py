"""Provider cells: parsing, channel merge, rejects, new units, first deliveries.

A provider answer arrives as one row per export cell (``fetched_cells``).
Cleaning keeps the kind of unit being monitored (nuclear by default), reads
each time text in its area's zone, merges a unit's generation and
consumption columns per window and instant (the leftmost non-blank column
wins; consumption is negated) and rejects unreadable times and values. Of
the same unit hour delivered by several windows, the first delivery wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse import config
from fleetpulse.functions.times import hours_between, parse_local_time
from fleetpulse.functions.values import is_blank, is_kind, joint_order, parse_mw, signed_mw
from fleetpulse.operators.joins import broadcast_if_small
from fleetpulse.operators.ranking import global_rank



def zoned(cells: DataFrame, areas: DataFrame) -> DataFrame:
    """Cells with their area's time zone and the instant of their time text.

    Many cells share a time text (every column of an hour), so only the
    distinct (area, text) pairs are parsed: a partial aggregation shrinks
    them to one row per hour and layout, and the parsed table joins back
    (broadcast at runtime when small, sort-merge otherwise). ``areas`` is
    the fixed list of bidding areas, so it is broadcast.
    """
    return cells.join(broadcast_if_small(time_texts(cells, areas)), ["area_code", "time_raw"], "left")


def time_texts(cells: DataFrame, areas: DataFrame) -> DataFrame:
    """Every distinct (area, time text) with its area's time zone and its instant, null when unreadable."""
    zones = F.broadcast(areas.select("area_code", "time_zone"))
    return (cells.select("area_code", "time_raw").distinct().join(zones, "area_code", "left")
            .withColumn("ts", parse_local_time("time_raw", "time_zone")))


def parse_cell_times(cells: DataFrame, areas: DataFrame) -> DataFrame:
    """Every distinct (area, time text) with its instant, null when unreadable."""
    return time_texts(cells, areas).select("area_code", "time_raw", "ts")


def chosen_cells(cells: DataFrame, areas: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Per window, unit and instant, the leftmost non-blank cell of the kind, signed.

    ``value`` is null when the chosen text is not a finite decimal number.
    """
    return leftmost_cells(zoned(cells.filter(is_kind("production_type", kind)), areas))


def leftmost_cells(timed: DataFrame) -> DataFrame:
    """:func:`chosen_cells` of cells whose times are parsed already."""
    filled = timed.filter(F.col("ts").isNotNull() & ~is_blank("value_raw")).select(
        "window_id", "unit", "ts", "pos", "cell_id", "fetched_at", joint_order("pos", "cell_id").alias("order"),
        signed_mw(parse_mw("value_raw"), "metric").alias("value"))
    return filled.groupBy("window_id", "unit", "ts").agg(
        F.min("pos").alias("pos"), *[F.min_by(c, "order").alias(c) for c in ("cell_id", "fetched_at", "value")])


def merge_unit_channels(cells: DataFrame, areas: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    return chosen_cells(cells, areas, kind).select("window_id", "unit", "ts", "pos", "value")


def rejected_cells(timed: DataFrame, chosen: DataFrame) -> DataFrame:
    """Cells with unreadable times, and those of the :func:`leftmost_cells` without a readable value."""
    no_number = ~is_blank("value_raw") & parse_mw("value_raw").isNull()
    bad_values = chosen.filter(F.col("value").isNull()).select("window_id", "unit", "cell_id", F.lit("bad value").alias("found"))
    reason = F.when(F.col("ts").isNull(), F.lit("bad time")).otherwise(F.col("found"))
    return (timed.filter(F.col("ts").isNull() | no_number).join(bad_values, ["window_id", "unit", "cell_id"], "left")
            .select("cell_id", "window_id", "unit", "time_raw", "value_raw", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def quarantine_bad_cells(cells: DataFrame, areas: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Cells of the kind that cleaning rejects: unreadable times, and chosen
    values that are not finite decimal numbers."""
    timed = zoned(cells.filter(is_kind("production_type", kind)), areas)
    return rejected_cells(timed, leftmost_cells(timed))


def candidate_names(cells: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Exact unit texts of cells of the kind, with the smallest area they came from."""
    return (cells.filter(is_kind("production_type", kind))
            .groupBy(F.col("unit").alias("name")).agg(F.min("area_code").alias("area_code")))


def register_new_units(units: DataFrame, names: DataFrame) -> DataFrame:
    """Registry rows for names the registry lacks.

    Ids follow the largest existing id in binary name order; attributes are
    placeholders and capacity is unknown. Existing units never change.
    """
    fresh = names.join(units.select("name"), "name", "left_anti")
    base = units.agg(F.coalesce(F.max("unit_id"), F.lit(0)).alias("base"))
    ranked = global_rank(fresh, ["name"], "rank")
    return _with_base(ranked, base).select(
        (F.col("base") + F.col("rank")).cast("bigint").alias("unit_id"), "name",
        F.lit(config.PLACEHOLDER_LOCATION).alias("location"),
        F.lit(config.PLACEHOLDER_TYPE).alias("production_type"),
        F.lit(config.PLACEHOLDER_DATE).alias("installation_date"),
        F.create_map().cast("map<string,string>").alias("characteristics"),
        F.lit(None).cast("double").alias("nominal"), "area_code")


def _with_base(ranked: DataFrame, base: DataFrame) -> DataFrame:
    """Attach the scalar ``base`` (a one-row aggregate) to every row."""
    value = base.first()["base"]
    return ranked.withColumn("base", F.lit(int(value)).cast("bigint"))


def first_value():
    """Aggregate: the value delivered first."""
    return F.min_by("value", joint_order(F.unix_micros("fetched_at"), "window_id"))


def first_deliveries(candidates: DataFrame, units: DataFrame) -> DataFrame:
    """Per (unit_id, ts), the value delivered first (earliest fetched_at, then window) and when."""
    ids = units.select(F.col("name").alias("unit"), "unit_id")
    keyed = candidates.join(ids, "unit", "inner")
    return keyed.groupBy("unit_id", "ts").agg(first_value().alias("value"), F.min("fetched_at").alias("fetched_at"))


def time_bounds(df: DataFrame, ts: str = "ts"):
    """(min, max) of a time column: one scalar aggregate."""
    row = df.agg(F.min(ts).alias("lo"), F.max(ts).alias("hi")).first()
    return row["lo"], row["hi"]


def delivery_conflicts(cells: DataFrame, areas: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Unit hours delivered with two or more distinct values, and the value kept."""
    c = chosen_cells(cells, areas, kind).filter(F.col("value").isNotNull())
    g = (c.groupBy("unit", "ts")
         .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("value").alias("distinct_values"),
              first_value().alias("first_value"),
              F.min("value").alias("min_value"), F.max("value").alias("max_value")))
    return (g.filter(F.col("distinct_values") >= 2)
            .select("unit", "ts", "deliveries", "distinct_values", "first_value",
                    "min_value", "max_value"))


def store_disagreements(cells: DataFrame, areas: DataFrame, units: DataFrame, production: DataFrame,
                        kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Stored readings that a delivery contradicts, which first-write-wins keeps."""
    c = chosen_cells(cells, areas, kind).filter(F.col("value").isNotNull())
    keyed = c.join(units.select(F.col("name").alias("unit"), "unit_id"), "unit", "inner")
    lo, hi = time_bounds(keyed)
    stored = production.select("unit_id", "ts", F.col("value").alias("stored_value"))
    if lo is not None:
        stored = stored.filter(F.col("ts").between(F.lit(lo), F.lit(hi)))
    j = keyed.join(stored, ["unit_id", "ts"], "inner")
    differs = F.col("stored_value").isNull() | (F.col("value") != F.col("stored_value"))
    g = (j.groupBy("unit_id", "ts")
         .agg(F.first("stored_value").alias("stored_value"), F.count(F.lit(1)).alias("deliveries"),
              F.count_if(differs).alias("differing"),
              first_value().alias("first_value")))
    return (g.filter(F.col("differing") >= 1)
            .select("unit_id", "ts", "stored_value", "deliveries", "differing", "first_value"))


def window_completeness(cells: DataFrame, areas: DataFrame) -> DataFrame:
    """Per provider answer: cells, columns, instants, blank and unreadable cells, fill %."""
    c = zoned(cells, areas)
    g = (c.groupBy("window_id")
         .agg(F.count(F.lit(1)).alias("cells"), F.count_distinct("pos").alias("columns"),
              F.count_distinct("ts").alias("instants"),
              F.count_if(is_blank("value_raw")).alias("blank_cells"),
              F.count_if(F.col("ts").isNull()).alias("bad_time_cells")))
    return g.withColumn("fill_pct", F.lit(100.0) * (F.col("cells") - F.col("blank_cells")) / F.col("cells"))


def top_replayed_units(cells: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` unit texts by number of cells, with their share of all cells."""
    counts = cells.groupBy("unit").agg(F.count(F.lit(1)).alias("cells"))
    total = counts.agg(F.sum("cells").alias("t")).first()["t"] or 0
    best = counts.orderBy(F.desc("cells"), F.asc("unit")).limit(top)
    order = Window.orderBy(F.desc("cells"), F.asc("unit"))
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "unit", "cells",
                       (F.col("cells") / F.lit(float(total) if total else None)).alias("share"))


def near_duplicate_unit_names(cells: DataFrame, units: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Provider names that differ from a registered name only in case or outer spaces."""
    cand = (cells.filter(is_kind("production_type", kind)).select("unit").distinct()
            .join(units.select(F.col("name").alias("unit")), "unit", "left_anti"))
    norm = lambda c: F.upper(F.trim(c))
    reg = units.select("unit_id", "name", norm(F.col("name")).alias("k"))
    return cand.withColumn("k", norm(F.col("unit"))).join(reg, "k", "inner").select("unit", "unit_id", "name")


def _delays(cells: DataFrame, areas: DataFrame, windows: DataFrame) -> DataFrame:
    c = zoned(cells.select("window_id", "area_code", "time_raw", "fetched_at"), areas)
    c = c.filter(F.col("ts").isNotNull()).join(windows.select("window_id", "mode"), "window_id", "inner")
    return c.select("area_code", "mode", hours_between("fetched_at", "ts").alias("delay_hours"))


def fetch_delay_profile(cells: DataFrame, areas: DataFrame, windows: DataFrame) -> DataFrame:
    """How long after each hour its data was fetched, per area and mode."""
    return (_delays(cells, areas, windows).groupBy("area_code", "mode")
            .agg(F.count(F.lit(1)).alias("cells"), F.min("delay_hours").alias("min_delay_hours"),
                 F.avg("delay_hours").alias("mean_delay_hours"), F.max("delay_hours").alias("max_delay_hours")))


def approx_fetch_delay_quantiles(cells: DataFrame, areas: DataFrame, windows: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of fetch delay per area and mode.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group size), so one hot area costs no more memory.
    """
    q = F.percentile_approx("delay_hours", [0.5, 0.95], accuracy)
    g = (_delays(cells, areas, windows).groupBy("area_code", "mode")
         .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return g.select("area_code", "mode", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
