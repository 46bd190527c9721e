"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the Parquet tables it needs from ``tables_dir`` with their
declared schemas, runs one operator chain and returns a lazy DataFrame.
Jobs that write (ingest, publish, save state) never write into ``tables_dir``
but into a store layered over it: the lasting one that the setting
``fleetpulse.store.dir`` names, which later runs continue from, or else a new
folder of the shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.times import ensure_utc_session
from fleetpulse.operators import approx, cells, coverage, exports, outages, report, series, state, status
from fleetpulse.plans import audit, corrections, cycle, ingest
from fleetpulse.session import run_as_of, stored_once, work_dir
from fleetpulse.sources import provider
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import SCHEMAS, Tables
from fleetpulse.streaming import ingest as streaming_ingest
from fleetpulse.streaming import stateful
from fleetpulse.streaming.replay import Replay
from fleetpulse.streaming.sources import table_stream

CELL_BATCH_ROWS = 10_000_000


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    ensure_utc_session(spark)
    return Tables(spark, tables_dir)


# ---------------------------------------------------------------- status

def fleet_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per-area hourly status report (flagship)."""
    t = _tables(spark, tables_dir)
    return report.fleet_report(t.production, t.units, t.areas, run_as_of(spark, as_of))


def fleet_snapshot_rows(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status.fleet_snapshot_rows(t.production, t.units)


def low_units_with_duration(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status.low_units_with_duration(t.production, t.units)


def low_units_latest(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status.low_units_latest(t.production, t.units)


def other_units(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status.other_units(t.production, t.units)


def missing_units(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status.missing_units(t.production, t.units)


def missing_units_by_day(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status.missing_units_by_day(t.production, t.units, t.areas)


def unit_latest_reading(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status.unit_latest_reading(t.production)


def unit_time_bounds(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status.unit_time_bounds(t.production)


def unit_ages(spark, tables_dir, as_of=None):
    t = _tables(spark, tables_dir)
    return status.unit_ages(t.units, run_as_of(spark, as_of))


def low_units_mean_age(spark, tables_dir, as_of=None):
    t = _tables(spark, tables_dir)
    return status.low_units_mean_age(t.production, t.units, run_as_of(spark, as_of))


def reading_low_flags(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status.reading_low_flags(t.production, t.units)


def unit_daily_summary(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status.unit_daily_summary(t.production, t.units)


def unit_capacity_factor(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status.unit_capacity_factor(t.production, t.units)


def area_load_factor_hourly(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status.area_load_factor_hourly(t.production, t.units)


def area_status_counts(spark, tables_dir, as_of=None):
    t = _tables(spark, tables_dir)
    return status.area_status_counts(t.production, t.units, t.areas, run_as_of(spark, as_of))


def orphan_readings(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status.orphan_readings(t.production, t.units)


def unit_registry_gaps(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status.unit_registry_gaps(t.units)


def report_lists_json(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return report.report_lists_json(t.production, t.units, t.areas)


# -------------------------------------------------------------- coverage

def fleet_coverage_gaps(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return coverage.fleet_coverage_gaps(t.production, t.units)


def unit_reporting_gaps(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return coverage.unit_reporting_gaps(t.production)


def backfill_windows(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return coverage.backfill_windows(coverage.fleet_coverage_gaps(t.production, t.units))


def backfill_schedule(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return coverage.backfill_schedule(coverage.fleet_coverage_gaps(t.production, t.units))


def valid_fetch_windows(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return coverage.valid_fetch_windows(t.fetch_windows)


# ----------------------------------------------------------------- cells

def parse_cell_times(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return cells.parse_cell_times(t.fetched_cells, t.areas)


def merge_unit_channels(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return cells.merge_unit_channels(t.fetched_cells, t.areas)


def quarantine_bad_cells(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return cells.quarantine_bad_cells(t.fetched_cells, t.areas)


def delivery_conflicts(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return cells.delivery_conflicts(t.fetched_cells, t.areas)


def store_disagreements(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return cells.store_disagreements(t.fetched_cells, t.areas, t.units, t.production)


def window_completeness(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return cells.window_completeness(t.fetched_cells, t.areas)


def top_replayed_units(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return cells.top_replayed_units(t.fetched_cells)


def near_duplicate_unit_names(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return cells.near_duplicate_unit_names(t.fetched_cells, t.units)


def fetch_delay_profile(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return cells.fetch_delay_profile(t.fetched_cells, t.areas, t.fetch_windows)


def approx_fetch_delay_quantiles(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return cells.approx_fetch_delay_quantiles(t.fetched_cells, t.areas, t.fetch_windows)


def _store(spark, tables_dir, purpose):
    return Store(spark, tables_dir, _store_root(spark, purpose))


def _store_root(spark, purpose):
    return spark.conf.get("fleetpulse.store.dir", None) or work_dir(spark, purpose)


def register_new_units(spark, tables_dir):
    """Registry rows for provider names the registry lacks, appended to a new store part."""
    t = _tables(spark, tables_dir)
    return ingest.register_units(_store(spark, tables_dir, "register"), cells.candidate_names(t.fetched_cells))


def ingest_fetched_cells(spark, tables_dir):
    """Load all provider cells into a store layered over ``tables_dir``; return the new readings."""
    t = _tables(spark, tables_dir)
    result = ingest.ingest_cells(_store(spark, tables_dir, "ingest-cells"), t.fetched_cells, t.areas)
    return result.readings.select("unit_id", "ts", "value")


def apply_provider_corrections(spark, tables_dir):
    """Load all provider cells so that the last delivery of a reading counts; return every value replaced."""
    t = _tables(spark, tables_dir)
    return corrections.apply_corrections(_store(spark, tables_dir, "corrections"), t.fetched_cells, t.areas)


def remaining_gaps_after_ingest(spark, tables_dir):
    """Coverage gaps left after loading the provider cells, computed without writing."""
    t = _tables(spark, tables_dir)
    return coverage.gaps_after_load(t.production, t.units, t.fetched_cells, t.areas)


# --------------------------------------------------------------- exports

def validate_exports(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return exports.validate_exports(t.export_files, t.export_lines)


def latest_export_file(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return exports.latest_export_file(t.export_files)


def scan_raw_exports(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return exports.scan_raw_exports(t.export_files, t.export_lines)


def export_header_summary(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return exports.export_header_summary(t.export_files, t.export_lines)


def export_time_index(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return exports.export_time_index(t.export_files, t.export_lines, t.areas)


def clean_raw_exports(spark, tables_dir):
    """Clean every raw export, write its cleaned CSV beside a new run folder, return the values."""
    t = _tables(spark, tables_dir)
    out = work_dir(spark, "cleaned-exports")
    rows = exports.cleaned_raw_lines(t.export_files, t.export_lines).checkpoint()
    exports.write_text_files(exports.cleaned_file_lines(t.export_files, t.export_lines, rows=rows), out)
    bad = exports.validate_exports(t.export_files, t.export_lines).filter(~F.col("ok"))
    bad.write.mode("append").parquet(out + "_rejected_files")
    return rows.select("file", "line_no", "unit", "time_iso", "value_text", "value")


def load_cleaned_exports(spark, tables_dir):
    """Load cleaned exports into a store layered over ``tables_dir``; return the new readings."""
    t = _tables(spark, tables_dir)
    r = ingest.ingest_exports(_store(spark, tables_dir, "load-cleaned"), t.export_files, t.export_lines, t.areas,
                              kinds=("cleaned",))
    return r.readings.select("unit_id", "ts", "value")


def ingest_export_files(spark, tables_dir):
    """Load raw and cleaned exports into a store layered over ``tables_dir``; return the new readings."""
    t = _tables(spark, tables_dir)
    r = ingest.ingest_exports(_store(spark, tables_dir, "ingest-exports"), t.export_files, t.export_lines, t.areas)
    return r.readings.select("unit_id", "ts", "value")


def export_load_audit(spark, tables_dir):
    """Per export file, how many of its readings the store holds, holds with another value, or lacks."""
    t = _tables(spark, tables_dir)
    return audit.export_load_audit(_store(spark, tables_dir, "audit"), t.export_files, t.export_lines, t.areas)


# ------------------------------------------------------ state and approx

def previous_low_state(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return state.previous_low_state(t.low_state)


def track_low_unit_changes(spark, tables_dir, as_of=None):
    """Changes of each area's low set since its last save; the current set is saved to a new store part."""
    t = _tables(spark, tables_dir)
    store = _store(spark, tables_dir, "low-state")
    return cycle.save_low_state(store, t.areas, run_as_of(spark, as_of))


def approx_reporting_units_daily(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return approx.approx_reporting_units_daily(t.production, t.units)


def approx_output_percentiles(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return approx.approx_output_percentiles(t.production, t.units)


def wall_clock_times(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status.wall_clock_times(t.production, t.units, t.areas).select(
        "reading_id", "unit_id", "wall_time", "collides")


def wall_clock_store_compat(spark, tables_dir):
    """The store rebuilt with legacy wall-clock keys (first inserted reading per key kept)."""
    t = _tables(spark, tables_dir)
    return status.wall_clock_store(t.production, t.units, t.areas)


# ------------------------------------------------ writing jobs and cycle

def publish_fleet_messages(spark, tables_dir, as_of=None):
    """Render each area's report message and add it once to a new store's outbox."""
    t = _tables(spark, tables_dir)
    store = _store(spark, tables_dir, "publish")
    st = status.unit_status(store.table("production"), store.table("units"))
    rep = report.fleet_report_from_status(st, t.areas, run_as_of(spark, as_of))
    messages = report.render_messages(rep, st, t.areas).checkpoint()
    cycle.publish_messages(store, messages)
    return messages


def plan_fetch_windows(spark, tables_dir, as_of=None):
    """Next HIST and NORM requests per area, appended to a new store's fetch windows."""
    t = _tables(spark, tables_dir)
    now = run_as_of(spark, as_of)
    store = _store(spark, tables_dir, "plan")
    plan = coverage.plan_fetch_windows(coverage.covered_intervals(store), store.table("units"), t.areas, now).checkpoint()
    cycle.append_planned_windows(store, plan, now)
    return plan


def land_fetched_exports(spark, tables_dir):
    """Write one raw export per fetch window with cells; return each file's shape."""
    t = _tables(spark, tables_dir)
    out = work_dir(spark, "landing")
    lines, files = exports.landed_export_lines(t.fetch_windows, t.fetched_cells, t.areas)
    exports.write_text_files(lines, out)
    bad = cells.zoned(t.fetched_cells, t.areas).filter(F.col("ts").isNull()).drop("ts", "time_zone")
    bad.write.mode("append").parquet(out + "_unreadable_times")
    return files


def write_clean_export(spark, tables_dir):
    """Write each area's stored readings as a cleaned wide CSV; return its numbered lines."""
    t = _tables(spark, tables_dir)
    out = work_dir(spark, "clean-export")
    lines = exports.area_clean_export_lines(t.production, t.units, t.areas).checkpoint()
    exports.write_text_files(lines, out, long=True)
    return lines.select("area_code", F.col("line_no").cast("int").alias("line_no"), "line")


def fetch_generation(spark, tables_dir, as_of=None):
    """Answer every valid fetch window from the recorded provider deliveries; store and return the cells."""
    t = _tables(spark, tables_dir)
    store = _store(spark, tables_dir, "fetch")
    cells = stored_once(provider.fetch_generation(t.fetch_windows, provider.ArchiveProvider(t.fetched_cells, t.areas),
                                                  run_as_of(spark, as_of)), "answers")
    store.append_absent("fetched_cells", cells, SCHEMAS["fetched_cells"], ["cell_id"])
    return cells


def ingest_then_report(spark, tables_dir, as_of=None):
    """Load all provider cells into a store over ``tables_dir``, then report from it."""
    t = _tables(spark, tables_dir)
    return cycle.ingest_then_report(_store(spark, tables_dir, "ingest-report"), t.fetched_cells, t.areas,
                                    run_as_of(spark, as_of))


def monitoring_run_history(spark, tables_dir):
    """Per area and hour of deliveries, what the cycle's run added, reported and changed in the low set."""
    t = _tables(spark, tables_dir)
    return cycle.replay_runs(_store(spark, tables_dir, "runs"), t.fetched_cells, t.areas)


def hourly_monitoring_cycle(spark, tables_dir, as_of=None):
    """One full hourly cycle over a store layered on ``tables_dir``, answered from recorded deliveries."""
    t = _tables(spark, tables_dir)
    store = _store(spark, tables_dir, "cycle")
    return cycle.hourly_monitoring_cycle(store, t.areas, provider.ArchiveProvider(t.fetched_cells, t.areas),
                                         run_as_of(spark, as_of), store.root + "_landing")


# ------------------------------------------------------------- streaming

def _stream_dirs(spark, purpose):
    root = _store_root(spark, purpose)
    return root, f"{root}/_checkpoints/{purpose}"


def _arriving_cells(t: Tables, checkpoint: str) -> Replay:
    """Provider cells in batches small enough that a task's share of one stays in memory."""
    return Replay(t.fetched_cells, "fetched_at", checkpoint + "_replay", batch_rows=CELL_BATCH_ROWS)


def stream_ingest_cells(spark, tables_dir):
    """Stream provider cells into a store over ``tables_dir``; return appended readings by name."""
    t = _tables(spark, tables_dir)
    root, ck = _stream_dirs(spark, "stream-cells")
    store = Store(spark, tables_dir, root)
    streaming_ingest.stream_ingest_cells(_arriving_cells(t, ck), store, t.areas, ck)
    return streaming_ingest.appended_readings_by_name(store)


def stream_late_readings(spark, tables_dir):
    """Stream provider cells into a store; return appended readings that arrived behind."""
    t = _tables(spark, tables_dir)
    root, ck = _stream_dirs(spark, "stream-late")
    store = Store(spark, tables_dir, root)
    streaming_ingest.stream_late_readings(_arriving_cells(t, ck), store, t.areas, ck)
    return streaming_ingest.late_readings_table(store)


def stream_fleet_report(spark, tables_dir, as_of=None):
    """Stream provider cells, reporting after every batch; return the last report."""
    t = _tables(spark, tables_dir)
    root, ck = _stream_dirs(spark, "stream-report")
    store = Store(spark, tables_dir, root)
    now = run_as_of(spark, as_of)
    streaming_ingest.stream_fleet_report(_arriving_cells(t, ck), store, t.areas, now, ck)
    summary = streaming_ingest.unit_summary(store).kept()
    return report.fleet_report_from_status(status.status_from_summary(summary, store.table("units")), t.areas, now)


def stream_ingest_exports(spark, tables_dir):
    """Stream export files into a store over ``tables_dir``; return appended readings by name."""
    t = _tables(spark, tables_dir)
    root, ck = _stream_dirs(spark, "stream-exports")
    store = Store(spark, tables_dir, root)
    streaming_ingest.stream_ingest_exports(Replay(t.export_files, "modified_at", ck + "_replay"), t.export_lines,
                                           store, t.areas, ck)
    return streaming_ingest.appended_readings_by_name(store)


def stream_low_transitions(spark, tables_dir):
    """Stream stored readings in arrival order; return every low-set transition."""
    t = _tables(spark, tables_dir)
    root, ck = _stream_dirs(spark, "stream-low")
    store = Store(spark, tables_dir, root)
    stateful.stream_low_transitions(Replay(t.production, "reading_id", ck + "_replay"), t.units, store, ck)
    return stateful.low_transitions_table(store)


def stream_area_hourly_output(spark, tables_dir):
    """Stream stored readings into running hourly output per area; return the current figures."""
    t = _tables(spark, tables_dir)
    root, ck = _stream_dirs(spark, "stream-hourly")
    stateful.stream_area_hourly_output(table_stream(spark, tables_dir, "production"), t.units, root + "/hourly_output", ck)
    return stateful.hourly_output_table(spark, root + "/hourly_output")


def low_output_episodes(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status.low_output_episodes(t.production, t.units)


def area_daily_energy(spark, tables_dir):
    t = _tables(spark, tables_dir)
    return status.area_daily_energy(t.production, t.units)


def named_unit_latest(spark, tables_dir, names: list[str] | None = None):
    """Latest stored output of the units called ``names``, by default those that the areas' reports watch."""
    t = _tables(spark, tables_dir)
    asked = (t.areas.select(F.col("focus_unit").alias("name")).filter(F.col("name").isNotNull()) if names is None
             else spark.createDataFrame([(n,) for n in names], "name STRING"))
    return status.named_unit_latest(t.production, t.units, asked)


def estimate_missing_capacities(spark, tables_dir):
    """Capacity estimates for units registered without one; the completed registry is written beside them."""
    t = _tables(spark, tables_dir)
    estimates = status.estimate_missing_capacities(t.production, t.units).checkpoint()
    status.with_estimated_capacities(t.units, estimates).write.parquet(work_dir(spark, "estimated-units"))
    return estimates


def complete_hourly_series(spark, tables_dir):
    """Stored readings as one unbroken hourly series per unit, short holes filled and marked."""
    t = _tables(spark, tables_dir)
    return series.complete_hourly_series(t.production)


def return_to_service_outlook(spark, tables_dir):
    """Units under the low threshold, with the chance that each is back within a day."""
    t = _tables(spark, tables_dir)
    return outages.return_to_service_outlook(t.production, t.units)
