"""Bring stored readings up to the provider's latest deliveries and log every value replaced.

The first-write load keeps a reading's first value for good. Here every
delivered value takes effect in order of delivery. A store keeps two tables for this:

* ``delivered_values``: the values of each delivered reading, led by the one
  that was stored before any delivery;
* ``revisions``: where one value follows a different one. The last revision of a
  reading is its value in the store (see :meth:`Store.table`).

A load works out the revisions of its own readings from all their values, so
it doesn't matter in how many batches, or in which order, deliveries come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse import config
from fleetpulse.plans.ingest import clean_cells, load_batch
from fleetpulse.sources.store import Store, day_spans, newest_revisions

READING = ["unit_id", "ts"]


def value_changes(values: DataFrame) -> DataFrame:
    """Where a value of a reading differs from the one before, in order of delivery.

    ``values`` has ``unit_id, ts, window_id, fetched_at, value``; a value without
    ``fetched_at`` precedes all deliveries. Any number differs from null.
    """
    in_order = Window.partitionBy(*READING).orderBy(F.asc_nulls_first("fetched_at"), F.asc_nulls_first("window_id"))
    return (values.withColumn("old_value", F.lag("value").over(in_order)).withColumn("place", F.row_number().over(in_order))
            .where((F.col("place") > 1) & ~F.col("value").eqNullSafe(F.col("old_value")))
            .select(*READING, "window_id", F.col("fetched_at").alias("revised_at"), "old_value",
                    F.col("value").alias("new_value")))


def apply_corrections(store: Store, cells: DataFrame, areas: DataFrame, kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Load provider cells so that the last delivery of a reading counts; return the whole revision log.

    New units are stored first, then delivered values, new readings and
    revisions. Each step adds only what is not there yet: a call that stopped
    half-way is completed by the next one, and a repeated one adds nothing.
    """
    batch = clean_cells(store, cells, areas, kind)
    ids = store.table("units").select(F.col("name").alias("unit"), "unit_id")
    delivered = (batch.chosen.where(F.col("value").isNotNull()).join(ids, "unit")
                 .select(*READING, "window_id", "fetched_at", "value").checkpoint())
    days = day_spans(delivered)
    readings = delivered.select(*READING).distinct()
    known = store.added_on("delivered_values", days)
    before = (store.readings_of(days, corrected=False).join(readings, READING, "left_semi").join(known, READING, "left_anti")
              .select(*READING, F.lit(None).cast("bigint").alias("window_id"),
                      F.lit(None).cast("timestamp").alias("fetched_at"), "value"))
    fresh = delivered.join(known, [*READING, "window_id"], "left_anti").unionByName(before).checkpoint()
    if not fresh.isEmpty():
        store.append("delivered_values", fresh)
    load_batch(store, batch)

    values = store.added_on("delivered_values", days).join(readings, READING, "left_semi")
    changes = value_changes(values).checkpoint()
    logged = newest_revisions(store.added_on("revisions", days))
    same = F.lit(True)
    for name in changes.columns:
        same &= changes[name].eqNullSafe(logged[name])
    # a value that comes in between always brings a change of its own
    outdated = changes.join(logged, same, "left_anti").select(*READING).distinct()
    revised = changes.join(outdated, READING, "left_semi").withColumn("run", F.lit(store.last_correction() + 1).cast("bigint")).checkpoint()
    if not revised.isEmpty():
        store.append("revisions", revised)
    return revision_log(store)


def revision_log(store: Store) -> DataFrame:
    """Every replacement of a stored value: ``name, ts, window_id, revised_at, old_value, new_value``."""
    return (newest_revisions(store.table("revisions")).join(store.table("units").select("unit_id", "name"), "unit_id")
            .select("name", "ts", "window_id", "revised_at", "old_value", "new_value"))
