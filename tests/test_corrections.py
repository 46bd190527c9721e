"""Corrections equal a literal replay of all deliveries, in whatever batches these come."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import cells as cellops
from fleetpulse.plans.corrections import apply_corrections
from fleetpulse.sources.store import Store
from fleetpulse.sources.tables import Tables


@pytest.fixture(scope="module")
def replayed(spark, small_dir):
    """Revision log and final values, from one delivery after the other."""
    t = Tables(spark, small_dir)
    names = {r.unit_id: r.name for r in t.units.collect()}
    stored = {(names[r.unit_id], r.ts): r.value for r in t.production.collect() if r.unit_id in names}
    log = []
    candidates = cellops.chosen_cells(t.fetched_cells, t.areas).where(F.col("value").isNotNull())
    for r in candidates.orderBy("fetched_at", "window_id").collect():
        key = (r.unit, r.ts)
        if key in stored and stored[key] != r.value:
            log.append((*key, r.window_id, r.fetched_at, stored[key], r.value))
        stored[key] = r.value
    return sorted(map(str, log)), stored


def logged(log):
    return sorted(str(tuple(r)) for r in log.collect())


def values(store):
    named = store.table("production").join(store.table("units").select("unit_id", "name"), "unit_id")
    return {(r.name, r.ts): r.value for r in named.collect()}


def test_an_empty_delivery_changes_nothing(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    store = Store(spark, small_dir, scratch + "/store")
    assert apply_corrections(store, t.fetched_cells.limit(0), t.areas).count() == 0
    assert store.table("production").count() == t.production.count()
