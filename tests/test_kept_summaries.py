"""Summaries that a store keeps equal those of the whole store, and loads read only the days they need."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetpulse.operators import transitions
from fleetpulse.sources.store import Store, day_spans

START = dt.datetime(2024, 1, 1)


def readings(spark, rows):
    """Made-up readings: (reading_id, unit_id, hour, value)."""
    return spark.createDataFrame([(i, u, START + dt.timedelta(hours=h), v) for i, u, h, v in rows],
                                 "reading_id bigint, unit_id bigint, ts timestamp, value double")


def triples(df):
    return sorted(map(tuple, df.collect()))


def test_an_old_reading_adds_only_its_own_day(spark, scratch):
    store = Store(spark, None, f"{scratch}/store")
    store.append("production", readings(spark, [(h, 1, h, 1.0) for h in range(24 * 60)]))
    batch = readings(spark, [(0, 1, 5, 2.0), (0, 1, 24 * 59, 2.0), (0, 1, 24 * 58, 2.0)])
    spans = day_spans(batch)
    day = lambda n: START.date() + dt.timedelta(days=n)
    assert spans == [(day(0), day(0)), (day(58), day(59))]
    found = store.readings_of(spans)
    assert found.count() == 72
    assert len({f.split("day=")[1][:10] for f in found.inputFiles()}) >= 3
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


@pytest.mark.parametrize("most", [1, 3, 100])
def test_spans_cover_every_day(spark, most):
    random.seed(most)
    rows = readings(spark, [(0, 1, random.randrange(20_000), 1.0) for _ in range(60)])
    days = {r.ts.date() for r in rows.collect()}
    spans = day_spans(rows, most=most)
    assert len(spans) <= most and all(any(a <= d <= b for a, b in spans) for d in days)
    assert day_spans(rows.limit(0)) == []


def test_status_changes_match_going_through_readings_in_order(spark, monkeypatch):
    monkeypatch.setattr(transitions, "SPAN", 7)
    random.seed(3)
    units = spark.createDataFrame([(1, 100.0), (2, None), (3, 50.0)], "unit_id bigint, nominal double")
    rows = [(i, random.choice([1, 2, 3, 4]), random.randrange(i, i + 60), random.choice([0.0, 5.0, 60.0, None])) for i in range(300)]
    nominal, newest, was_low, expected = {1: 100.0, 3: 50.0}, {}, {}, []
    for _, unit, hour, value in rows:
        if hour <= newest.get(unit, -1):
            continue
        low = value is not None and unit in nominal and value < 0.2 * nominal[unit]
        if low != was_low.get(unit, False):
            expected.append((unit, START + dt.timedelta(hours=hour), "entered" if low else "left"))
        newest[unit], was_low[unit] = hour, low
    found, state = [], spark.createDataFrame([], transitions.STATE)
    for part in (rows[:120], rows[120:121], rows[121:]):
        changes, state = transitions.status_changes(readings(spark, part), units, state)
        found += changes.collect()
        state = state.checkpoint()
    assert sorted(map(tuple, found)) == sorted(expected)
