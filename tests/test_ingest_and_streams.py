"""Loading is idempotent, streams equal the batch load, restarts lose nothing."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from fleetpulse import jobs
from fleetpulse.operators import status
from fleetpulse.sources.tables import Tables
from tests.conftest import data_root


def _rows(df, cols):
    """Sorted rows; floats rounded, since summation order may differ between runs."""
    def norm(v):
        return round(v, 6) if isinstance(v, float) else v
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())


def _split_by(spark, df, order_col, parts, folder, name):
    """Write ``df`` as ``parts`` files in ``order_col`` order, file i holding the i-th slice."""
    col = F.unix_micros(order_col) if dict(df.dtypes)[order_col] == "timestamp" else F.col(order_col)
    keyed = df.withColumn("_k", col.cast("double"))
    bounds = keyed.approxQuantile("_k", [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    edges = [None] + bounds + [None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (col > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (col <= F.lit(edges[i + 1]))
        p = os.path.join(folder, f"part{i:02d}")
        df.filter(cond).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _move_file(src_dir, dst_dir, name):
    f = [x for x in os.listdir(src_dir) if x.endswith(".parquet")][0]
    os.makedirs(dst_dir, exist_ok=True)
    os.replace(os.path.join(src_dir, f), os.path.join(dst_dir, name))


def test_report_lists_json_matches_status(spark):
    d = os.path.join(data_root(), "sf0.01")
    t = Tables(spark, d)
    lists = {r["area_code"]: r for r in jobs.report_lists_json(spark, d).collect()}
    low = status.low_units_with_duration(t.production, t.units).collect()
    missing = status.missing_units(t.production, t.units).collect()
    for area, r in lists.items():
        got_low = json.loads(r["low_json"])
        exp_low = sorted((x for x in low if x["area_code"] == area), key=lambda x: (x["name"], x["unit_id"]))
        assert [(g["id"], g["name"], g["value"], g["nominal"]) for g in got_low] == \
            [(e["unit_id"], e["name"], e["value"], e["nominal"]) for e in exp_low]
        assert all(list(g) == ["id", "name", "value", "nominal", "days_since_above_20"] for g in got_low)
        got_miss = json.loads(r["missing_json"])
        exp_miss = sorted((x for x in missing if x["area_code"] == area), key=lambda x: (x["name"], x["unit_id"]))
        assert [(g["id"], g["last_record_date"]) for g in got_miss] == \
            [(e["unit_id"], e["last_ts"].strftime("%Y-%m-%dT%H:%M:%S") if e["last_ts"] else None) for e in exp_miss]
