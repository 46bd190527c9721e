"""Each job with a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from fleetpulse import jobs, reference_sql
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_root
    tables_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), reference_sql.load(name))
