"""Declared schemas of the monitoring tables and their Parquet readers.

Reading with a declared schema skips inference and pins column types, so a
dirty file cannot silently change a column to another type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "areas": "area_code STRING, area_name STRING, time_zone STRING, focus_unit STRING",
    "units": ("unit_id BIGINT, name STRING, location STRING, production_type STRING, "
              "installation_date DATE, characteristics MAP<STRING,STRING>, "
              "nominal DOUBLE, area_code STRING"),
    "production": "reading_id BIGINT, unit_id BIGINT, ts TIMESTAMP, value DOUBLE",
    "fetch_windows": ("window_id BIGINT, area_code STRING, mode STRING, start_ts TIMESTAMP, "
                      "end_ts TIMESTAMP, requested_at TIMESTAMP"),
    "fetched_cells": ("cell_id BIGINT, window_id BIGINT, fetched_at TIMESTAMP, area_code STRING, "
                      "pos INT, unit STRING, production_type STRING, metric STRING, "
                      "time_raw STRING, value_raw STRING"),
    "export_files": "file STRING, area_code STRING, modified_at TIMESTAMP, size_bytes BIGINT",
    "export_lines": "file STRING, line_no INT, line STRING",
    "low_state": "state_id BIGINT, area_code STRING, saved_at TIMESTAMP, names_json STRING",
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
