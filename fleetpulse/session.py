"""Spark session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetpulse import config


def build_session(master: str | None = None, app_name: str = "fleetpulse",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session configured for these jobs.

    Timestamps are instants, so the session time zone is pinned to UTC; AQE
    coalesces small shuffles and splits skewed join partitions at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster has to set it, as executors don't share local folders. Local runs
    without it take and register a fresh folder under the system temp directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile
        root = tempfile.mkdtemp(prefix="fleetpulse-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's written tables, under the shared checkpoint folder."""
    base = spark.conf.get("fleetpulse.work.dir", None) or checkpoint_root(spark)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(base, f"{purpose}-{stamp}-{uuid.uuid4().hex[:8]}")


def stored_once(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, computed once and read back from Parquet files of :func:`work_dir`.

    For wide tables this takes less time and disk than a checkpoint, which
    computes the last step twice.
    """
    folder = work_dir(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def run_as_of(spark: SparkSession, as_of=None) -> _dt.datetime:
    """Resolve the logical run time: argument, then setting, then default."""
    if as_of is None:
        as_of = spark.conf.get("fleetpulse.as_of", None)
    if as_of is None:
        return config.DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return as_of
