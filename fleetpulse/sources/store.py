"""An append-only store of the monitoring tables.

A store layers this run's appended parts (under ``root``) over a read-only
base folder of tables. Reading a table returns base rows plus appended rows;
writing only ever appends new Parquet files under ``root``, so the base is
never rewritten and a job that dies half-way is completed by a rerun (the
writers append only keys that are still absent). Appended readings are
partitioned by UTC day so lookups of a batch's keys prune to its days.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.times import utc_day
from fleetpulse.sources.tables import SCHEMAS, read_table

# Tables that only a store has: the values that deliveries gave to readings, and the replacements among them.
OWN_SCHEMAS = {
    "delivered_values": "unit_id BIGINT, ts TIMESTAMP, window_id BIGINT, fetched_at TIMESTAMP, value DOUBLE",
    "revisions": ("unit_id BIGINT, ts TIMESTAMP, window_id BIGINT, revised_at TIMESTAMP, old_value DOUBLE, "
                  "new_value DOUBLE, run BIGINT"),
}
STORED = SCHEMAS | OWN_SCHEMAS

PARTITION_COLUMN = {"production": "day", "delivered_values": "day", "revisions": "day"}


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it doesn't exist."""
    fs, p = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    fs, p = _file_system(spark, path)
    fs.delete(p, True)


def day_spans(rows: DataFrame, ts: str = "ts", most: int = 200) -> list[tuple[_dt.date, _dt.date]]:
    """First and last day of each stretch of UTC days that occur in ``rows``.

    There are at most ``most`` of them: beyond that, the stretches with the
    fewest days between them are joined.
    """
    days = sorted(r[0] for r in rows.select(utc_day(ts)).distinct().collect() if r[0] is not None)
    gaps = [(later - earlier).days for earlier, later in zip(days, days[1:])]
    least = max([1, *sorted(gaps, reverse=True)[most - 1:most]])
    starts = [0] + [i + 1 for i, gap in enumerate(gaps) if gap > least]
    return [(days[a], days[b - 1]) for a, b in zip(starts, [*starts[1:], len(days)])] if days else []


def newest_revisions(revisions: DataFrame) -> DataFrame:
    """Of each reading, the revisions that the last run wrote: they replace all earlier ones."""
    runs = Window.partitionBy("unit_id", "ts")
    return revisions.withColumn("newest", F.max("run").over(runs)).where("run = newest").drop("run", "newest")


def with_corrections(readings: DataFrame, revisions: DataFrame) -> DataFrame:
    """Readings with their last revised value, if they have any."""
    last = revisions.groupBy("unit_id", "ts").agg(
        F.max_by("new_value", F.struct("run", "revised_at", "window_id")).alias("revised"))
    return (readings.join(last, ["unit_id", "ts"], "left").withColumn("value", F.coalesce("revised", "value"))
            .select(*readings.columns))


class Store:
    """Base tables in ``base_dir`` plus the parts appended under ``root``."""

    def __init__(self, spark: SparkSession, base_dir: str | None, root: str):
        self.spark = spark
        self.base_dir = base_dir
        self.root = root

    def part_path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def appended(self, name: str) -> DataFrame | None:
        path = self.part_path(name)
        if not path_exists(self.spark, path):
            return None
        reader = self.spark.read.schema(self._part_schema(name))
        return reader.parquet(path).select(*self.columns(name))

    def readings_of(self, spans: list[tuple[_dt.date, _dt.date]], corrected: bool = True) -> DataFrame:
        """Stored readings of some stretches of UTC days: only their partitions of
        the appended rows are read, and of the base the row groups that may hold them.

        Without ``corrected`` they have the values that were stored first.
        """
        midnight = lambda day: F.lit(_dt.datetime.combine(day, _dt.time(), _dt.timezone.utc))
        instants = F.lit(False)
        for first, last in spans:
            instants |= (F.col("ts") >= midnight(first)) & (F.col("ts") < midnight(last + _dt.timedelta(days=1)))
        rows = self.added_on("production", spans)
        if self._has_base("production"):
            rows = read_table(self.spark, self.base_dir, "production").where(instants).unionByName(rows)
        if corrected and path_exists(self.spark, self.part_path("revisions")):
            rows = with_corrections(rows, self.added_on("revisions", spans))
        return rows

    def added_on(self, name: str, spans: list[tuple[_dt.date, _dt.date]]) -> DataFrame:
        """Appended rows of some stretches of UTC days, from a table partitioned by day."""
        if not path_exists(self.spark, self.part_path(name)):
            return self.spark.createDataFrame([], STORED[name])
        days = F.lit(False)
        for first, last in spans:
            days |= F.col("day").between(F.lit(first), F.lit(last))
        return self.spark.read.schema(self._part_schema(name)).parquet(self.part_path(name)).where(days).drop("day")

    def last_correction(self) -> int:
        """Number of the last run that revised stored values (0: none did)."""
        return next_ids(self.table("revisions"), "run")

    def _has_base(self, name: str) -> bool:
        return self.base_dir is not None and path_exists(self.spark, os.path.join(self.base_dir, f"{name}.parquet"))

    def high_water(self, name: str, column: str) -> int:
        """Largest ``column`` of a table, from this store's id log when present.

        Every append first reserves its ids by logging the largest one in a
        small side table: a load that stops half-way leaves a gap, never ids
        that are given twice. The next append reads that log instead of scanning the whole column;
        only the first append of a store scans the base table once.
        """
        log = self.part_path(f"_ids/{name}")
        if path_exists(self.spark, log):
            row = self.spark.read.schema("id BIGINT").parquet(log).agg(F.max("id").alias("m")).first()
            if row["m"] is not None:
                return int(row["m"])
        return next_ids(self.table(name), column)

    def record_high_water(self, name: str, value: int) -> None:
        self.spark.createDataFrame([(int(value),)], "id BIGINT").write.mode("append").parquet(
            self.part_path(f"_ids/{name}"))

    def columns(self, name: str) -> list[str]:
        return [c.strip().split(" ")[0] for c in _split_ddl(STORED[name])]

    def _part_schema(self, name: str) -> str:
        extra = PARTITION_COLUMN.get(name)
        return STORED[name] + (f", {extra} DATE" if extra else "")

    def table(self, name: str) -> DataFrame:
        """Base rows plus appended rows; readings have their corrected values."""
        parts = [read_table(self.spark, self.base_dir, name)] if self._has_base(name) else []
        extra = self.appended(name)
        if extra is not None:
            parts.append(extra)
        if not parts:
            return self.spark.createDataFrame([], STORED[name])
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        if name == "production" and path_exists(self.spark, self.part_path("revisions")):
            out = with_corrections(out, self.appended("revisions"))
        return out

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows (already restricted to new keys) as new files of the table."""
        rows = rows.select(*self.columns(name))
        writer_rows = rows
        part = PARTITION_COLUMN.get(name)
        if part == "day":
            # one task per day writes that day's rows: one new file per day and append
            writer_rows = rows.withColumn("day", utc_day("ts")).repartition("day")
            writer_rows.write.mode("append").partitionBy("day").parquet(self.part_path(name))
        else:
            writer_rows.write.mode("append").parquet(self.part_path(name))

    def append_side_table(self, name: str, rows: DataFrame) -> None:
        """Append to a table of this store only (quarantine, outbox, rejected files)."""
        rows.write.mode("append").parquet(self.part_path(name))

    def append_absent(self, name: str, rows: DataFrame, schema: str, keys: list[str]) -> None:
        """Append to a table of this store only the rows whose ``keys`` it doesn't hold yet."""
        if path_exists(self.spark, self.part_path(name)):
            rows = rows.join(self.side_table(name, schema).select(*keys).distinct(), keys, "left_anti")
        self.append_side_table(name, rows)

    def side_table(self, name: str, schema: str) -> DataFrame:
        path = self.part_path(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)


def _split_ddl(ddl: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        out.append(cur)
    return out


def next_ids(df: DataFrame, column: str) -> int:
    """Largest id of a table column (0 when empty): one scalar aggregate."""
    row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"] or 0)
