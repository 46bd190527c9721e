"""Checks of the landing folder against the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse import config
from fleetpulse.plans.ingest import export_candidates
from fleetpulse.sources.store import Store, day_spans


def export_load_audit(store: Store, files: DataFrame, lines: DataFrame, areas: DataFrame,
                      kind: str = config.DEFAULT_KIND) -> DataFrame:
    """Per export file: its readings, and how many the store holds with the ``same``
    value, with a ``different`` one or not at all (``absent``).

    A file's readings are those that a load of it alone would accept, one per
    unit name and instant. Files without any, rejected ones included, have
    zeros. Of the store only the days that occur in the files are read.
    """
    accepted = export_candidates(files, lines, areas, kind=kind)[0].where(F.col("reason").isNull())
    readings = (accepted.groupBy("file", "unit", "ts").agg(F.min(F.struct("line_no", "pos", "value")).alias("first"))
                .select("file", "unit", "ts", "first.value").checkpoint())
    units = store.table("units").select(F.col("name").alias("unit"), "unit_id")
    stored = store.readings_of(day_spans(readings)).select("unit_id", "ts", F.col("value").alias("stored"), F.lit(True).alias("found"))
    compared = (readings.join(units, "unit", "left").join(stored, ["unit_id", "ts"], "left")
                .groupBy("file", "unit", "ts")
                .agg(F.max(F.coalesce(F.col("value") == F.col("stored"), F.lit(False))).alias("equal"),
                     F.max(F.coalesce("found", F.lit(False))).alias("found")))
    counts = compared.groupBy("file").agg(
        F.count("*").alias("readings"), F.count_if("equal").alias("same"),
        F.count_if(F.col("found") & ~F.col("equal")).alias("different"), F.count_if(~F.col("found")).alias("absent"))
    return (files.groupBy("file").agg(F.min("area_code").alias("area_code")).join(counts, "file", "left")
            .fillna(0, ["readings", "same", "different", "absent"]))
