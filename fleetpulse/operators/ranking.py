"""Dense 1-based ranks over a whole DataFrame without a single-task window.

``orderBy`` range-partitions and sorts the rows; ``monotonically_increasing_id``
then numbers them inside each partition. The sorted, numbered frame is
checkpointed to the shared checkpoint folder so that both uses below see the
same partitions. Per-partition counts (one row per partition, a bound known
in advance) give each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_root


def global_rank(df: DataFrame, order_cols: list[str], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_cols`` order (rows must be distinct in it)."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = ordered.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    return (ranked.withColumn(name, F.col("_off") + (F.col("_mid") - F.col("_m0")) + F.lit(1))
            .drop("_mid", "_part", "_n", "_m0", "_off"))


def dense_ids(df: DataFrame, start: int, name: str = "id") -> tuple[DataFrame, int]:
    """Add ``name``: consecutive ids ``start + 1 ...`` in no particular order.

    Returns the numbered frame and the number of rows.

    The rows are checkpointed first, which fixes their partitions, and each
    partition's offset comes from a table of per-partition counts (one row
    per partition). No sort is needed when the order of ids does not matter.
    """
    checkpoint_root(df.sparkSession)
    fixed = df.checkpoint().withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), 33)
    counts = fixed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.checkpoint()
    total = offsets.agg(F.sum("_n").alias("t")).first()["t"] or 0
    numbered = fixed.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    return (numbered.withColumn(name, F.lit(int(start)) + F.col("_off") + (F.col("_mid") - F.col("_m0")) + F.lit(1))
            .drop("_mid", "_part", "_n", "_m0", "_off"), int(total))
