"""Writing the store as cleaned exports and reading them back is exact."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from fleetpulse.functions.values import plain_decimal


def test_plain_decimals(spark):
    values = [0.0, 12.0, 0.1, 0.0005, -0.00012, 12345678.0, 123456789.25, float("inf"), float("nan"), None]
    got = spark.createDataFrame([(v,) for v in values], "v double").select(plain_decimal(F.col("v"))).collect()
    assert [r[0] for r in got] == ["0.0", "12.0", "0.1", "0.0005", "-0.00012", "12345678.0", "123456789.25",
                                   None, None, None]
