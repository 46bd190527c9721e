"""Exact integer scores between blocks of vectors, the ground of both vector searches."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096       # vectors that are compared with one part of the queries at a time
QUERY_PART = 8192       # queries that meet a block in one call
QUERY_ROWS = 256        # of them, scored at once


def whole_vectors(rows: DataFrame, scale: int = 256, vector_col: str = "embedding") -> DataFrame:
    """``rows`` with every component x as floor(``scale`` * x).

    Rows whose vector is null, or has a null or non-finite component, are left out.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(finite).withColumn(vector_col, F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: Iterable[np.ndarray], width: int | None = None, fill: float = 0) -> np.ndarray:
    """Vectors as rows; shorter ones go on with ``fill``."""
    vectors = list(vectors)
    out = np.full((len(vectors), max(map(len, vectors), default=0) if width is None else width), float(fill))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def compare_blocks(points: DataFrame, queries: DataFrame, n_queries: int,
                   compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Rows of ``compare`` for each ``block`` of points and each part of the queries that visit it.

    Both sides of a call have a bounded size, however many rows there are.
    """
    parts = -(-n_queries // QUERY_PART) or 1
    copied = points.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    return copied.groupBy("block", "part").cogroup(dealt.groupBy("block", "part")).applyInPandas(compare, schema)


def best_first(row: np.ndarray, column: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scored pairs by row, then highest score, then column."""
    order = np.lexsort((column, -score, row))
    return row[order], column[order], score[order]


def first_of_each(row: np.ndarray, k: int) -> np.ndarray:
    """Which entries of a sorted array are among the first ``k`` of their value."""
    return np.arange(len(row)) - np.searchsorted(row, row) < k
