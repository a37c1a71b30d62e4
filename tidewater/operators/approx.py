"""Keys that hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def heavy_hitters(keys: DataFrame, share: float = 0.01) -> DataFrame:
    """(key, est): the keys holding at least ``share`` of all rows, with their
    exact counts. Tasks count their own rows first, so a hot key is one row of
    each task in the shuffle."""
    total = keys.count()
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("est")).where(F.col("est") >= share * total)
