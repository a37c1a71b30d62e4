"""Per-group summaries of parsed profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def group_summary(df: DataFrame, key: str = "location.country", measure: str = "dob.age", name: str = "country") -> DataFrame:
    """Row count and mean of ``measure`` per exact value of ``key``.

    NULL is a group; the mean skips NULLs and is NULL when nothing is left.
    Spark aggregates partially before the shuffle, so a hot group costs one
    partial row per task, not one shuffled row per message.
    """
    return df.groupBy(F.col(key).alias(name)).agg(
        F.count(F.lit(1)).alias("user_count"),
        F.avg(F.col(measure)).cast("double").alias("avg_age"),
    )


def size_order(name: str = "country") -> list[Column]:
    """Largest first, then by the key in code point order with NULL last."""
    return [F.col("user_count").desc(), F.col(name).asc_nulls_last()]


def by_size(df: DataFrame, name: str = "country") -> DataFrame:
    return df.orderBy(*size_order(name))


def with_position(summary: DataFrame, name: str = "country") -> DataFrame:
    """Add a gap-free 1-based position in size order.

    The input is a summary with one row per group, so the single ordered
    window sees only as many rows as there are groups.
    """
    w = Window.orderBy(*size_order(name))
    return summary.withColumn("position", F.row_number().over(w).cast("int"))
