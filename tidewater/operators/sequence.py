"""Ordered scans over very long groups, split so no task holds a whole group.

A window over one topic partition or one message key would put the whole
group in one task, and one key may carry a third of all rows. These helpers
cut each group into fixed buckets of the ordering column, scan inside the
buckets, and carry the state across buckets through a small per-bucket
table (one row per bucket, not per message).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def max_before(df: DataFrame, groups: Sequence[str], order: str, value: str, bucket: Column, out: str,
               inclusive: bool = False) -> DataFrame:
    """Add ``out`` = the greatest ``value`` among rows of the same group that
    come earlier by ``order`` (NULL for the first row); with ``inclusive``
    the row itself counts too. ``bucket`` must not fall as ``order`` rises.

    With a struct ``value`` that starts with the ordering fields, the result
    is the previous row itself, which gives a skew-safe ``lag``.
    """
    b = df.withColumn("_b", bucket)
    inner = Window.partitionBy(*groups, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    b = b.withColumn("_in", F.max(value).over(inner))
    per = b.groupBy(*groups, "_b").agg(F.max(value).alias("_bmax"))
    across = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_prev", F.max("_bmax").over(across)).drop("_bmax")
    joined = b.join(per, [*groups, "_b"], "left")
    return joined.withColumn(out, F.greatest("_in", "_prev")).drop("_b", "_in", "_prev")


def number_and_next(df: DataFrame, groups: Sequence[str], order: str, value: str, bucket: Column, number: str, following: str) -> DataFrame:
    """Add each row's place in its group, from 1, and the ``value`` of the row after it
    (NULL for the last). ``bucket`` must not fall as ``order`` rises."""
    b = df.withColumn("_b", bucket)
    inner = Window.partitionBy(*groups, "_b").orderBy(order)
    b = b.withColumn("_n", F.row_number().over(inner)).withColumn("_next", F.lead(value).over(inner))
    per = b.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_size"), F.min_by(value, order).alias("_first"))
    across = Window.partitionBy(*groups).orderBy("_b")
    before = F.coalesce(F.sum("_size").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    per = per.select(*groups, "_b", before.alias("_before"), F.lead("_first").over(across).alias("_later"))
    joined = b.join(per, [*groups, "_b"])
    return joined.withColumn(number, F.col("_before") + F.col("_n")).withColumn(following, F.coalesce("_next", "_later")).drop(
        "_b", "_n", "_next", "_before", "_later")


def first_sent_after(fetched: DataFrame, sent: DataFrame) -> DataFrame:
    """``fetched`` (key, fetched_at and more) with ``sent_at``: the first time in ``sent``
    (key, sent_at) at which its key was sent then or later, or NULL.

    Both sides of a key are put in one order, the latest first, so the nearest row before
    a fetch is the first one sent after it. The scan is cut into minutes, so a key with
    a third of the rows is not held in one task.
    """
    back = lambda t: -F.unix_micros(F.col(t))
    sends = sent.where("key is not null and sent_at is not null").select("key", back("sent_at").alias("at"), F.lit(0).alias("kind"), back("sent_at").alias("sent"))
    asks = fetched.where("fetched_at is not null").select("key", back("fetched_at").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("long").alias("sent"))
    rows = sends.union(asks).distinct().withColumn("order", F.struct("at", "kind"))
    found = max_before(rows, ["key"], "order", "sent", F.floor(F.col("at") / 60_000_000), "found").where("kind = 1")
    found = found.select("key", F.timestamp_micros(-F.col("at")).alias("fetched_at"), F.timestamp_micros(-F.col("found")).alias("sent_at"))
    return fetched.join(found, ["key", "fetched_at"], "left")
