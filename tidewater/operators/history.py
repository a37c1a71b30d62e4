"""Per-key histories: the latest profile, address versions and sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tidewater.operators.sequence import max_before, number_and_next

# Rows of one key are scanned in buckets of this many microseconds.
KEY_BUCKET_US = 60 * 1_000_000


def _key_bucket() -> F.Column:
    us = F.unix_micros("timestamp")
    return F.floor(us / KEY_BUCKET_US)


def latest_per_key(df: DataFrame, fields: Sequence[str] = ("country", "city", "dob_age", "email")) -> DataFrame:
    """Latest row per key by (timestamp, offset, partition), with the row
    count. One aggregate with max_by, merged partially before the shuffle,
    so a key with millions of rows costs one partial row per task."""
    order = ["timestamp", "offset", "partition"]
    return df.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"), F.max_by(F.struct(*order, *fields), F.struct(*order)).alias("_l")
    ).select("key", *[F.col(f"_l.{o}").alias(f"last_{o}") for o in order], "messages", *[F.col(f"_l.{f}").alias(f) for f in fields])


ADDRESS = ["country", "city", "street_name", "street_number"]


def address_versions(df: DataFrame) -> DataFrame:
    """One row per run of unchanged address per key, with validity bounds.

    The previous row of each key, and the number and end of each version, come from
    ordered scans in buckets of time, so no task holds a whole key or all its versions.
    """
    rows = df.withColumn("_o", F.struct("timestamp", "offset", "partition")).withColumn(
        "_v", F.struct("_o", *[F.col(c) for c in ADDRESS]))
    prev = max_before(rows, ["key"], "_o", "_v", _key_bucket(), "_prev")
    same = F.lit(True)
    for c in ADDRESS:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    starts = prev.where(F.col("_prev").isNull() | ~same).select("key", "_o", F.col("timestamp").alias("valid_from"), *ADDRESS)
    day = F.floor(F.unix_micros("valid_from") / 86_400_000_000)
    out = number_and_next(starts, ["key"], "_o", "valid_from", day, "version", "valid_to")
    return out.select("key", F.col("version").cast("int").alias("version"), "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *ADDRESS)


SESSION_GAP_US = 30 * 60 * 1_000_000


def sessions(df: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Sessions per key: a new one starts after more than ``gap_us`` without
    a message. Each row learns its session start from a bucketed scan, so
    a key that holds a third of all rows is spread over many tasks."""
    rows = df.withColumn("_o", F.struct("timestamp", "offset", "partition"))
    prev = max_before(rows, ["key"], "_o", "timestamp", _key_bucket(), "_prev_ts")
    gap = F.unix_micros("timestamp") - F.unix_micros("_prev_ts")
    marked = prev.withColumn("_start", F.when(F.col("_prev_ts").isNull() | (gap > gap_us), F.col("_o")))
    owned = max_before(marked, ["key"], "_o", "_start", _key_bucket(), "_session", inclusive=True)
    return owned.groupBy("key", F.col("_session.timestamp").alias("session_start")).agg(
        F.max("timestamp").alias("_last"), F.count(F.lit(1)).alias("messages")
    ).select("key", "session_start", F.timestamp_micros(F.unix_micros("_last") + F.lit(gap_us)).alias("session_end"), "messages")
