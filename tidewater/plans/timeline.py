"""Time- and position-based views of the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.functions.time import utc_date, utc_hour
from tidewater.operators import records
from tidewater.operators.sequence import max_before
from tidewater.plans.tables import messages, progress
from tidewater.sources.progress import EARLIEST, LATEST

POS = ["topic", "partition", "offset"]
# Offsets per bucket when scanning a topic partition in order.
OFFSET_BUCKET = 1 << 16


def hourly_counts(parsed: DataFrame) -> DataFrame:
    """Count and mean age per country in tumbling UTC hours (no lateness limit)."""
    return parsed.groupBy(F.window("timestamp", "1 hour").alias("w"), F.col("location.country").alias("country")).agg(
        F.count(F.lit(1)).alias("user_count"), F.avg("dob.age").cast("double").alias("avg_age"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "country", "user_count", "avg_age")


def sliding_counts(parsed: DataFrame) -> DataFrame:
    """Count per country in one-hour windows sliding every 15 minutes."""
    return parsed.groupBy(F.window("timestamp", "1 hour", "15 minutes").alias("w"),
                          F.col("location.country").alias("country")).agg(
        F.count(F.lit(1)).alias("user_count")).select(F.col("w.start").alias("window_start"), "country", "user_count")


def hourly_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = records.parse(messages(spark, tables_dir), keep=["timestamp"], paths=["location.country", "dob.age"])
    return hourly_counts(p)


def sliding_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = records.parse(messages(spark, tables_dir), keep=["timestamp"], paths=["location.country"])
    return sliding_counts(p)


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records more than a minute behind the newest earlier record of their
    partition (by offset)."""
    df = records.dedup_positions(messages(spark, tables_dir).select(*POS, "timestamp"))
    bucket = F.floor(F.col("offset") / OFFSET_BUCKET)
    hw = max_before(df, ["topic", "partition"], "offset", "timestamp", bucket, "high_water")
    late = (F.unix_micros("high_water") - F.unix_micros("timestamp")) / 1e6
    return hw.withColumn("lateness_seconds", late.cast("double")).where(F.col("lateness_seconds") > 60).select(
        *POS, "timestamp", "high_water", "lateness_seconds")


def new_keys_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys per UTC day on which they were first seen."""
    first = messages(spark, tables_dir).where(F.col("key").isNotNull()).groupBy("key").agg(F.min("timestamp").alias("first"))
    return first.groupBy(utc_date(F.col("first")).alias("day")).agg(F.count(F.lit(1)).alias("new_keys"))


def partition_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of offsets missing inside each topic partition.

    A gap follows a present offset whose successor is absent; the previous
    present offset comes from the bucketed ordered scan, so a large
    partition is not held in one task.
    """
    df = messages(spark, tables_dir).select("topic", "partition", "offset").distinct()
    bucket = F.floor(F.col("offset") / OFFSET_BUCKET)
    prev = max_before(df, ["topic", "partition"], "offset", "offset", bucket, "prev")
    gaps = prev.where(F.col("prev").isNotNull() & (F.col("offset") - F.col("prev") > 1))
    return gaps.select("topic", "partition", (F.col("prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"),
                       (F.col("offset") - F.col("prev") - 1).alias("missing"))


def partition_progress_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per output and partition: the committed position and records pending.

    Both sides are small: the outputs and partitions come from the progress
    table and a per-partition summary of the log. Pending counts come from
    one pass over distinct offsets against the (small, broadcast) start table.
    """
    msgs = messages(spark, tables_dir).where(F.col("topic") == "users").select("partition", "offset").distinct()
    parts = msgs.groupBy("partition").agg(F.max("offset").alias("_last"))
    every = progress(spark, tables_dir)
    prog = every.where(F.col("topic") == "users").select("sink", "partition", "next_offset").distinct()
    sinks = every.select("sink", F.lit("users").alias("topic")).distinct()
    grid = sinks.join(parts.select("partition", F.lit("users").alias("topic")), "topic").drop("topic")
    grid = grid.join(prog, ["sink", "partition"], "left")
    start = (
        F.when(F.col("next_offset").isNull() | (F.col("next_offset") == EARLIEST), F.lit(None).cast("bigint"))
        .when(F.col("next_offset") == LATEST, F.lit(None).cast("bigint"))
        .otherwise(F.col("next_offset"))
    )
    grid = grid.withColumn("_start", start).withColumn("_none", F.col("next_offset") == LATEST)
    pend = msgs.join(F.broadcast(grid.select("sink", "partition", "_start", "_none")), "partition")
    pend = pend.where(~F.coalesce(F.col("_none"), F.lit(False)) & (F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))))
    counts = pend.groupBy("sink", "partition").agg(F.count(F.lit(1)).alias("pending"))
    return grid.join(counts, ["sink", "partition"], "left").select(
        "sink", "partition", "next_offset", F.col("next_offset").isNotNull().alias("committed"),
        F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"))


def anomalous_ingest_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose record count is more than three standard deviations from
    the mean over all hours of the span (empty hours count as zero)."""
    df = records.dedup_positions(messages(spark, tables_dir).select(*POS, "timestamp"))
    per = df.groupBy(utc_hour(F.col("timestamp")).alias("hour")).agg(F.count(F.lit(1)).alias("messages"))
    span = per.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    full = hours.join(per, "hour", "left").fillna(0, ["messages"])
    stats = Window.partitionBy()
    z = full.withColumn("_mean", F.avg("messages").over(stats)).withColumn("_sd", F.stddev_pop("messages").over(stats))
    z = z.withColumn("z", ((F.col("messages") - F.col("_mean")) / F.col("_sd")).cast("double"))
    return z.where((F.col("_sd") > 0) & (F.abs("z") > 3)).select("hour", F.col("messages").cast("bigint"), "z")


# DuckDB statements of the first-seen counts and the offset gaps; they
# check the Spark jobs.
NEW_KEYS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', first_seen) AS DATE) AS day, count(*)::BIGINT AS new_keys
FROM (SELECT key, min("timestamp") AS first_seen FROM user_messages WHERE key IS NOT NULL GROUP BY key)
GROUP BY 1
"""

PARTITION_OFFSET_GAPS_SQL = """
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM user_messages))
WHERE prev IS NOT NULL AND "offset" - prev > 1
"""
