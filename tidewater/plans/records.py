"""Record-level views of the message log: decode, parse, flatten, ids,
serialisation and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater import paths
from tidewater.operators import records
from tidewater.operators.dedup import drop_retried_sends
from tidewater.plans.tables import messages
from tidewater.schemas import PROFILE
from tidewater.sinks.topic import assign_offsets

POS = ["topic", "partition", "offset"]


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value as UTF-8 text beside the record's position."""
    return records.decode(messages(spark, tables_dir))


def parse_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine declared profile fields of every message, by position."""
    return records.parse(messages(spark, tables_dir), keep=POS)


def flatten_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 17 declared leaves of every message as flat columns."""
    parsed = records.parse(messages(spark, tables_dir), keep=POS)
    return records.flatten(parsed, keep=POS)


def replay_safe_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One deterministic id per record position."""
    pos = records.dedup_positions(messages(spark, tables_dir).select(*POS))
    return records.with_row_id(pos, "position")


def random_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random version-4 UUID on every message row."""
    return records.with_row_id(messages(spark, tables_dir).select(*POS), "random")


def serialize_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed profiles written back as JSON with every declared field."""
    parsed = records.parse(messages(spark, tables_dir), keep=POS)
    body = F.struct(*[F.col(n) for n in PROFILE.names])
    return records.dedup_positions(parsed.select(*POS, F.to_json(body, {"ignoreNullFields": "false"}).alias("json")))


def unified_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one clean profile table from both shapes of payload, with the phone
    numbers and coordinates that the declared schema loses."""
    return paths.materialise(records.unify(messages(spark, tables_dir)), paths.new_run_dir(spark, "unified"), "profiles")


def repartition_topic(spark: SparkSession, tables_dir: str, partitions: int = 12) -> DataFrame:
    """Rewrites the message log into a topic with another number of partitions.

    Records of a key stay together and in order; those without a key are spread by
    their old position. Beside the topic's columns each record keeps its old place.
    """
    log = records.dedup_positions(messages(spark, tables_dir))
    spread = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64("partition", "offset"))
    moved = log.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "value", "topic", "timestamp", "timestampType",
                       F.pmod(spread, F.lit(partitions)).cast("int").alias("partition"))
    placed = assign_offsets(moved, ["source_offset", "source_partition"])
    topic = paths.materialise(placed, paths.new_run_dir(spark, "repartition"), "topic")
    return topic.select("source_partition", "source_offset", "key", "value", "timestamp", "partition", "offset")


def dedup_landed_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record position; landed copies collapse."""
    return records.dedup_positions(messages(spark, tables_dir))


def dedup_retried_sends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop producer resends, keeping the first send of each payload."""
    return drop_retried_sends(messages(spark, tables_dir))


# DuckDB statement of retried-send removal; it checks the Spark job.
DEDUP_RETRIED_SENDS_SQL = """
SELECT topic, "partition", min("offset") AS "offset", "timestamp", key, value
FROM user_messages GROUP BY topic, "partition", key, value, "timestamp"
"""
