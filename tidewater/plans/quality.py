"""Quality reports over the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater import paths
from tidewater.functions import json as J
from tidewater.functions.time import parse_iso_utc, utc_hour
from tidewater.operators import quality, records
from tidewater.plans.tables import messages
from tidewater.schemas import PROFILE, prune

POS = ["topic", "partition", "offset"]


def quarantine_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passed, quarantined), each record once: JSON objects go on unchanged, the
    rest get a reason and their text."""
    passed, held = quality.split_quarantine(df)
    held = held.select(*POS, "timestamp", "reason", F.when(F.col("reason") != "null_value", F.col("value_text")).alias("value_text"))
    return records.dedup_positions(passed), records.dedup_positions(held)


def quarantine_unparseable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes JSON objects to one table and all other records to a quarantine
    table; returns the latter."""
    passed, held = quarantine_split(messages(spark, tables_dir))
    run = paths.new_run_dir(spark, "quarantine")
    paths.materialise(passed, run, "passed")
    return paths.materialise(held, run, "quarantined")


def field_type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared leaf: present values and those lost to a type mismatch."""
    return quality.leaf_type_counts(messages(spark, tables_dir), record=POS)


def undeclared_fields_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member paths outside the declared schema, with how many records hold each."""
    return quality.undeclared_paths(messages(spark, tables_dir))


def parse_quality_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: records and the share whose value is not a JSON object."""
    bad = ~J.is_json_object(records.utf8("value"))
    df = records.dedup_positions(messages(spark, tables_dir).select(*POS, utc_hour(F.col("timestamp")).alias("hour"), bad.alias("bad")))
    out = df.groupBy("hour").agg(F.count(F.lit(1)).alias("messages"), F.count_if("bad").alias("unparseable"))
    return out.withColumn("share", (F.col("unparseable") / F.col("messages")).cast("double"))


def age_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose parsed age is outside 0..120."""
    p = records.parse(messages(spark, tables_dir), keep=[*POS, "key"], paths=["dob.age"])
    age = F.col("dob.age")
    return records.dedup_positions(p.where((age < 0) | (age > 120)).select(*POS, records.utf8("key").alias("key_text"), age.alias("age")))


def coordinate_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose parsed coordinates are outside the valid ranges."""
    p = records.parse(messages(spark, tables_dir), keep=POS, paths=["coordinates"])
    lat, lon = F.col("coordinates.latitude"), F.col("coordinates.longitude")
    bad = (lat.isNotNull() & ~lat.between(-90.0, 90.0)) | (lon.isNotNull() & ~lon.between(-180.0, 180.0))
    return records.dedup_positions(p.where(bad).select(*POS, lat.alias("latitude"), lon.alias("longitude")))


def registered_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration date text read as an instant where it is strict ISO-8601 UTC."""
    p = records.parse(messages(spark, tables_dir), keep=POS, paths=["registered.date"])
    d = F.col("registered.date")
    out = records.dedup_positions(p.where(d.isNotNull()).select(*POS, d.alias("registered_date")))
    return out.withColumn("registered_at", parse_iso_utc(F.col("registered_date"))).withColumn("ok", F.col("registered_at").isNotNull())


def phone_number_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone numbers the integer field loses, recovered as digit strings."""
    text = records.utf8("value")
    phones = records.compute_once(messages(spark, tables_dir), POS, F.when(J.is_json_object(text), J.member_text(text, "phone")).alias("phone_raw"),
                                  J.parse(text, prune(PROFILE, ["phone"])).getField("phone").alias("phone_int"))
    digits = F.regexp_replace("phone_raw", "[^0-9]", "")
    return records.dedup_positions(phones.where(F.col("phone_raw").isNotNull())).select(
        *POS, "phone_raw", F.when(digits != "", digits).alias("phone_digits"), "phone_int")


def message_size_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume and value sizes (bytes) per topic partition."""
    df = messages(spark, tables_dir)
    size = F.octet_length("value")
    return df.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_value_bytes"),
        F.max(size).cast("bigint").alias("max_value_bytes"),
        F.avg(size).cast("double").alias("avg_value_bytes"),
        F.count_distinct("key").alias("distinct_keys"),
    )


# DuckDB statement of the per-partition volume report; it checks the Spark job.
MESSAGE_SIZE_BY_PARTITION_SQL = """
SELECT topic, "partition", count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS total_value_bytes,
       max(octet_length(value))::BIGINT AS max_value_bytes,
       avg(octet_length(value))::DOUBLE AS avg_value_bytes,
       count(DISTINCT key)::BIGINT AS distinct_keys
FROM user_messages GROUP BY topic, "partition"
"""
