"""Per-key and per-identity jobs over the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater import paths, sources
from tidewater.operators import history, identity, records
from tidewater.plans.tables import messages, table_path
from tidewater.sinks import keyed
from tidewater.streaming import residents

POS = ["topic", "partition", "offset"]


def identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses used by more than one profile uuid."""
    return identity.email_conflicts(identity.identity_rows(messages(spark, tables_dir)))


def identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile uuids grouped into identities linked by e-mail or username."""
    rows = identity.identity_rows(messages(spark, tables_dir))
    return identity.components(rows)


def latest_profiles(df: DataFrame) -> DataFrame:
    """Latest profile per key of messages, batch or stream (keyed, JSON objects only)."""
    p = records.parse(df.where(F.col("key").isNotNull()), keep=[*POS, "timestamp", "key"],
                      paths=["location.country", "location.city", "dob.age", "email"], only_objects=True)
    flat = p.select(records.utf8("key").alias("key"), "timestamp", "offset", "partition",
                    F.col("location.country").alias("country"), F.col("location.city").alias("city"),
                    F.col("dob.age").alias("dob_age"), "email")
    return history.latest_per_key(flat)


def keep_latest(spark: SparkSession, stream: DataFrame, run: str) -> DataFrame:
    """Runs a stream that upserts the latest profile of each key into the table of
    ``run``, and returns the table. A newer row replaces an older one, never the reverse."""
    root = paths.join(run, "profiles")

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed.upsert(spark, batch, root, key="key")

    q = (latest_profiles(stream).writeStream.outputMode("update").option("checkpointLocation", paths.join(run, "checkpoint"))
         .foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()
    return keyed.read_latest(spark, root, key="key")


def latest_profile_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile table holding the latest parsed profile per message key, kept by a stream."""
    stream = sources.stream_messages(spark, table_path(tables_dir, "user_messages"))
    return keep_latest(spark, stream, paths.new_run_dir(spark, "latest-profile")).select(
        "key", "last_timestamp", "messages", "country", "city", "dob_age", "email")


def current_people_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per country as the stream runs, each once, where they live now."""
    stream = sources.stream_messages(spark, table_path(tables_dir, "user_messages"))
    return residents.keep_counts(spark, stream, paths.new_run_dir(spark, "current-people"))


def addresses(df: DataFrame) -> DataFrame:
    """Key, place in order and address of messages, batch or stream (keyed, JSON objects only)."""
    p = records.parse(df.where(F.col("key").isNotNull()), keep=[*POS, "timestamp", "key"], paths=["location"], only_objects=True)
    return p.select(*POS, records.utf8("key").alias("key"), "timestamp",
                    F.col("location.country").alias("country"), F.col("location.city").alias("city"),
                    F.col("location.street.name").alias("street_name"), F.col("location.street.number").alias("street_number"))


#: Folders that the addresses seen so far are dealt to, by key.
ADDRESS_SLOTS = 16


def keep_history(spark: SparkSession, stream: DataFrame, run: str) -> DataFrame:
    """Runs a stream that merges each micro-batch into the address history of ``run``,
    and returns the history.

    The address of every message is stored by key, since a late one can cut a version in
    two. A micro-batch reads back and writes only the history of keys that it brings
    something new for; their current version is closed when the address changes.
    """
    seen, history_root = paths.join(run, "addresses"), paths.join(run, "versions")

    def merge(batch: DataFrame, batch_id: int) -> None:
        slots = F.pmod(F.xxhash64("key"), F.lit(ADDRESS_SLOTS)).cast("int")
        # The slot comes from the key alone. Copies of a message share its key.
        scratch = paths.new_run_dir(spark, "address-batch")
        new = paths.materialise(addresses(batch).withColumn("slot", slots), scratch, "new")
        keyed.write(spark, new, seen, batch_id, key=POS, slot="slot")
        touched = new.select("slot", "key").distinct()
        rows = spark.read.schema(new.schema).parquet(seen).join(touched, ["slot", "key"], "left_semi")
        keyed.upsert(spark, history.address_versions(rows), history_root, key="key", several=True)
        paths.remove(spark, scratch)

    q = stream.writeStream.option("checkpointLocation", paths.join(run, "checkpoint")).foreachBatch(merge).trigger(availableNow=True).start()
    q.awaitTermination()
    return keyed.read_latest(spark, history_root, key="key", several=True)


def profile_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address versions per message key with validity intervals, merged by a stream."""
    stream = sources.stream_messages(spark, table_path(tables_dir, "user_messages"))
    return keep_history(spark, stream, paths.new_run_dir(spark, "address-history"))


def key_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each key separated by more than 30 minutes of silence."""
    df = messages(spark, tables_dir).where(F.col("key").isNotNull()).select("key", "timestamp", "offset", "partition")
    s = history.sessions(df)
    return s.select(records.utf8("key").alias("key_text"), "session_start", "session_end", "messages")


def key_activity(df: DataFrame) -> DataFrame:
    """Running activity per key: messages, first and last seen, and the set
    of countries. Works on a stream in update mode (the state per key is a
    count, two timestamps and a small set)."""
    p = records.parse(df.where(F.col("key").isNotNull()), keep=["key", "timestamp"], paths=["location.country"])
    return p.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.collect_set("location.country").alias("country_set"))


def key_activity_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-key activity kept by a stream across micro-batches and restarts:
    each micro-batch upserts the keys it changed into a keyed table."""
    run = paths.new_run_dir(spark, "key-activity")
    root = paths.join(run, "activity")
    stream = sources.stream_messages(spark, table_path(tables_dir, "user_messages"))

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed.upsert(spark, batch, root, key="key")

    q = (key_activity(stream).writeStream.outputMode("update").option("checkpointLocation", paths.join(run, "checkpoint"))
         .foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()
    t = keyed.read_latest(spark, root, key="key")
    return t.select(records.utf8("key").alias("key_text"), "messages", "first_seen", "last_seen",
                    F.size("country_set").cast("bigint").alias("countries"))
