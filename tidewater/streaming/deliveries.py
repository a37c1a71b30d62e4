"""Follows fetched profiles until they reach the message log.

Both streams are stored by day: what was fetched, and when each key was sent. A
micro-batch looks again at the fetches that it brings, and at those whose key it
sends within their time limit, in the days concerned alone. However late a message
comes, its fetch becomes delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater import paths
from tidewater.functions.time import utc_date
from tidewater.operators import responses as R
from tidewater.operators.sequence import first_sent_after
from tidewater.sinks import keyed, snapshot

_FETCH = ["response_id", "position"]


def events(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Fetched records and sent messages as one stream; keys are compared as bytes."""
    good, _ = R.split_publishable(R.elements(R.usable(responses)))
    fetched = good.select(*_FETCH, F.encode("key", "UTF-8").alias("key"), "fetched_at", F.lit(None).cast("timestamp").alias("sent_at"))
    sent = messages.select(F.lit(None).cast("long").alias("response_id"), F.lit(None).cast("int").alias("position"), "key",
                           F.lit(None).cast("timestamp").alias("fetched_at"), F.col("timestamp").alias("sent_at"))
    return fetched.union(sent)


def _later(time: str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + F.lit(seconds * 1_000_000))


def _days(rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """The days from ``first`` to ``last`` of all rows; there are few, however many rows."""
    return rows.select(F.explode(F.sequence(first, last)).alias("day")).distinct()


def update(spark: SparkSession, batch: DataFrame, run: str, batch_id: int, limit: int) -> None:
    """Store a micro-batch and update the fetches that it concerns. A repeated one
    changes nothing."""
    scratch = paths.new_run_dir(spark, "deliveries")
    new = paths.materialise(batch, scratch, "batch")
    fetched = new.where("response_id is not null").select(*_FETCH, "key", "fetched_at", utc_date(F.col("fetched_at")).alias("day"))
    sent = new.where("response_id is null and key is not null").select("key", "sent_at", utc_date(F.col("sent_at")).alias("day")).distinct()
    for rows, name, key in ((fetched, "fetched", _FETCH), (sent, "sent", ["key", "sent_at"])):
        keyed.write(spark, rows, paths.join(run, name), batch_id, key=key, slot="day")

    days = _days(sent, utc_date(_later("sent_at", -limit)), F.col("day"))
    waiting = keyed.read_slots(spark, days, paths.join(run, "fetched"), "day", fetched.schema).join(sent.select("key").distinct(), "key", "left_semi")
    concerned = paths.materialise(fetched.unionByName(waiting).dropDuplicates(_FETCH), scratch, "concerned")
    days = _days(concerned, F.col("day"), utc_date(_later("fetched_at", limit)))
    answers = keyed.read_slots(spark, days, paths.join(run, "sent"), "day", sent.schema).join(concerned.select("key").distinct(), "key", "left_semi")
    found = first_sent_after(concerned.drop("day"), answers.drop("day"))
    in_time = F.when(F.col("sent_at") <= _later("fetched_at", limit), F.col("sent_at"))
    keyed.upsert(spark, found.select(F.struct(*_FETCH).alias("record"), "key", "fetched_at", in_time.alias("sent_at")), paths.join(run, "status"), key="record", number=batch_id)

    newest = new.select("sent_at")
    if (last := snapshot.newest(spark, paths.join(run, "newest"), below=batch_id)) is not None:
        newest = newest.union(spark.read.parquet(snapshot.folder(paths.join(run, "newest"), last)))
    snapshot.write(spark, newest.agg(F.max("sent_at").alias("sent_at")), paths.join(run, "newest"), number=batch_id)
    paths.remove(spark, scratch)


def read(spark: SparkSession, run: str, limit: int) -> DataFrame:
    """Every fetched record: delivered, missing if its time is over, or pending."""
    rows = keyed.read_latest(spark, paths.join(run, "status"), key="record")
    newest = snapshot.read(spark, paths.join(run, "newest")).select(F.unix_micros("sent_at")).first()[0]  # one value
    over = F.coalesce(F.lit(newest).cast("long") > F.unix_micros(_later("fetched_at", limit)), F.lit(False))
    status = F.when(F.col("sent_at").isNotNull(), "delivered").when(over, "missing").otherwise("pending")
    return rows.select("record.*", F.col("key").cast("string").alias("key"), "fetched_at", "sent_at", status.alias("status"))


def follow(spark: SparkSession, responses: DataFrame, messages: DataFrame, run: str, limit: int = 86_400) -> DataFrame:
    """Runs both streams to the end of their input; returns the status of every fetched
    record. ``limit`` is the time for a delivery in seconds. The tables lie beside the
    checkpoint in ``run``: they start anew together."""
    def write(batch: DataFrame, batch_id: int) -> None:
        update(spark, batch, run, batch_id, limit)

    q = events(responses, messages).writeStream.option("checkpointLocation", paths.join(run, "checkpoint")).foreachBatch(write).trigger(availableNow=True).start()
    q.awaitTermination()
    return read(spark, run, limit)
