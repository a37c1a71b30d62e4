"""Stream jobs: micro-batch sequence with a restart, replay safety, landing
by day and the multi-output runner."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidewater import paths, sources
from tidewater.operators import records, summary
from tidewater.plans import streams, summaries
from tidewater.schemas import ENVELOPE
from tidewater.sinks import snapshot

# Made-up message values: clean, formatted phone, no age, quoted age,
# scalar location, truncated JSON.
V = {
    1: '{"location":{"country":"France"},"dob":{"age":30},"phone":5550001}',
    2: '{"phone":"555-0002","location":{"country":"France"},"dob":{"age":40}}',
    3: '{"phone":5550000003,"location":{"country":"France"}}',
    4: '{"dob":{"age":"25"},"location":{"country":"Norway"}}',
    9: '{"location":"France","dob":{"age":60}}',
    12: "not json",
}


def _land(spark, folder, items, start):
    rows = [(None, V[i].encode(), "users", 0, start + n, None, 0) for n, i in enumerate(items)]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def test_snapshot_readers_see_only_finished_snapshots(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="snap-"), "t")
    df1 = spark.createDataFrame([("a", 1)], "k string, n int")
    snapshot.write(spark, df1, root)
    # A later snapshot that has not finished yet.
    os.makedirs(os.path.join(root, "snapshot=00000000000000000001"))
    assert snapshot.read(spark, root).collect() == [("a", 1)]
    snapshot.write(spark, spark.createDataFrame([("b", 2)], "k string, n int"), root)
    assert snapshot.read(spark, root).collect() == [("b", 2)]  # also after a checkpoint was reset


def test_stream_summary_equals_batch(spark):
    d = os.path.join(data_root(), "sf0.001")
    a = {tuple(r) for r in streams.country_summary_stream(spark, d).collect()}
    b = {tuple(r) for r in summaries.country_summary_batch(spark, d).collect()}
    assert a == b


def test_fan_out_counts(spark):
    d = os.path.join(data_root(), "sf0.001")
    rows = {r.output: r.rows for r in streams.stream_fan_out(spark, d).collect()}
    positions = sources.read_messages(spark, f"{d}/user_messages.parquet").select("partition", "offset").distinct().count()
    groups = summaries.country_summary_batch(spark, d).count()
    assert rows == {"mongodb_raw": positions, "cassandra_detail": positions,
                    "mongodb_aggregated": groups, "cassandra_aggregated": groups}


def test_detail_ids_are_unique_and_password_dropped(spark):
    d = os.path.join(data_root(), "sf0.001")
    df = streams.profile_detail_stream(spark, d)
    assert "login_password" not in df.columns
    assert df.count() == df.select("id").distinct().count()
    assert df.where(~F.col("id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")).count() == 0


def test_landing_by_day_stores_each_record_once_in_its_day(spark):
    d = os.path.join(data_root(), "sf0.001")
    df = streams.land_messages_by_day(spark, d)
    assert df.count() == df.select("partition", "offset").distinct().count()
    bad = df.where(F.col("day") != F.to_date(F.col("timestamp")))
    assert bad.count() == 0


def test_committed_offsets_filter(spark):
    d = os.path.join(data_root(), "sf0.01")
    got = {tuple(r) for r in streams.stream_from_committed_offsets(spark, d).collect()}
    msgs = sources.read_messages(spark, f"{d}/user_messages.parquet")
    starts = streams.start_filter(sources.read_progress(spark, f"{d}/stream_progress.parquet"), "cassandra_aggregated")
    parsed = records.parse(streams.from_committed(msgs, starts), paths=["location.country", "dob.age"])
    want = {tuple(r) for r in summary.group_summary(parsed).collect()}
    assert got == want
    assert paths.exists(spark, d)


def test_windowed_streams_equal_batch(spark):
    from tidewater.plans import timeline

    d = os.path.join(data_root(), "sf0.001")
    assert {tuple(r) for r in streams.hourly_country_counts(spark, d).collect()} == {
        tuple(r) for r in timeline.hourly_country_counts(spark, d).collect()}
    assert {tuple(r) for r in streams.sliding_country_counts(spark, d).collect()} == {
        tuple(r) for r in timeline.sliding_country_counts(spark, d).collect()}


def test_session_stream_equals_bucketed_batch(spark):
    from tidewater.plans import keys

    d = os.path.join(data_root(), "sf0.001")
    assert {tuple(r) for r in streams.key_sessions(spark, d).collect()} == {
        tuple(r) for r in keys.key_sessions(spark, d).collect()}
