"""The message stream's jobs, each run to the end of the available input.

Each job reads ``user_messages`` as a file stream (one micro-batch per new
file), keeps its own checkpoint in a fresh folder under the session's
``spark.checkpoint.dir`` and returns what its output holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tidewater import paths, sources
from tidewater.functions.time import utc_date
from tidewater.operators import records, summary
from tidewater.plans.responses import publish
from tidewater.plans.tables import table_path
from tidewater.schemas import ENVELOPE
from tidewater.settings import OUTPUTS, Settings
from tidewater.sinks import keyed
from tidewater.sources.progress import EARLIEST, LATEST
from tidewater.streaming import completeness, deliveries, sketches
from tidewater.streaming.outputs import AVAILABLE_NOW, Locations, read_output, run_outputs, summary_of

# Landed envelope rows with the day of their folder.
LANDED = T.StructType(ENVELOPE.fields + [T.StructField("day", T.DateType())])


def _stream(spark: SparkSession, path: str, settings: Settings):
    def factory() -> DataFrame:
        return sources.stream_topic(spark, settings, path)

    return factory


def run_single(spark: SparkSession, messages_path: str, output: str, settings: Settings | None = None,
               loc: Locations | None = None) -> DataFrame:
    """Run one configured output over the messages at ``messages_path``."""
    settings = settings or Settings()
    loc = loc or Locations(paths.new_run_dir(spark, output))
    run_outputs(spark, _stream(spark, messages_path, settings), settings, loc, [output], AVAILABLE_NOW)
    return read_output(spark, output, settings, loc)


def country_summary_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time per-country summary kept as a snapshot table by a stream."""
    out = run_single(spark, table_path(tables_dir, "user_messages"), "cassandra_aggregated")
    return summary.by_size(out)


def summary_documents_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-country summary kept as documents, replaced every micro-batch."""
    return run_single(spark, table_path(tables_dir, "user_messages"), "mongodb_aggregated")


def profile_detail_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened profiles appended to the detail table, one row per record."""
    return run_single(spark, table_path(tables_dir, "user_messages"), "cassandra_detail")


def raw_profile_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed nested profiles archived as documents keyed by replay-safe id."""
    return run_single(spark, table_path(tables_dir, "user_messages"), "mongodb_raw")


def stream_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four configured outputs from one message stream; rows per output."""
    settings = Settings()
    loc = Locations(paths.new_run_dir(spark, "fan-out"))
    run_outputs(spark, _stream(spark, table_path(tables_dir, "user_messages"), settings), settings, loc, OUTPUTS, AVAILABLE_NOW)
    counts = None
    for name in OUTPUTS:
        c = read_output(spark, name, settings, loc).select(F.lit(name).alias("output")).groupBy("output").count()
        counts = c if counts is None else counts.unionByName(c)
    return counts.select("output", F.col("count").cast("bigint").alias("rows"))


def start_filter(progress: DataFrame, sink: str, topic: str = "users") -> DataFrame:
    """(partition, next_offset) committed by ``sink``: one row per partition,
    so it is small enough to broadcast."""
    return progress.where((F.col("sink") == sink) & (F.col("topic") == topic)).select("partition", "next_offset").distinct()


def from_committed(stream: DataFrame, starts: DataFrame) -> DataFrame:
    """Rows at or after their partition's committed start: -2 or no row
    means the earliest, -1 means after the last row (nothing)."""
    j = stream.join(F.broadcast(starts), "partition", "left")
    nxt = F.col("next_offset")
    keep = nxt.isNull() | (nxt == EARLIEST) | ((nxt >= 0) & (F.col("offset") >= nxt))
    return j.where(keep & ~F.coalesce(nxt == LATEST, F.lit(False))).drop("next_offset")


def starting_offsets(progress: DataFrame, log: DataFrame, topic: str = "users") -> DataFrame:
    """(sink, starting_offsets): per configured output the broker source's start
    positions as JSON. The broker wants every partition named, so those without a
    committed position start at the earliest."""
    parts = log.select("topic", "partition").union(progress.select("topic", "partition")).where(
        (F.col("topic") == topic) & F.col("partition").isNotNull()).select("partition").distinct()
    sinks = F.explode(F.array(*map(F.lit, OUTPUTS)))
    known = progress.where(F.col("topic") == topic).groupBy("sink", "partition").agg(F.max("next_offset").alias("next_offset"))
    rows = parts.select("partition", sinks.alias("sink")).join(known, ["sink", "partition"], "left")
    position = F.struct(F.col("partition").cast("string"), F.coalesce("next_offset", F.lit(EARLIEST)).cast("bigint"))
    listed = rows.groupBy("sink").agg(F.map_from_entries(F.array_sort(F.collect_list(position))).alias("positions"))
    return listed.select("sink", F.to_json(F.create_map(F.lit(topic), "positions")).alias("starting_offsets"))


def broker_start_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each output resumes reading the topic from the broker."""
    return starting_offsets(sources.read_progress(spark, table_path(tables_dir, "stream_progress")),
                            sources.read_messages(spark, table_path(tables_dir, "user_messages")))


def resume_from_broker(spark: SparkSession, settings: Settings, positions: DataFrame) -> dict[str, DataFrame]:
    """The topic as a stream for each configured output, from its own position.
    There is a row per output, so collecting them is bounded."""
    starts = {r.sink: r.starting_offsets for r in positions.collect()}
    return {o: sources.stream_topic(spark, settings.with_(starting_offsets=starts[o])) for o in settings.outputs}


def stream_from_committed_offsets(spark: SparkSession, tables_dir: str, sink: str = "cassandra_aggregated") -> DataFrame:
    """The country summary over messages from one output's committed positions."""
    starts = start_filter(sources.read_progress(spark, table_path(tables_dir, "stream_progress")), sink)
    loc = Locations(paths.new_run_dir(spark, "from-committed"))
    stream = from_committed(sources.stream_messages(spark, table_path(tables_dir, "user_messages")), starts)
    root = paths.join(loc.root, "summary")
    from tidewater.sinks import snapshot

    def write(df: DataFrame, batch_id: int) -> None:
        snapshot.write(spark, df, root)

    q = (summary_of(stream).writeStream.outputMode("complete").option("checkpointLocation", paths.join(loc.root, "checkpoint"))
         .foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()
    return snapshot.read(spark, root)


def country_summary_upsert(spark: SparkSession, tables_dir: str, null_label: str = "__null__") -> DataFrame:
    """Per-country summary kept in a keyed table: each micro-batch upserts
    only the groups it changed (update mode); NULL is stored under a label."""
    loc = Locations(paths.new_run_dir(spark, "summary-upsert"))
    stream = sources.stream_messages(spark, table_path(tables_dir, "user_messages"))
    parsed = records.parse(stream, paths=["location.country", "dob.age"])
    changed = summary.group_summary(parsed).withColumn("country", F.coalesce("country", F.lit(null_label)))
    root = paths.join(loc.root, "user_by_country")

    def write(df: DataFrame, batch_id: int) -> None:
        keyed.upsert(spark, df, root, key="country")

    q = (changed.writeStream.outputMode("update").option("checkpointLocation", paths.join(loc.root, "checkpoint"))
         .foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()
    return keyed.read_latest(spark, root, key="country")


def land_by_day(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> None:
    """Land the stream in Parquet folders per UTC day, each record once.

    Copies of a record share its timestamp and so its day; a record already
    stored by an earlier batch is looked up in the days of this one alone.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        keyed.write(spark, df.withColumn("day", utc_date(F.col("timestamp"))), root, batch_id, key=["topic", "partition", "offset"], slot="day")

    q = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    q.awaitTermination()


def land_messages_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the message stream into day folders and read them back."""
    run = paths.new_run_dir(spark, "landing")
    root = paths.join(run, "landed")
    land_by_day(spark, sources.stream_messages(spark, table_path(tables_dir, "user_messages")), root, paths.join(run, "checkpoint"))
    back = spark.read.schema(LANDED).option("basePath", root).parquet(root)
    return back.select(*ENVELOPE.names, "day")


def publish_and_summarize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish landed responses as keyed messages, then summarise them by stream."""
    run = paths.new_run_dir(spark, "publish-summarize")
    topic_dir = paths.join(run, "topic")
    publish(spark, sources.read_responses(spark, table_path(tables_dir, "response_batches")), Settings(), topic_dir,
            paths.join(run, "rejects"))
    out = run_single(spark, topic_dir, "cassandra_aggregated", loc=Locations(run))
    return summary.by_size(out)


def watermarked_dedup(stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Drop messages repeating the key and value of one seen within the
    watermark on the message timestamp. State for a (key, value) is dropped
    once the watermark passes it, so the state stays bounded; rows older
    than the watermark are dropped as late."""
    return stream.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["key", "value"])


def watermarked_hourly(stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Per-country hourly counts, each emitted once its hour is closed by the
    watermark; rows arriving after that are dropped."""
    parsed = records.parse(stream, keep=["timestamp"], paths=["location.country"])
    g = parsed.withWatermark("timestamp", delay).groupBy(
        F.window("timestamp", "1 hour").alias("w"), F.col("location.country").alias("country")).agg(
        F.count(F.lit(1)).alias("user_count"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "country", "user_count")


def _append_run(spark: SparkSession, result: DataFrame, name: str) -> DataFrame:
    run = paths.new_run_dir(spark, name)
    out, ck = paths.join(run, "out"), paths.join(run, "checkpoint")
    q = (result.writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", ck).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(result.schema).parquet(out)


def watermarked_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message stream without repeats seen within a ten-minute watermark."""
    stream = sources.stream_messages(spark, table_path(tables_dir, "user_messages"))
    return _append_run(spark, watermarked_dedup(stream), "watermarked-dedup")


def watermarked_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-country counts emitted as each hour closes (ten-minute watermark)."""
    stream = sources.stream_messages(spark, table_path(tables_dir, "user_messages"))
    return _append_run(spark, watermarked_hourly(stream), "watermarked-hourly")


def _complete_run(spark: SparkSession, result: DataFrame, name: str) -> DataFrame:
    """Run a complete-mode aggregate to the end of the input, keeping its
    result as a snapshot table, and return the last snapshot."""
    from tidewater.sinks import snapshot

    run = paths.new_run_dir(spark, name)
    root = paths.join(run, "snapshot")

    def write(df: DataFrame, batch_id: int) -> None:
        snapshot.write(spark, df, root)

    q = (result.writeStream.outputMode("complete").option("checkpointLocation", paths.join(run, "checkpoint"))
         .foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()
    return snapshot.read(spark, root)


def hourly_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country count and mean age in tumbling UTC hours, kept by a stream
    with no lateness limit (late rows still count in their own hour)."""
    from tidewater.plans.timeline import hourly_counts

    stream = sources.stream_messages(spark, table_path(tables_dir, "user_messages"))
    parsed = records.parse(stream, keep=["timestamp"], paths=["location.country", "dob.age"])
    return _complete_run(spark, hourly_counts(parsed), "hourly-counts")


def sliding_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country counts in one-hour windows sliding every 15 minutes, kept by a stream."""
    from tidewater.plans.timeline import sliding_counts

    stream = sources.stream_messages(spark, table_path(tables_dir, "user_messages"))
    parsed = records.parse(stream, keep=["timestamp"], paths=["location.country"])
    return _complete_run(spark, sliding_counts(parsed), "sliding-counts")


# A session closes after more than 30 minutes of silence. Spark's gap includes its
# end, so a row exactly 30 minutes later stays in the session.
SESSION_GAP = "30 minutes"


def key_sessions_stream(stream: DataFrame) -> DataFrame:
    """Sessions per key with Spark's session windows, kept in complete mode
    (no watermark, so late rows still join their sessions). Sessions are
    pre-merged inside each task before the shuffle."""
    rows = stream.where(F.col("key").isNotNull())
    g = rows.groupBy("key", F.session_window("timestamp", SESSION_GAP).alias("s")).agg(
        F.count(F.lit(1)).alias("messages"), F.max("timestamp").alias("_last"))
    return g.select("key", F.col("s.start").alias("session_start"),
                    F.timestamp_micros(F.unix_micros("_last") + F.lit(1_800_000_000)).alias("session_end"), "messages")


def key_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's sessions, kept by a stream as a snapshot table."""
    stream = sources.stream_messages(spark, table_path(tables_dir, "user_messages"))
    out = _complete_run(spark, key_sessions_stream(stream), "key-sessions")
    return out.select(records.utf8("key").alias("key_text"), "session_start", "session_end", "messages")


def active_people_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People active per day, week and four weeks, and their median age, from stored
    hourly summaries."""
    stream = sources.stream_messages(spark, table_path(tables_dir, "user_messages"))
    return sketches.rolling(sketches.keep_summaries(spark, stream, paths.new_run_dir(spark, "active-people")))


def log_completeness_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is missing from each topic partition of the landed log, kept by a stream."""
    stream = sources.stream_messages(spark, table_path(tables_dir, "user_messages"))
    return completeness.keep_ranges(spark, stream, paths.new_run_dir(spark, "completeness"))


def delivery_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each fetched profile reached the message log within a day, followed by streams."""
    responses = sources.stream_responses(spark, table_path(tables_dir, "response_batches"))
    messages = sources.stream_messages(spark, table_path(tables_dir, "user_messages"))
    return deliveries.follow(spark, responses, messages, paths.new_run_dir(spark, "deliveries"))
