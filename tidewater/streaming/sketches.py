"""Active people over any hours, from one small summary per hour.

A summary holds the hour's message count, a HyperLogLog sketch of its keys and a KLL
sketch of the ages. Summaries merge, so late rows are added to their hour, and a
range of hours is answered from its summaries without reading a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater import paths
from tidewater.functions.time import utc_date, utc_hour
from tidewater.operators import records
from tidewater.sinks import keyed

#: Registers of a people sketch, as a power of two: an error of about 1.6 percent.
#: Size parameter of an age sketch: a rank error of about 1 percent.
PEOPLE_LOG2, AGES_K = 12, 400


def hourly(df: DataFrame) -> DataFrame:
    """(hour, messages, people, ages) of messages with a key."""
    p = records.parse(df.where(F.col("key").isNotNull()), keep=["key", "timestamp"], paths=["dob.age"])
    return p.groupBy(utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.hll_sketch_agg("key", PEOPLE_LOG2).alias("people"),
        F.kll_sketch_agg_bigint(F.col("dob.age").cast("long"), AGES_K).alias("ages"))


def _merged() -> list[Column]:
    return [F.sum("messages").alias("messages"), F.hll_union_agg("people").alias("people"), F.kll_merge_agg_bigint("ages", AGES_K).alias("ages")]


def add(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> None:
    """Add a micro-batch to the summaries of its hours; only these are written.
    A repeated micro-batch is added to the table before it, and so counts once."""
    new = hourly(batch)
    if keyed.has_changes(spark, root, below=batch_id):
        stored = keyed.read_latest(spark, root, key="hour", below=batch_id)
        hours = paths.materialise(new, scratch := paths.new_run_dir(spark, "hours"), "new")
        both = hours.unionByName(stored.join(hours.select("hour"), "hour", "left_semi"))
        keyed.upsert(spark, both.groupBy("hour").agg(*_merged()), root, key="hour", number=batch_id)
        paths.remove(spark, scratch)
    else:
        keyed.upsert(spark, new, root, key="hour", number=batch_id)


def keep_summaries(spark: SparkSession, stream: DataFrame, run: str) -> DataFrame:
    """Runs the stream to the end of its input and returns the hourly summaries. They lie
    beside the checkpoint in ``run``: both start anew together."""
    root = paths.join(run, "hours")

    def write(batch: DataFrame, batch_id: int) -> None:
        add(spark, batch, root, batch_id)

    q = stream.writeStream.option("checkpointLocation", paths.join(run, "checkpoint")).foreachBatch(write).trigger(availableNow=True).start()
    q.awaitTermination()
    return keyed.read_latest(spark, root, key="hour")


def between(hours: DataFrame, start: Column, end: Column) -> DataFrame:
    """messages, people and median_age of the hours from ``start`` to before ``end``."""
    found = hours.where((F.col("hour") >= start) & (F.col("hour") < end)).agg(*_merged())
    return found.select("messages", F.hll_sketch_estimate("people").alias("people"), median("ages").alias("median_age"))


def median(ages: str) -> Column:
    """The median of an age sketch; NULL if it holds no age."""
    return F.when(F.kll_sketch_get_n_bigint(ages) > 0, F.kll_sketch_get_quantile_bigint(ages, F.lit(0.5))).cast("int")


def rolling(hours: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Per UTC day with messages: their number, the people of the last ``spans`` days, and
    the median age over the longest span. Each day's merged summary goes to the days
    whose span it lies in, so the work depends on the number of days alone."""
    days = hours.groupBy(utc_date(F.col("hour")).alias("day")).agg(*_merged())
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("back")
    reach = days.select("people", "ages", F.col("day").alias("from"), ahead).withColumn("day", F.date_add("from", F.col("back")))
    people = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("back") < n, F.col("people")))).alias(f"people_{n}d") for n in spans]
    over = reach.groupBy("day").agg(*people, F.kll_merge_agg_bigint("ages", AGES_K).alias("ages"))
    return days.select("day", "messages").join(over, "day").select("day", "messages", *[f"people_{n}d" for n in spans], median("ages").alias(f"median_age_{max(spans)}d"))
