"""Erasing people from every store that the streams fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tidewater import paths
from tidewater.functions import json as J
from tidewater.functions.ids import position_id
from tidewater.operators import summary
from tidewater.operators.records import compute_once, utf8
from tidewater.settings import Settings
from tidewater.sinks import keyed, snapshot
from tidewater.streaming.outputs import Locations, offset_range

UUID_LENGTH = 36

_NEEDED = T.StructType([
    T.StructField("login", T.StructType([T.StructField("uuid", T.StringType())])),
    T.StructField("location", T.StructType([T.StructField("country", T.StringType())])),
    T.StructField("dob", T.StructType([T.StructField("age", T.IntegerType())]))])


def mark_people(log: DataFrame, people: DataFrame) -> DataFrame:
    """The position, country and age of every message, and whether it is of someone in
    ``people`` (a column ``uuid`` of 36 characters each).

    A message is theirs if its key starts with their uuid or its profile holds it. So
    messages that can't be read are found too.
    """
    position = ["topic", "partition", "offset"]
    rows = compute_once(log, position, utf8("key").alias("key"), J.parse(utf8("value"), _NEEDED).alias("p"))
    rows = rows.select(*position, F.left("key", F.lit(UUID_LENGTH)).alias("sender"), F.col("p.login.uuid").alias("uuid"),
                       F.col("p.location.country").alias("country"), F.col("p.dob.age").alias("age"))
    # Both joins look up distinct uuids, so they add no rows.
    asked = people.select("uuid").distinct()
    by_key = asked.select(F.col("uuid").alias("sender"), F.lit(True).alias("sent"))
    by_profile = asked.select("uuid", F.lit(True).alias("named"))
    return rows.join(by_key, "sender", "left").join(by_profile, "uuid", "left").select(
        *position, "country", "age", F.coalesce("sent", "named", F.lit(False)).alias("theirs"))


def erase_people(spark: SparkSession, log: DataFrame, people: DataFrame, settings: Settings, loc: Locations) -> None:
    """Erase all messages of ``people`` from the detail table and the raw documents, and
    replace both country summaries by ones without them.

    ``log`` names the messages, since the stores hold no uuid. Run it while the streams
    are stopped. Their summaries count in their checkpoints, so start these anew, on a
    log without the erased messages. Erasing the same people again changes nothing.
    """
    marked = paths.materialise(mark_people(log, people), paths.new_run_dir(spark, "erasure"), "marked")
    theirs = marked.where("theirs").select(position_id().alias("id"), offset_range())
    keyed.erase(spark, theirs, loc.table(settings, settings.detail_table), key="id", slot="range")
    keyed.erase(spark, theirs.withColumnRenamed("id", "_id"), loc.collection(settings, "raw"), key="_id", slot="range")
    rest = summary.group_summary(marked.where("not theirs"), key="country", measure="age")
    for root in (loc.table(settings, settings.summary_table), loc.collection(settings, "aggregated")):
        # What earlier snapshots say about them goes too.
        if snapshot.newest(spark, root) is not None:
            snapshot.write(spark, rest, root, keep=1)
