"""People per country, kept from the changes of single people.

The stream remembers each person's latest profile. When a newer one comes, it sends
the old row with a minus and the new one with a plus, and only these sums change the
table.

The state lies in slots of many people, since a call for each person would take far
longer than the work on their rows. A micro-batch reads the slots of its people alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater import paths
from tidewater.operators import records
from tidewater.sinks import snapshot

#: Slots that people are dealt to by their key. A checkpoint keeps this number.
SLOTS = 8192

_MOVE = "country string, people long, age_sum long, aged long"
_PLACE = ["at", "offset", "partition"]
_LATEST = pa.schema([("person", pa.string()), ("at", pa.int64()), ("offset", pa.int64()), ("partition", pa.int32()),
                     ("country", pa.string()), ("age", pa.float64())])


def _pack(latest: pd.DataFrame) -> bytes:
    batch = pa.RecordBatch.from_pandas(latest, _LATEST, preserve_index=False)
    return batch.replace_schema_metadata().serialize().to_pybytes()


def _unpack(packed: bytes) -> pd.DataFrame:
    return pa.ipc.read_record_batch(pa.py_buffer(bytes(packed)), _LATEST).to_pandas()


def _moves(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """For the people of a slot, their former rows, taken back, and the new ones;
    nothing for those without a newer one."""
    before = _unpack(state.get[0]) if state.exists else None
    latest = before
    for rows in batches:
        rows = rows[_LATEST.names].astype({"age": "float64"})
        # What is stored comes last, so it stays where places are equal.
        rows = rows if latest is None else pd.concat([rows, latest], ignore_index=True)
        latest = rows.sort_values(_PLACE, kind="stable").drop_duplicates("person", keep="last")
    changed = latest.assign(people=1)
    if before is not None:
        changed = pd.concat([before.assign(people=-1), changed]).drop_duplicates(["person", *_PLACE], keep=False)
    if len(changed):
        state.update((_pack(latest),))
        sign, age = changed["people"], changed["age"]
        yield pd.DataFrame({"country": changed["country"], "people": sign, "age_sum": sign * age.fillna(0).astype("int64"), "aged": sign * age.notna()})


def moves(stream: DataFrame) -> DataFrame:
    """(country, people, age_sum, aged): what each micro-batch changes. People are
    told apart by the bytes of their key; values that aren't JSON objects don't count."""
    p = records.parse(stream.where(F.col("key").isNotNull()), keep=["key", "timestamp", "offset", "partition"],
                      paths=["location.country", "dob.age"], only_objects=True)
    rows = p.select(F.hex("key").alias("person"), F.unix_micros("timestamp").alias("at"), "offset", "partition",
                    F.col("location.country").alias("country"), F.col("dob.age").alias("age"))
    slots = rows.withColumn("slot", F.pmod(F.xxhash64("person"), F.lit(SLOTS)))
    return slots.groupBy("slot").applyInPandasWithState(_moves, _MOVE, "latest binary", "append", GroupStateTimeout.NoTimeout)


def apply_moves(spark: SparkSession, changes: DataFrame, root: str, batch_id: int) -> None:
    """Write the table after a micro-batch: the one before it plus the changes. It has a
    row per country. A repeated micro-batch starts from the same table again."""
    last = snapshot.newest(spark, root, below=batch_id)
    rows = changes if last is None else changes.unionByName(spark.read.parquet(snapshot.folder(root, last)))
    sums = [F.sum(c).alias(c) for c in ("people", "age_sum", "aged")]
    snapshot.write(spark, rows.groupBy("country").agg(*sums).where("people > 0"), root, number=batch_id)


def read(spark: SparkSession, root: str) -> DataFrame:
    """country, people and their mean age."""
    return snapshot.read(spark, root).select("country", "people", (F.col("age_sum") / F.nullif("aged", F.lit(0))).alias("avg_age"))


def keep_counts(spark: SparkSession, stream: DataFrame, run: str) -> DataFrame:
    """Runs the stream to the end of its input and returns the table. The table lies
    beside the checkpoint in ``run``: both start anew together."""
    root = paths.join(run, "people_by_country")

    def write(batch: DataFrame, batch_id: int) -> None:
        apply_moves(spark, batch, root, batch_id)

    q = moves(stream).writeStream.outputMode("append").option("checkpointLocation", paths.join(run, "residents")).foreachBatch(write).trigger(availableNow=True).start()
    q.awaitTermination()
    return read(spark, root)
