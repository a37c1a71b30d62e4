"""How complete the landed log is, kept as records arrive in any order.

Offsets are dealt to ranges. The stream remembers, for every range, the runs of
offsets that are present; a late record fills its place and may join two runs. A
small table of one row per range is put together to one row per topic partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater import paths
from tidewater.sinks import keyed

#: Offsets of a range. A range is the state of one task, however busy its partition.
RANGE = 1_000_000

_RUNS = "begins array<long>, ends array<long>"
_ROW = "topic string, partition int, range long, first long, last long, records long, runs long, first_end long"


def join_runs(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same offsets as runs that neither overlap nor touch. Ends are included."""
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    new = np.append(True, begins[1:] > ends[:-1] + 1)
    return begins[new], ends[np.append(new[1:], True)]


def _fill(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds the offsets of a micro-batch to their range; yields the range if it changed."""
    before = [np.array(x, dtype=np.int64) for x in state.get] if state.exists else [np.empty(0, np.int64)] * 2
    begins, ends = before
    for rows in batches:
        offsets = rows["offset"].to_numpy(np.int64)
        begins, ends = join_runs(np.concatenate([begins, offsets]), np.concatenate([ends, offsets]))
    if not np.array_equal(begins, before[0]) or not np.array_equal(ends, before[1]):
        state.update((begins.tolist(), ends.tolist()))
        row = (*key, begins[0], ends[-1], (ends - begins + 1).sum(), len(begins), ends[0])
        yield pd.DataFrame([row], columns=["topic", "partition", "range", "first", "last", "records", "runs", "first_end"])


def ranges(stream: DataFrame) -> DataFrame:
    """The ranges that each micro-batch changes."""
    rows = stream.select("topic", "partition", F.floor(F.col("offset") / RANGE).alias("range"), "offset")
    return rows.groupBy("topic", "partition", "range").applyInPandasWithState(_fill, _ROW, _RUNS, "update", GroupStateTimeout.NoTimeout)


def together(parts: DataFrame) -> DataFrame:
    """One row per topic partition from its ranges: what is present and missing, and up
    to where nothing is missing. The window sees a row per range."""
    order = Window.partitionBy("topic", "partition").orderBy("range")
    ahead = F.lead("first").over(order)
    rows = parts.withColumn("joined", F.coalesce(ahead == F.col("last") + 1, F.lit(False)))
    # A range lets the complete part go on if it is one run that touches the next one.
    stops = F.max((~F.col("joined") | (F.col("runs") > 1)).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("reached", F.coalesce(stops, F.lit(0)) == 0)
    span = F.max("last") - F.min("first") + 1
    return rows.groupBy("topic", "partition").agg(
        F.min("first").alias("first_offset"), F.max("last").alias("last_offset"), F.sum("records").alias("records"), (span - F.sum("records")).alias("missing"),
        (F.sum("runs") - F.count_if("joined") - 1).alias("gaps"), F.max(F.when(F.col("reached"), F.col("first_end"))).alias("complete_to"))


def keep_ranges(spark: SparkSession, stream: DataFrame, run: str) -> DataFrame:
    """Runs the stream to the end of its input and returns the completeness of each
    topic partition. The table of ranges is updated after every micro-batch."""
    root = paths.join(run, "ranges")

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed.upsert(spark, batch.select(F.struct("topic", "partition", "range").alias("place"), "first", "last", "records", "runs", "first_end"), root, key="place", number=batch_id)

    q = ranges(stream).writeStream.outputMode("update").option("checkpointLocation", paths.join(run, "checkpoint")).foreachBatch(write).trigger(availableNow=True).start()
    q.awaitTermination()
    return together(keyed.read_latest(spark, root, key="place").select("place.*", "first", "last", "records", "runs", "first_end"))
