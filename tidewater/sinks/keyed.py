"""Tables keyed by an id or a group, written one micro-batch at a time."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tidewater import paths
from tidewater.sinks import snapshot

#: A table of changes is merged after this many.
MERGE_AFTER = 20

_FOLDERS = ["run", "batch"]


def current_run(spark: SparkSession) -> str:
    """The id of the stream whose micro-batch is being written. It lies in the stream's
    checkpoint: restarts keep it, and a new checkpoint, which numbers its batches
    from 0 again, has another one."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def _slots(spark: SparkSession, root: str, rows: DataFrame, slot: str) -> list[str]:
    """Existing folders of the slots that ``rows`` fall in. A slot covers many rows."""
    if not paths.exists(spark, root):
        return []
    found = [paths.join(root, f"{slot}={r[0]}") for r in rows.select(F.col(slot).cast("string")).distinct().collect()]
    return [f for f in found if paths.exists(spark, f)]


def write(spark: SparkSession, df: DataFrame, root: str, batch_id: int, key: Sequence[str], slot: str, run: str | None = None) -> None:
    """Add the rows of a micro-batch whose key is not stored yet.

    Rows lie in folders by ``slot``, run and batch. Rows with the same key must share
    their slot, so stored keys are looked up in the slots of this batch alone,
    however much the table holds. A replay replaces the folders of its own run and
    batch, and no others.
    """
    run = run or current_run(spark)
    _finish_rewrite(spark, root, slot)
    rows = df.dropDuplicates([*key]).withColumn("run", F.lit(run)).withColumn("batch", F.lit(batch_id).cast("long"))
    if folders := _slots(spark, root, df, slot):
        stored = spark.read.schema(rows.schema).option("basePath", root).parquet(*folders)
        others = stored.where((F.col("run") != run) | (F.col("batch") != batch_id))
        # Stored keys would pass the driver at every micro-batch if they were broadcast.
        rows = rows.join(others.select(*key).hint("merge"), [*key], "left_anti").select(*rows.columns)
    _replace(rows, root, slot)


def read_slots(spark: SparkSession, slots: DataFrame, root: str, slot: str, schema: T.StructType) -> DataFrame:
    """Stored rows of the ``slots`` (a column of that name) alone."""
    folders = _slots(spark, root, slots, slot)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders).select(*schema.names)


def _replace(rows: DataFrame, root: str, slot: str) -> None:
    """Replace the folders that ``rows`` name; all others stay as they are."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(slot, *_FOLDERS).parquet(root)


def read(spark: SparkSession, root: str, slot: str, key: str = "id") -> DataFrame:
    """All stored rows, without the columns that only name folders."""
    return spark.read.parquet(root).where(F.col(key).isNotNull()).drop(slot, *_FOLDERS)


def erase(spark: SparkSession, gone: DataFrame, root: str, key: str, slot: str) -> None:
    """Erase the rows whose key is in ``gone`` (key, slot).

    Only folders that hold such rows are written again. Their new content is first
    finished beside the table: if the job dies while it replaces them, the next write
    or erasure goes on from there. A folder that loses all rows keeps an empty one,
    which ``read`` skips. Erasing again finds nothing and changes nothing.
    """
    _finish_rewrite(spark, root, slot)
    folders = _slots(spark, root, gone, slot)
    if not folders:
        return
    place = [slot, *_FOLDERS]
    stored = spark.read.option("basePath", root).parquet(*folders)
    gone = gone.select(key).distinct()
    hit = stored.join(gone, key, "left_semi").select(*place).distinct()
    hit = paths.materialise(hit, paths.new_run_dir(spark, "erased"), "folders")
    if hit.isEmpty():
        return
    kept = stored.join(hit, place, "left_semi").join(gone, key, "left_anti").select(*stored.columns)
    empty = hit.join(kept.select(*place).distinct(), place, "left_anti")
    snapshot.write(spark, kept.unionByName(empty, allowMissingColumns=True), _rewrites(root), keep=1)
    _finish_rewrite(spark, root, slot)


def _rewrites(root: str) -> str:
    return root.rstrip("/") + "-rewrites"


def _finish_rewrite(spark: SparkSession, root: str, slot: str) -> None:
    """Apply the last finished rewrite, unless that was done."""
    number = snapshot.newest(spark, _rewrites(root))
    if number is None or paths.exists(spark, done := paths.join(_rewrites(root), f"applied-{number}")):
        return
    _replace(spark.read.parquet(snapshot.folder(_rewrites(root), number)), root, slot)
    paths.touch(spark, done)


def upsert(spark: SparkSession, changed: DataFrame, root: str, key: str, merge_after: int = MERGE_AFTER, several: bool = False, number: int | None = None) -> None:
    """Store the changed rows, and only those, as the table's newest change.

    A key has one row, or ``several``, all of which are in the change then. ``number``
    orders the changes, by default by arrival; a change of the same number is replaced.
    After ``merge_after`` changes the table is merged into the newest rows of each key. The
    merged table becomes visible whole, with its commit marker, and readers add only the
    changes after it. So reading costs the table's size, not its history. Merged
    changes go one merge later, since a reader may still be at them.
    """
    number = snapshot.write(spark, changed, root, keep=None, number=number)
    merged = snapshot.newest(spark, _merged(root))
    if number - (-1 if merged is None else merged) >= merge_after:
        snapshot.write(spark, read_latest(spark, root, key, several), _merged(root), keep=2, number=number)
        if merged is not None:
            snapshot.discard(spark, root, before=merged)


def _merged(root: str) -> str:
    return root.rstrip("/") + "-merged"


def has_changes(spark: SparkSession, root: str, below: float = math.inf) -> bool:
    """Whether anything was stored, ``below`` a change."""
    return snapshot.newest(spark, root, below) is not None or snapshot.newest(spark, _merged(root), below) is not None


def read_latest(spark: SparkSession, root: str, key: str, several: bool = False, below: float = math.inf) -> DataFrame:
    """The newest row of every key, or its ``several`` rows, from the merged table and
    the changes after it; ``below`` a change, the table as it was before that."""
    merged = snapshot.newest(spark, _merged(root), below)
    changes = [n for n in snapshot.finished_after(spark, root, -1 if merged is None else merged) if n < below]
    if merged is None and not changes:
        raise FileNotFoundError(f"no finished change under {root}")
    parts = [spark.read.option("basePath", base).parquet(*[snapshot.folder(base, n) for n in numbers])
             for base, numbers in ((_merged(root), [] if merged is None else [merged]), (root, changes)) if numbers]
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if several:
        return rows.join(rows.groupBy(key).agg(F.max("snapshot").alias("snapshot")), [key, "snapshot"], "left_semi").drop("snapshot")
    rest = F.struct(*[c for c in rows.columns if c not in (key, "snapshot")])
    return rows.groupBy(key).agg(F.max_by(rest, "snapshot").alias("_row")).select(key, "_row.*")
