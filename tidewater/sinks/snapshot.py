"""A table replaced as a whole after every micro-batch.

Each snapshot is written to its own folder under the next number; Spark's commit
marker (``_SUCCESS``) makes it visible. Readers take the newest finished snapshot,
so they never see the table empty or half-written. A replayed batch is written
again, with the same rows, and so is the first batch after a checkpoint was reset.

A slow reader may still be at an older snapshot, so a few stay. Older ones go once
newer ones are finished, if this process wrote them; folders of earlier processes are
left to the retention rules of the store.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from tidewater import paths

_PREFIX = "snapshot="

#: Numbers of the folders that this process wrote, by table.
_written: dict[str, list[int]] = defaultdict(list)


def folder(root: str, number: int) -> str:
    return paths.join(root, f"{_PREFIX}{number:020d}")


def _numbers(spark: SparkSession, root: str) -> list[int]:
    return [int(d.removeprefix(_PREFIX)) for d in paths.list_dirs(spark, root) if d.startswith(_PREFIX)]


def newest(spark: SparkSession, root: str, below: float = math.inf) -> int | None:
    """The number of the newest finished snapshot (``below`` a number); older ones
    aren't looked at."""
    return next((n for n in reversed(_numbers(spark, root)) if n < below and paths.exists(spark, paths.join(folder(root, n), "_SUCCESS"))), None)


def finished_after(spark: SparkSession, root: str, number: int) -> list[int]:
    """Numbers of the finished snapshots after ``number``, oldest first."""
    return [n for n in _numbers(spark, root) if n > number and paths.exists(spark, paths.join(folder(root, n), "_SUCCESS"))]


def write(spark: SparkSession, df: DataFrame, root: str, keep: int | None = 3, number: int | None = None) -> int:
    """Write ``df`` as the newest snapshot, by default under the next number.
    Of those that this process wrote, the last ``keep`` stay (all, if None)."""
    if number is None:
        last = newest(spark, root)
        number = 0 if last is None else last + 1
    df.write.mode("overwrite").parquet(folder(root, number))
    mine = _written[root]
    if number not in mine:
        mine.append(number)
    if keep is not None:
        discard(spark, root, before=mine[-keep] if len(mine) >= keep else -1)
    return number


def discard(spark: SparkSession, root: str, before: int) -> None:
    """Remove the snapshots below a number that this process wrote."""
    for old in [n for n in _written[root] if n < before]:
        paths.remove(spark, folder(root, old))
        _written[root].remove(old)


def read(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The newest finished snapshot."""
    number = newest(spark, root)
    if number is None:
        raise FileNotFoundError(f"no finished snapshot under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder(root, number))
