"""Compares the detail table with the message log, and restores it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater import paths
from tidewater.settings import Settings
from tidewater.sinks import keyed
from tidewater.streaming.outputs import Locations, detail_rows


def differences(stored: DataFrame, expected: DataFrame, key: str, slot: str) -> DataFrame:
    """(key, problem, expected, slot) of the rows at fault: ``missing`` from ``stored``,
    ``surplus`` there, or ``changed`` in any column; NULLs are equal. A key that is stored
    several times is at fault too."""
    columns = [c for c in expected.columns if c not in (key, slot)]
    one = stored.groupBy(key).agg(F.first(slot).alias("stored_slot"), F.first(F.struct(*columns)).alias("stored"), F.count(F.lit(1)).alias("copies"))
    both = one.join(expected.select(key, F.col(slot), F.struct(*columns).alias("expected")), key, "full_outer")
    same = F.col("stored").eqNullSafe(F.col("expected")) & (F.col("copies") == 1)
    problem = F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "surplus").when(~same, "changed")
    return both.select(key, problem.alias("problem"), "expected", F.coalesce("stored_slot", slot).alias(slot)).where("problem is not null")


def restore_detail(spark: SparkSession, log: DataFrame, settings: Settings, loc: Locations) -> DataFrame:
    """Make the stored detail table what the stream gives for ``log``, and return the ids
    at fault. Only folders with such rows are written. The stream's checkpoint stays as
    it is, and the stream can go on afterwards. A second run finds nothing.
    """
    root = loc.table(settings, settings.detail_table)
    expected = detail_rows(log, settings.keep_password).dropDuplicates(["id"])
    stored = spark.read.parquet(root).where("id is not null").select(*expected.columns)
    run = paths.new_run_dir(spark, "restoration")
    faults = paths.materialise(differences(stored, expected, "id", "range"), run, "faults")
    keyed.erase(spark, faults.where("problem <> 'missing'").select("id", "range"), root, key="id", slot="range")
    right = faults.where("problem <> 'surplus'").select("expected.*", "id", "range")
    if not right.isEmpty():
        keyed.write(spark, right, root, 0, key=["id"], slot="range", run=run.rsplit("/", 1)[-1])
    return faults.select("id", "problem", F.col("expected.location_country").alias("location_country"))
