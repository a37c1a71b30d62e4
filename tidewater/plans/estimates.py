"""Approximate and sampled views of the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.operators import approx, records
from tidewater.plans.tables import messages

POS = ["topic", "partition", "offset"]


def approx_distinct_people_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact message count and a HyperLogLog++ estimate of distinct keys per
    country (fixed memory per group, merged across tasks)."""
    p = records.parse(messages(spark, tables_dir), keep=["key"], paths=["location.country"])
    return p.groupBy(F.col("location.country").alias("country")).agg(
        F.count(F.lit(1)).alias("messages"), F.approx_count_distinct("key", 0.02).alias("people_estimate"))


def approx_age_quantiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age quartiles per country from a mergeable quantile sketch (rank error
    about 1/10000 of the group)."""
    p = records.parse(messages(spark, tables_dir), paths=["location.country", "dob.age"])
    g = p.groupBy(F.col("location.country").alias("country")).agg(
        F.count("dob.age").alias("ages"),
        F.percentile_approx("dob.age", [0.25, 0.5, 0.75], 10000).alias("q"))
    return g.where(F.col("ages") > 0).select(
        "country", "ages", F.col("q")[0].cast("int").alias("p25"), F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p75"))


def approx_top_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message keys holding at least 1% of the keyed messages."""
    keys = messages(spark, tables_dir).where(F.col("key").isNotNull())
    hh = approx.heavy_hitters(keys, share=0.01)
    return hh.select(records.utf8("key").alias("key_text"), F.col("est").alias("est_rows"))


def stratified_sample_by_country(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample, the same fraction in every country.

    Each row is kept when a seeded hash of its position falls under the
    fraction, so the sample does not depend on how the input is split into
    tasks and a re-run gives the same rows.
    """
    p = records.parse(messages(spark, tables_dir), keep=POS, paths=["location.country"])
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in POS]), F.lit(1 << 53)) / float(1 << 53)
    return p.where(u < fraction).select(*POS, F.col("location.country").alias("country"))
