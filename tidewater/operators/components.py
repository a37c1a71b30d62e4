"""Connected components of an edge list, in a number of rounds that grows with
the logarithm of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidewater import paths


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that is not the smallest of its
    component; ``component`` is that smallest node. Nodes without edges, and
    the smallest nodes themselves, are left out: the caller keeps their own id
    with a coalesce after a left join.

    Two star steps alternate. The large star hangs each node's larger
    neighbours onto its smallest neighbour; the small star hangs the smaller
    ones there. Both reduce to a grouped minimum, which Spark pre-aggregates,
    and one join, whose hot keys adaptive execution splits; no group of
    neighbours is ever collected. Every round is written under the shared
    checkpoint folder, so a lost executor costs one round at most.

    NULL ends and self-loops are ignored; repeated edges count once.
    """
    spark = edges.sparkSession
    run = paths.new_run_dir(spark, "components")
    e = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    e = paths.materialise(e, run, "edges")
    seen, i = _mark(e), 0
    while seen[0]:
        low = e.groupBy("u").agg(F.min("v").alias("low"))
        large = e.join(low.select(F.col("u").alias("v"), "low"), "v", "left").select(
            "u", F.coalesce("low", "v").alias("v")).distinct()
        large = paths.materialise(large, run, f"large-{i}")
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        hung = large.join(low, "u").select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v"))
        e = paths.materialise(hung.distinct(), run, f"small-{i}")
        now = _mark(e)
        if now == seen:
            break
        seen, i = now, i + 1
    return e.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _mark(e: DataFrame) -> tuple:
    """Count and order-free digest of the edges: equal marks, equal edges."""
    return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1_000_003)).first())
