"""Places documents in a tree of regions, racks and shards by weighted hash draws,
using DataFrame functions only.

At each level every child draws a number from a hash of the key and its own name,
scaled by its weight, and the smallest draw wins. A child's draw depends on nothing
else, so changed weights move rows only from or to the subtrees that they concern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewater import paths

#: shard -> weight, by rack, by region
Tree = dict[str, dict[str, dict[int, float]]]

#: Rows numbered in one task.
BUCKET_ROWS = 100_000


def tree(shards: int, base: int = 24) -> Tree:
    """Up to ``base`` shards of equal weight, two to a rack and six to a region.
    Every further one gets a region of its own: no other subtree changes weight,
    so it takes rows from the others, and they exchange none."""
    made: Tree = {}
    for s in range(shards):
        region, rack = (f"region-{s // 6}", f"rack-{s // 2}") if s < base else (f"added-{s}", f"rack-{s}")
        made.setdefault(region, {}).setdefault(rack, {})[s] = 1.0
    return made


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _descend(key: Column, node: dict) -> Column:
    node = {name: child for name, child in node.items() if _weight(child) > 0}
    if len(node) == 1:
        (name, child), = node.items()
        return _descend(key, child) if isinstance(child, dict) else F.lit(name)
    # (h + 0.5) / 2^52 is uniform between 0 and 1, and -ln of it over the weight is the time
    # a child waits for the row: the first to get it wins in proportion to the weights.
    uniform = lambda name: (F.shiftrightunsigned(F.xxhash64(key, F.lit(str(name))), 12) + 0.5) / 2.0 ** 52
    draws = F.least(*(F.struct((-F.log(uniform(n)) / _weight(c)).alias("draw"), F.lit(i).alias("child")) for i, (n, c) in enumerate(node.items())))
    chosen = draws["child"]
    if not isinstance(next(iter(node.values())), dict):
        return F.element_at(F.array(*map(F.lit, node)), chosen + 1)
    out = F.when(F.lit(False), F.lit(0))
    for i, child in enumerate(node.values()):
        out = out.when(chosen == i, _descend(key, child))
    return out


def shard(key: str | Column, where: Tree) -> Column:
    """The shard of a key. NULL is a key like any other."""
    key = F.col(key) if isinstance(key, str) else key
    return _descend(F.coalesce(key.cast("string"), F.lit("")), where).cast("int")


def number_rows(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` with ``slot``, from 0 without gaps within each value of ``by``.

    Equal rows are counted first and dealt out last, so neither a hot value of
    ``by`` nor a row repeated without end meets in one task.
    """
    run = paths.new_run_dir(rows.sparkSession, "slots")
    columns = rows.columns
    same = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
    buckets = max(1, -(-rows.count() // BUCKET_ROWS))
    same = paths.materialise(same.withColumn("__bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")), run, "rows")
    sizes = same.groupBy(by, "__bucket").agg(F.sum("__n").alias("__size"))
    before = F.sum("__size").over(Window.partitionBy(by).orderBy("__bucket")) - F.col("__size")
    starts = sizes.select(by, "__bucket", before.alias("__start"))
    inside = F.sum("__n").over(Window.partitionBy(by, "__bucket").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1))
    placed = same.withColumn("__inside", F.coalesce(inside, F.lit(0))).join(starts, [by, "__bucket"])
    first = F.col("__start") + F.col("__inside")
    return placed.select(*columns, F.explode(F.sequence(first, first + F.col("__n") - 1)).alias("slot"))


def write_shards(docs: DataFrame, folder: str, where: Tree, key: str = "doc_id") -> None:
    """Writes ``docs`` as Parquet, a folder for each shard (``shard=N``)."""
    docs.withColumn("shard", shard(key, where)).write.partitionBy("shard").parquet(folder)
