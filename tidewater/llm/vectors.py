"""Near-duplicate vectors by an exact range join under the angle between them.

Pivots part the vectors into cells, each vector going to its nearest pivot. By the
triangle inequality, a vector whose angle to another pivot exceeds that to its own
by more than twice the range has no neighbour in the other cell; all others also
visit it. So every pair within range meets in a cell, and cells are joined
independently, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tidewater import paths
from tidewater.operators.components import connected_components

#: Rows a cell should have, rows of a block, and pivots at most.
CELL_ROWS, BLOCK_ROWS, PIVOTS = 4096, 4096, 4096


def _matrix(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), dtype=np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the unit rows with a cosine of ``least`` or more. A product in
    single precision, with room for its error, finds the few to compute in double."""
    i, j = np.nonzero(a.astype(np.float32) @ b.astype(np.float32).T >= np.float32(least - 1e-4))
    close = np.concatenate([np.einsum("ij,ij->i", a[i[k:k + 65536]], b[j[k:k + 65536]]) >= least for k in range(0, len(i), 65536)] or [np.zeros(0, bool)])
    return i[close], j[close]


def forest(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The smallest index that links (i, j) reach from each of ``n`` nodes."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        for side in (i, j):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _place(pivots: np.ndarray, reach: float):
    """The own cell of each vector, and the cells of smaller number that it visits."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 4096):
                part = batch.iloc[k:k + 4096]
                angle = np.arccos(np.clip(_matrix(part["vector"]) @ pivots.T, -1, 1))
                own = angle.argmin(axis=1)
                # The last term is for rounding.
                meets = angle <= angle.min(axis=1, keepdims=True) + 2 * reach + 1e-6
                meets &= np.arange(len(pivots)) <= own[:, None]
                yield pd.DataFrame({"id": part["id"].to_numpy(), "own": own, "cells": [np.flatnonzero(m) for m in meets]})
    return place


def _join(least: float):
    """Links between two blocks of a cell: per vector how many rows it links to,
    and one it reaches, which together keep what is connected connected."""
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        first, second = (rows[rows["side"] == s].reset_index(drop=True) for s in (0, 1))
        same = rows["a"].iloc[0] == rows["b"].iloc[0]
        other = first if same else second
        if not len(first) or not len(other):
            return pd.DataFrame({"id": [], "links": [], "reaches": []})
        a = _matrix(first["vector"])
        b = a if same else _matrix(other["vector"])
        i, j = near(a, b, least)
        if same:
            i, j = i[i < j], j[i < j]
        n, m = len(first), len(other)
        links = [np.bincount(i, other["copies"].to_numpy()[j], n), np.bincount(j, first["copies"].to_numpy()[i], m)]
        if same:
            ids, links, label = first["id"].to_numpy(), links[0] + links[1], forest(i, j, n)
        else:
            ids, links, label = np.concatenate([first["id"], other["id"]]), np.concatenate(links), forest(i, j + n, n + m)
        some = links > 0
        return pd.DataFrame({"id": ids[some], "links": links[some].astype(np.int64), "reaches": ids[label][some]})
    return join


def near_duplicates(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    Rows link when the cosine of their vectors, in double precision, is ``least``
    or more. Vectors that are NULL, empty or zero, or hold a NULL, NaN or infinite
    component, link with nothing, and neither do vectors of different lengths.
    Equal vectors are compared once and counted as often as they occur. A row
    without links is its own component; ``kept`` marks the row that names one.
    """
    spark = rows.sparkSession
    run = paths.new_run_dir(spark, "vectors")
    x = F.transform(F.col(vector), lambda v: v.cast("double") + 0.0)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf)) & F.exists(x, lambda v: v != 0)
    all_rows = rows.select(F.col(key).alias("key"), F.when(F.coalesce(sound, F.lit(False)), x).alias("vector"), F.xxhash64(x).alias("hash"))
    same = all_rows.where("vector is not null").groupBy("vector").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
    same = paths.materialise(same.withColumn("id", F.monotonically_increasing_id()), run, "distinct")

    found = None
    for length, n in same.groupBy(F.size("vector")).count().collect():
        part = same.where(F.size("vector") == length)
        links = _links(part, n, least, run, length)
        found = links if found is None else found.union(links)
    if found is None:
        return all_rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"), F.lit(True).alias("kept"))
    found = paths.materialise(found, run, "links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "reaches"), "id", "reaches")
    classes = same.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "vector", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("group"))
    named = classes.groupBy("group").agg(F.min("first").alias("component_id"))
    classes = classes.join(named, "group").select("vector", "n_links", "component_id")
    out = all_rows.join(classes, "vector", "left")
    component = F.coalesce("component_id", "key")
    return out.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"))


def _links(part: DataFrame, n: int, least: float, run: str, length: int) -> DataFrame:
    spark = part.sparkSession
    count = min(PIVOTS, max(1, -(-n // CELL_ROWS)))
    pivots = _matrix(pd.Series([r[0] for r in part.orderBy(F.xxhash64("vector"), "id").limit(count).select("vector").collect()]))
    placed = part.select("id", "vector").mapInPandas(_place(pivots, math.acos(least)), "id long, own int, cells array<int>")
    placed = placed.select("id", "own", F.explode("cells").alias("cell")).withColumn("guest", F.col("cell") != F.col("own"))
    placed = paths.materialise(placed, run, f"cells-{length}")
    # One row per cell and side: no more than twice the pivots.
    sizes = {(r[0], r[1]): -(-r[2] // BLOCK_ROWS) for r in placed.groupBy("cell", "guest").count().collect()}
    blocks = spark.createDataFrame([(c, sizes.get((c, False), 0), sizes.get((c, True), 0)) for c in sorted({c for c, _ in sizes})], "cell int, own_blocks int, guest_blocks int")
    at = placed.join(F.broadcast(blocks), "cell").withColumn("block", F.pmod(F.xxhash64("id"), F.when(F.col("guest"), F.col("guest_blocks")).otherwise(F.col("own_blocks"))).cast("int"))
    # An own block meets itself, each later own block, and each block of guests.
    pair = lambda a, b, side: F.struct(a.cast("int").alias("a"), b.cast("int").alias("b"), F.lit(side).alias("side"))
    upto = lambda lo, hi: F.when(lo < hi, F.sequence(lo, hi - 1)).otherwise(F.array().cast("array<int>"))
    own, guests, block = F.col("own_blocks"), F.col("guest_blocks"), F.col("block")
    as_own = F.concat(F.transform(upto(block, own + guests), lambda b: pair(block, b, 0)), F.transform(upto(F.lit(0), block), lambda a: pair(a, block, 1)))
    as_guest = F.transform(upto(F.lit(0), own), lambda a: pair(a, own + block, 1))
    met = at.select("id", "cell", F.inline(F.when(F.col("guest"), as_guest).otherwise(as_own)))
    return met.join(part.select("id", "vector", "copies"), "id").groupBy("cell", "a", "b").applyInPandas(_join(least), "id long, links long, reaches long")
