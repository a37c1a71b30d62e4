"""Hard negatives: rows of other labels that score nearly as high as a row's positives.

Blocks of rows are searched independently, each through an inverted multi-index. Both
halves of the vectors have a codebook, and a pair of codes is a cell. An anchor's score
with a cell is at most the sum of its scores with both centres, each raised by the
radius around them. A heap yields the cells by falling bound, and the search ends when
no later cell can change what was found. So the result is exact, whatever the codebooks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewater import paths

#: Rows and anchors of a block, and blocks at least, so that small tables are shared out too.
BLOCK_ROWS, BLOCK_ANCHORS, LEAST_BLOCKS = 16_384, 16_384, 16

_LONG = 2**63 - 1


def _whole(vectors: pd.Series, scale: int) -> np.ndarray:
    return np.floor(np.array(vectors.tolist(), dtype=np.float64) * scale)


class MultiIndex:
    """An inverted multi-index over the rows of a block."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        half, codes = vectors.shape[1] // 2, max(1, math.isqrt(len(vectors)) // 8)
        self.halves = (slice(0, half), slice(half, None))
        self.books = [_codebook(vectors[:, h], codes) for h in self.halves]
        cell = self.books[0][2] * codes + self.books[1][2]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors, self.codes = ids[order], labels[order], vectors[order], codes
        self.starts = np.searchsorted(cell[order], np.arange(codes * codes + 1)).tolist()
        self.largest = float(np.abs(vectors).max(initial=0))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int]]:
        """(bound, cell) of all cells, the highest bound first: no row of a cell scores more."""
        orders, bounds = [], []
        for half, (centres, radii, _) in zip(self.halves, self.books):
            q = anchor[half]
            length = np.linalg.norm(q)
            # The last term is for rounding.
            bound = centres @ q + length * (radii + 1e-9 * (radii + np.linalg.norm(centres, axis=1)))
            orders.append(np.argsort(-bound).tolist())
            bounds.append(np.sort(bound)[::-1].tolist())
        (first, second), (high, low) = orders, bounds
        heap = [(-high[0] - low[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            yield -bound, first[i] * self.codes + second[j]
            if j + 1 < len(low):
                heapq.heappush(heap, (-high[i] - low[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(high):
                heapq.heappush(heap, (-high[i + 1] - low[0], i + 1, 0))

    def scores(self, parts: list[slice], anchor: np.ndarray) -> np.ndarray:
        if self.largest * float(np.abs(anchor).max(initial=0)) * len(anchor) < 2**53:
            return np.concatenate([self.vectors[p] @ anchor for p in parts]).astype(np.int64)
        q = [int(v) for v in anchor]
        exact = (sum(int(v) * w for v, w in zip(row, q)) for p in parts for row in self.vectors[p])
        return np.array([max(-_LONG, min(_LONG, s)) for s in exact], dtype=np.int64)

    def search(self, anchor: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray], windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores, the first ``k`` (-score, id) of the rows that
        ``wanted`` (given ids and labels) accepts; all that tie are compared."""
        best: list[list[tuple[int, int]]] = [[] for _ in windows]
        cells, size = self.cells(anchor), 512
        bound, cell = next(cells)
        while True:
            # A window is settled when the next cell can't reach its last row or its lower end.
            open_ = [w for w, (low, _) in enumerate(windows) if bound >= (-best[w][-1][0] if len(best[w]) == k else low)]
            if not open_:
                return best
            parts, rows, ended = [], 0, False
            while rows < size:
                a, b = self.starts[cell], self.starts[cell + 1]
                if a < b:
                    parts.append(slice(a, b))
                    rows += b - a
                bound, cell = next(cells, (-math.inf, -1))
                if cell < 0:
                    ended = True
                    break
            size *= 2
            if parts:
                ids, labels = (np.concatenate([c[p] for p in parts]) for c in (self.ids, self.labels))
                scores, fits = self.scores(parts, anchor), wanted(ids, labels)
                for w in open_:
                    low, high = windows[w]
                    at = np.flatnonzero(fits & (scores >= low) & (scores <= high))
                    if len(at) > k:
                        least = np.partition(scores[at], len(at) - k)[len(at) - k]
                        at = at[scores[at] >= least]
                    best[w] = heapq.nsmallest(k, best[w] + list(zip((-scores[at]).tolist(), ids[at].tolist())))
            if ended:
                return best


def _codebook(x: np.ndarray, codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres, the radius of the rows around each, and each row's centre, by k-means."""
    centres = x[np.linspace(0, len(x) - 1, codes).astype(int)].copy()
    for _ in range(6):
        near = np.argmin((centres**2).sum(axis=1) - 2 * x @ centres.T, axis=1)
        sizes = np.bincount(near, minlength=codes)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    radii = np.zeros(codes)
    np.maximum.at(radii, near, np.linalg.norm(x - centres[near], axis=1))
    return centres, radii, near


def _search(scale: int, k: int, positive: bool, between: tuple[int, int]):
    """The first rows of a block for each anchor (``positive``), or for each of its positives."""
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]

    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        if len(anchors) and len(rows):
            index = MultiIndex(rows["id"].to_numpy(), rows["label"].to_numpy(), _whole(rows["vector"], scale))
            for at, q in enumerate(_whole(anchors["vector"], scale)):
                anchor = anchors.iloc[at]
                if positive:
                    for s, i in index.search(q, lambda ids, labels: (labels == anchor.label) & (ids != anchor.id), [(-_LONG, _LONG)], k)[0]:
                        out.append((anchor.id, i, -s, i, -s))
                    continue
                # The window's ends are whole numbers, rounded inwards.
                windows = [(-(-between[0] * p["score"] // 100), between[1] * p["score"] // 100) for p in anchor.positives]
                for p, found in zip(anchor.positives, index.search(q, lambda ids, labels: labels != anchor.label, windows, k)):
                    out += [(anchor.id, p["id"], p["score"], i, -s) for s, i in found]
        return pd.DataFrame(out, columns=names)

    return search


def mine(rows: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
         scale: int = 256, positives: int = 5, negatives: int = 3, between: tuple[int, int] = (50, 95)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` marks the rows to search for; all rows are searched. A score is the inner
    product of vectors whose components are floor(scale * x). An anchor's positives are
    the first other rows of its label. Each gets the first rows of other labels whose
    score lies within ``between`` percent of the positive's. Higher scores come first,
    then smaller keys. Scores beyond 64 bits count as the largest ones.

    Rows take no part if their key or label is NULL, or if their vector is NULL, empty or
    holds a NULL, NaN or infinite component. Vectors of different lengths don't meet.
    """
    run = paths.new_run_dir(rows.sparkSession, "negatives")
    sound = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf)) & (F.size(vector) > 0)
    points = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"), F.size(vector).alias("length"))
    points = paths.materialise(points, run, "points")
    total, asked = points.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    row_blocks, anchor_blocks = max(LEAST_BLOCKS, -(-total // BLOCK_ROWS)), max(1, -(-asked // BLOCK_ANCHORS))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    meeting = ["length", "row_block", "anchor_block"]
    # New column identities: cogroup loses columns that both sides share.
    searched = points.toDF(*points.columns).select("id", "label", "vector", "length", block(row_blocks).alias("row_block"), each(anchor_blocks).alias("anchor_block")).groupBy(*meeting)
    columns = "anchor_id long, positive_id long, positive_score long, id long, score long"

    def found(queries: DataFrame, k: int, positive: bool, per: list[str]) -> DataFrame:
        dealt = queries.select("*", block(anchor_blocks).alias("anchor_block"), each(row_blocks).alias("row_block")).groupBy(*meeting)
        best = dealt.cogroup(searched).applyInPandas(_search(scale, k, positive, between), columns)
        rank = F.row_number().over(Window.partitionBy(*per).orderBy(F.desc("score"), "id"))
        return best.withColumn("rank", rank).where(F.col("rank") <= k)

    asking = points.where("anchor").select("id", "label", "vector", "length")
    near = found(asking, positives, True, ["anchor_id"]).groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    near = paths.materialise(near, run, "positives")
    asking = asking.join(near, asking["id"] == near["anchor_id"]).drop("anchor_id")
    return found(asking, negatives, False, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
