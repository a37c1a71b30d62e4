"""Packing of tokenized documents into training sequences of a fixed length.

Documents are cut only where they exceed a sequence. The pieces are packed by
the sum-of-squares rule: each goes where the squared counts of open sequences
per residual gap become smallest, which keeps all gaps available and so fills
nearly every sequence to the end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from tidewater import paths

#: Pieces packed together. A group leaves a sequence or two half empty, which are
#: packed again with those of other groups; smaller groups spread further.
GROUP_ROWS = 16_384


class WordIds:
    """Token ids, as little-endian 32-bit bytes, of the strings between spaces.

    It holds for tokenizers that never join text across a space. Most strings of
    a corpus occur again and again, so their ids are kept: those of the first
    ``limit`` strings, which the frequent ones are among.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 700_000):
        self.tokenizer, self.limit = tokenizer, limit
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if new := list(set(words).difference(self.known)):
            self.learn(new)
        ids = b"".join(map(self.known.__getitem__, words))
        if len(self.known) > self.limit:
            for word in new:
                del self.known[word]
        return ids

    def learn(self, words: list[str]) -> None:
        """Encodes all words at once; a token belongs to the word it starts in."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.cumsum([0] + [len(w) + 1 for w in words])
        ends = np.searchsorted([at for at, _ in found.offsets], starts)
        ids = np.array(found.ids, dtype="<u4").tobytes()
        for word, a, b in zip(words, ends * 4, ends[1:] * 4):
            self.known[word] = ids[a:b]


_loaded: dict[str, WordIds] = {}


def _word_ids(tokenizer: str) -> WordIds:
    """One per Python worker and tokenizer; workers serve many tasks."""
    if tokenizer not in _loaded:
        _loaded[tokenizer] = WordIds(Tokenizer.from_str(tokenizer))
    return _loaded[tokenizer]


def pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """(key, piece, start, length, ids_crc32) for every piece of every document.

    ``tokenizer`` is the JSON text of a tokenizer. A document is its ids and
    ``end_id``; NULL counts as the empty text and so is one piece of one token.
    The checksum covers the piece's ids as little-endian 32-bit integers.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    key_type = docs.select(F.col(key).alias("id")).schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _word_ids(tokenizer).encode
        for batch in batches:
            rows = []
            for i, t in enumerate(batch["text"]):
                ids = memoryview(encode(t or "") + end)
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((i, k, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["at", "piece", "start", "length", "ids_crc32"])
            yield out.assign(id=batch["id"].to_numpy()[out["at"].astype("int64")]).drop(columns="at")

    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInPandas(
        cut, f"piece int, start long, length long, ids_crc32 long, id {key_type}").select(F.col("id").alias(key), "piece", "start", "length", "ids_crc32")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length, the longest placed first.

    Moving a sequence from gap g to gap g - s changes the sum of squared counts
    by 2 (n[g - s] - n[g] + 1), opening one by 2 n[capacity - s] + 1; full
    sequences don't count. Among equals the tightest gap wins.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        s = int(lengths[i])
        after = counts[:capacity - s]
        cost = np.where(counts[s:capacity] > 0, 2 * (after - counts[s:capacity] + 1), np.iinfo(np.int64).max)
        if len(cost) and counts[s]:
            cost[0] = 1 - 2 * counts[s]
        g = s + int(np.argmin(cost)) if len(cost) else capacity
        if g == capacity or cost[g - s] > (2 * counts[capacity - s] + 1 if s < capacity else 0):
            g, b, made = capacity, made, made + 1
        else:
            b = open_at[g].pop()
            counts[g] -= 1
        sequence[i], offset[i] = b, capacity - g
        if g > s:
            open_at[g - s].append(b)
            counts[g - s] += 1
    return sequence, offset


def pack(cut: DataFrame, capacity: int = 4096, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``cut`` with ``sequence_id`` and ``offset``, the place of every piece.

    The pieces are dealt evenly to groups of about ``group_rows``, whatever
    their keys are, and each group is packed in a task of its own. What the groups
    leave in part-filled sequences is dealt to fewer groups and packed once more.
    """
    run = paths.new_run_dir(cut.sparkSession, "packing")
    rows = paths.materialise(cut.withColumn("row", F.monotonically_increasing_id()), run, "pieces")
    placed_type = "row long, length long, sequence_id long, offset long, done boolean"

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row")
        sequence, offset = sum_of_squares(group["length"].to_numpy(), capacity)
        # A gap of a few tokens can't be closed; nearly full sequences would only enlarge the next round.
        done = (capacity - np.bincount(sequence, weights=group["length"]))[sequence] <= capacity / 32
        return pd.DataFrame({"row": group["row"], "length": group["length"], "sequence_id": group["group"] * 2**32 + sequence, "offset": offset, "done": done})

    def place_again(group: pd.DataFrame) -> pd.DataFrame:
        again = place(group)
        return again if again["sequence_id"].nunique() < group["sequence_id"].nunique() else group[again.columns]

    n = max(1, -(-rows.count() // group_rows))
    placed = rows.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(n)).alias("group")).groupBy("group").applyInPandas(place, placed_type)
    if n > 1:
        placed = paths.materialise(placed, run, "placed")
        left = placed.where(~F.col("done"))
        m = max(1, -(-left.count() // group_rows))
        # Sequences stay whole here, so that a group can keep them if it finds nothing better.
        left = left.withColumn("group", n + F.pmod(F.xxhash64("sequence_id"), F.lit(m)))
        placed = placed.where("done").union(left.groupBy("group").applyInPandas(place_again, placed_type))
    return rows.join(placed.select("row", "sequence_id", "offset"), "row").drop("row")
