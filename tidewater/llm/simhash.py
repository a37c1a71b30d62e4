"""Near-duplicate documents by SimHash fingerprints.

Every document becomes a 64-bit fingerprint of its word shingles. Two
fingerprints link when they differ in a few bits. Pairs are looked for among
fingerprints that share part of their bits; a table of Hamming distances to
many reference fingerprints (pivots) discards most pairs, since by the triangle
inequality no distance of a linked pair differs by more than the allowed bits;
the survivors are compared bit by bit.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tidewater import paths
from tidewater.operators.components import connected_components

#: Shingles whose bits are unpacked at once, so that a huge text needs no huge table.
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """The signed 64-bit SimHash of a text.

    A to Z are lower-cased, words are split at ASCII white space, and each run
    of ``words`` words, repeats included, is hashed with XXH64 (seed 42). A bit
    is set if over half the hashes have it. A shorter text is one shingle; NULL
    or a text without words gives 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    runs = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
    n = max(1, len(tokens) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, BLOCK):
        part = hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: str, words: int = 3) -> Column:
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return fingerprints(F.col(text))


def pivots(count: int, seed: int = 64) -> list[int]:
    """Reference fingerprints, the same on every run."""
    draw = random.Random(seed)
    return [draw.getrandbits(64) - (1 << 63) for _ in range(count)]


def links(prints: DataFrame, max_bits: int = 2, references: int = 8) -> DataFrame:
    """(a, b), a < b: all pairs of distinct values of the column ``fp`` that
    differ in ``max_bits`` bits or fewer; a pair may come more than once.

    The 64 bits are cut into ``max_bits + 2`` blocks. A linked pair agrees in
    two blocks at least, so it meets under the key of those two; that leaves
    few others to meet, however large the corpus.
    """
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)))
    table = prints.select("fp", *(F.bit_count(F.col("fp").bitwiseXOR(F.lit(p))).cast("byte").alias(f"d{i}") for i, p in enumerate(pivots(references))))
    keyed = table.select("*", F.inline(keys))
    a, b = keyed.alias("a"), keyed.alias("b")
    near = reduce(Column.__and__, (F.abs(F.col(f"a.d{i}") - F.col(f"b.d{i}")) <= max_bits for i in range(references)))
    return a.join(b, (F.col("a.mask") == F.col("b.mask")) & (F.col("a.bits") == F.col("b.bits")) & (F.col("a.fp") < F.col("b.fp"))
                  & near & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits)).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def groups(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(fp, group): for every distinct fingerprint the smallest one that links
    reach from it. Copies share a fingerprint, so they count once here."""
    distinct = paths.materialise(prints.select("fp").distinct(), paths.new_run_dir(prints.sparkSession, "simhash"), "fingerprints")
    found = connected_components(links(distinct, max_bits))
    return distinct.join(found, F.col("fp") == F.col("node"), "left").select("fp", F.coalesce("component", "fp").alias("group"))


def components(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 2) -> DataFrame:
    """(key, fingerprint, component_id) for every row: the fingerprint in 16
    lower-case hex digits and the smallest key reachable by links, its own
    included. NULL keys never name a component unless it has no other."""
    run = paths.new_run_dir(docs.sparkSession, "simhash")
    prints = paths.materialise(docs.select(F.col(key).alias("id"), fingerprint_column(text, words).alias("fp")), run, "rows")
    first = prints.groupBy("fp").agg(F.min("id").alias("first")).join(groups(prints, max_bits), "fp")
    named = first.join(first.groupBy("group").agg(F.min("first").alias("component_id")), "group").select("fp", "component_id")
    return prints.join(named, "fp").select(F.col("id").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicate(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` with one of each group of near duplicates left, that
    with the smallest key (NULLs last; any one of equal rows)."""
    run = paths.new_run_dir(docs.sparkSession, "simhash")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), fingerprint_column(text, words).alias("fp"),
                       F.monotonically_increasing_id().alias("row"))
    rows = paths.materialise(rows, run, "rows")
    prints = rows.select("fp", F.struct(F.col(f"doc.{key}").isNull().alias("none"), F.col(f"doc.{key}").alias("id"), "row").alias("at"))
    first = prints.groupBy("fp").agg(F.min("at").alias("at")).join(groups(prints, max_bits), "fp")
    kept = first.groupBy("group").agg(F.min("at").alias("at")).select(F.col("at.row").alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")
