"""Removes passages that repeat across documents, to the byte.

A byte goes if a string of ``width`` bytes covers it that also starts in a
document with a smaller id. All such strings are found in three steps:

1. Every string is filed under its anchor, the place in it where a hash of a few
   bytes is smallest. Equal strings have equal anchors, and neighbouring strings
   share one, so a document needs a small share of its length in anchors. Where
   the whole surroundings of an anchor also occur in an earlier document, all of
   its strings are repeats.
2. What is left are the edges of passages: equal anchors in different
   surroundings. These are laid in rows, anchor under anchor, and their sorted
   order is built column by column: each round adds one byte of every row and
   updates the order of the rows and their common prefixes. Rows that agree over
   the last ``width`` columns hold the same string.
3. The spans found are cut out of the documents.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from tidewater import paths

#: Bytes hashed at a time, in about a hundred times this memory; longer texts are
#: filed in parts.
BLOCK = 1 << 18
#: Bytes of text whose anchors are held until they are filed.
FILED_BYTES = 4 << 20
#: Bytes of text per task that compares anchors.
BUCKET_BYTES = 8 << 20
#: Anchors compared in one task at most, twice the usual number. A bucket with more
#: holds very common passages, and is compared by joins that spread them.
TASK_ANCHORS = 1_000_000

LAST = np.iinfo(np.int64).max


def gram_size(width: int) -> int:
    if width < 24:
        raise ValueError("width must be 24 bytes or more")
    return min(16, width // 3)


def _mix(x: np.ndarray, factor: int, shift: int) -> np.ndarray:
    x = x * np.uint64(factor)
    return x ^ (x >> np.uint64(shift))


def anchors(buffer: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """(part, anchor, first, last, gram, around) for each anchor of the parts
    that lie end to end in ``buffer``: the starts ``first`` to ``last`` of the
    strings filed under it, a hash of its gram, and one of all they cover."""
    gram, n = gram_size(width), len(buffer)
    padded = np.concatenate([buffer, np.zeros(16, np.uint8)])
    eight = np.empty(n, np.uint64)
    for r in range(min(8, n)):
        eight[r::8] = padded[r:r + 8 * len(eight[r::8])].view("<u8")
    grams = _mix(eight[:n - gram + 1], 0x9E3779B97F4A7C15, 29) + _mix(eight[gram - 8:n - 7], 0xC2B2AE3D27D4EB4F, 32)
    grams = _mix(grams, 0x165667B19E3779F9, 32)

    # The smallest gram of each string, its place in the low bits; the first wins a tie.
    place = np.uint64((1 << 22) - 1)
    low, span, have = (grams & ~place) | np.arange(len(grams), dtype=np.uint64), width - gram + 1, 1
    while have < span:
        step = min(have, span - have)
        low, have = np.minimum(low[:-step], low[step:]), have + step
    at = (low & place).astype(np.int64)
    ends = np.cumsum(sizes)
    part = np.repeat(np.arange(len(sizes)), sizes)[:len(at)]
    whole = np.arange(len(at)) + width <= ends[part]
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (at[1:] != at[:-1]) | (part[1:] != part[:-1]) | ~whole[:-1]
    first, last = np.flatnonzero(new[:-1] & whole), np.flatnonzero(new[1:] & whole | whole & ~np.append(whole[1:], False))
    end = last + width - gram
    around = (last - first).astype(np.uint64)
    for step in range(0, 2 * width, gram):
        around = _mix(around ^ grams[np.minimum(first + step, end)], 0xD6E8FEB86659FD93, 31)
    begins = (ends - sizes)[part[first]]
    return part[first], at[first] - begins, first - begins, last - begins, grams[at[first]], around


def _anchored(batch: pd.DataFrame, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, at, first, last, gram, around) of the anchors of a batch of texts,
    FILED_BYTES of text at a time."""
    found, waiting, held = [], [], 0

    def flush():
        buffer = np.frombuffer(b"".join(t for *_, t in waiting), np.uint8)
        part, *rest = anchors(buffer, np.array([len(t) for *_, t in waiting]), width)
        row, base = (np.array([w[k] for w in waiting], np.int64)[part] for k in (0, 1))
        found.append((row, *(x + base for x in rest[:3]), *rest[3:]))

    for i, text in enumerate(batch["text"]):
        data = text.encode()
        for base in range(0, len(data) - width + 1, BLOCK):
            waiting.append((i, base, data[base:base + BLOCK + width - 1]))
            held += len(waiting[-1][2])
            if held >= BLOCK:
                flush()
                waiting, held = [], 0
                if len(found) * BLOCK >= FILED_BYTES:
                    yield tuple(map(np.concatenate, zip(*found)))
                    found = []
    if waiting:
        flush()
    if found:
        yield tuple(map(np.concatenate, zip(*found)))


def _bucket(gram: np.ndarray, buckets: int) -> np.ndarray:
    return ((gram >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)


def _tally(width: int, buckets: int):
    """Counts the anchors of each bucket."""
    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for *_, gram, _ in _anchored(batch, width):
                bucket, n = np.unique(_bucket(gram, buckets), return_counts=True)
                yield pd.DataFrame({"bucket": bucket, "n": n})
    return tally


def _file(width: int, buckets: int):
    """Files the anchors of texts by gram: a row per bucket and FILED_BYTES of text."""
    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, names = batch["id"].to_numpy(np.int64), batch["name"].to_numpy(np.int64)
            for row, at, first, last, gram, around in _anchored(batch, width):
                bucket, at, more = _bucket(gram, buckets), at - first, last - first
                order = np.argsort(bucket, kind="stable")
                numbers, cuts = np.unique(bucket[order], return_index=True)
                out = []
                for b, lo, hi in zip(numbers, cuts, [*cuts[1:], len(order)]):
                    o = order[lo:hi]
                    rows, count = np.unique(row[o], return_counts=True)
                    out.append((b, names[rows].tobytes(), ids[rows].tobytes(), _planes(count), _planes(first[o]),
                                at[o].astype("u1").tobytes() if width < 256 else _planes(at[o]),
                                _planes(more[o]), gram[o].astype("<u4").tobytes(), around[o].tobytes()))
                yield pd.DataFrame(out, columns=["bucket", "name", "id", "count", "first", "at", "more", "gram", "around"])
    return file


FILED = "bucket int, name binary, id binary, count binary, first binary, at binary, more binary, gram binary, around binary"


def _planes(x: np.ndarray) -> bytes:
    """Small numbers with their high bytes together, which compress to nothing."""
    return x.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _unfile(rows: pd.DataFrame, width: int) -> tuple[np.ndarray, ...]:
    """(name, id, first, more, at, gram, around) of the anchors in filed rows."""
    join = lambda c, read: np.concatenate([read(x) for x in rows[c]])
    count = join("count", _numbers)
    name, ids = (np.repeat(join(c, lambda x: np.frombuffer(x, np.int64)), count) for c in ("name", "id"))
    at = join("at", (lambda x: np.frombuffer(x, np.uint8)) if width < 256 else _numbers)
    return (name, ids, join("first", _numbers), join("more", _numbers), at,
            join("gram", lambda x: np.frombuffer(x, "<u4")), join("around", lambda x: np.frombuffer(x, np.uint64)))


COMPARED = "name long, first long, n long, at long, edge boolean"


def _compare(width: int):
    """Of the anchors of a bucket, those whose surroundings are in an earlier
    document (edge false), and those to be looked at more closely (edge true)."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        name, ids, first, more, at, gram, around = _unfile(rows, width)
        o = np.lexsort((around, gram))
        gram, around, ids = gram[o], around[o], ids[o]
        new_gram = np.append(True, gram[1:] != gram[:-1])
        new = new_gram | np.append(True, around[1:] != around[:-1])
        grams, kinds = np.flatnonzero(new_gram), np.flatnonzero(new)
        earliest = np.minimum.reduceat(ids, kinds)[np.cumsum(new) - 1]
        of = np.cumsum(new_gram) - 1
        varied = (np.add.reduceat(new.astype(np.int64), grams) > 1) & (np.minimum.reduceat(ids, grams) < np.maximum.reduceat(ids, grams))
        repeat, edge = ids > earliest, (ids == earliest) & varied[of]
        keep = repeat | edge
        o = o[keep]
        return pd.DataFrame({"name": name[o], "first": first[o], "n": more[o] + 1, "at": at[o].astype(np.int64), "edge": edge[keep]})
    return compare


def _compare_common(filed: DataFrame, width: int) -> DataFrame:
    """What ``_compare`` finds, for buckets too large for a task: the earliest
    documents are found by grouped minima, which Spark pre-aggregates, and joined
    back, where adaptive execution splits hot keys."""
    def unfile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(len(batch)):
                columns = _unfile(batch.iloc[k:k + 1], width)
                yield pd.DataFrame({c: x.astype(np.int64) for c, x in zip(("name", "id", "first", "more", "at", "gram", "around"), columns)})

    found = filed.mapInPandas(unfile, "name long, id long, first long, more long, at long, gram long, around long")
    kinds = found.groupBy("gram", "around").agg(F.min("id").alias("earliest"), F.max("id").alias("latest"))
    varied = kinds.groupBy("gram").agg(((F.count(F.lit(1)) > 1) & (F.min("earliest") < F.max("latest"))).alias("varied"))
    kinds = kinds.drop("latest").join(varied, "gram")
    return found.join(kinds, ["gram", "around"]).where("id > earliest or varied").select(
        "name", "first", (F.col("more") + 1).alias("n"), "at", (F.col("id") == F.col("earliest")).alias("edge"))


def _unpack(x: int) -> tuple[int, int, int]:
    """(first, n, at) of an anchor listed in one number."""
    return int(x) >> 32, int(x) >> 16 & 0xFFFF, int(x) & 0xFFFF


def _surroundings(width: int, buckets: int):
    """The bytes around the anchors listed for each document."""
    gram = gram_size(width)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, i, text, listed in zip(batch["name"], batch["id"], batch["text"], batch["listed"]):
                data = text.encode()
                for first, n, at in map(_unpack, listed):
                    part = data[first:first + n - 1 + width]
                    out.append((zlib.crc32(part[at:at + gram]) % buckets, name, i, first, n, at, part))
            yield pd.DataFrame(out, columns=["bucket", "name", "id", "first", "n", "at", "bytes"])
    return read


def _strings(width: int):
    """A digest of every string filed under the anchors listed for each document."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, i, text, listed in zip(batch["name"], batch["id"], batch["text"], batch["listed"]):
                data = text.encode()
                starts = [s for first, n, _ in map(_unpack, listed) for s in range(first, first + n)]
                for k in range(0, len(starts), BLOCK):
                    part = starts[k:k + BLOCK]
                    yield pd.DataFrame({"string": [xxhash.xxh3_128_digest(data[s:s + width]) for s in part], "name": name, "id": i, "first": part})
    return read


def repeated_starts(rows: list[bytes], at: np.ndarray, n: np.ndarray, ids: np.ndarray, width: int) -> np.ndarray:
    """For strings laid anchor under anchor, whether each of the ``n`` strings of
    ``width`` bytes that a row starts with is in a row of a smaller id.

    The result has a column per place of the anchor in a string, the last first.
    The order is that of the rows read backwards from the current column;
    ``since`` is the first column from which a row agrees with the one before it.
    """
    left = width - gram_size(width)
    table = np.zeros((left + width, len(rows)), np.uint8)
    for i, row in enumerate(rows):
        table[left - at[i]:left - at[i] + len(row), i] = np.frombuffer(row, np.uint8)
    begin = left - at
    found = np.zeros((left + 1, len(rows)), bool)
    order, since = np.arange(len(rows)), np.zeros(len(rows) + 1, np.int32)
    for column in range(left + width):
        byte = table[column, order]
        moved = np.argsort(byte, kind="stable")
        order, byte = order[moved], byte[moved]
        pairs = np.stack([moved[:-1] + 1, moved[1:] + 1], axis=1).ravel()
        since[1:-1] = np.where(byte[1:] == byte[:-1], np.maximum.reduceat(since, pairs)[::2], column + 1) if len(pairs) else since[1:-1]
        since[0] = column + 1
        start = column - width + 1
        if start >= 0:
            valid = (begin[order] <= start) & (start < begin[order] + n[order])
            new = since[:-1] > start
            earliest = np.minimum.reduceat(np.where(valid, ids[order], LAST), np.flatnonzero(new))[np.cumsum(new) - 1]
            found[start, order] = valid & (earliest < ids[order])
    return found.T


def _settle(width: int):
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        at = rows["at"].to_numpy()
        found = repeated_starts(list(rows["bytes"]), at, rows["n"].to_numpy(), rows["id"].to_numpy(), width)
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, start), (_, stop) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        first = rows["first"].to_numpy()[row] + start - (width - gram_size(width) - at[row])
        return pd.DataFrame({"name": rows["name"].to_numpy()[row], "first": first, "n": stop - start})
    return settle


def _union(width: int):
    def union(listed: pd.Series) -> pd.Series:
        """Packed (first, number) of repeated starts to the spans they cover: begin, end, begin, end..."""
        out = []
        for x in listed:
            x = np.sort(np.asarray(x, np.int64))
            begin, end = x >> 32, (x >> 32) + (x & 0xFFFFFFFF) - 1 + width
            end = np.maximum.accumulate(end)
            new = np.append(True, begin[1:] > end[:-1])
            out.append(np.stack([begin[new], end[np.append(new[1:], True)]], axis=1).ravel().tolist())
        return pd.Series(out)
    return union


def spans(docs: DataFrame, width: int = 50) -> DataFrame:
    """(name, spans) of the documents with repeats; ``docs`` has id, name and text."""
    spark = docs.sparkSession
    run = paths.new_run_dir(spark, "repeats")
    docs = docs.where(F.octet_length("text") >= width)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(1, -(-size // BUCKET_BYTES))
    # A number for each large bucket, so fewer than one for every BUCKET_BYTES of text.
    large = docs.select("text").mapInPandas(_tally(width, buckets), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    large = paths.materialise(large.where(F.col("n") > TASK_ANCHORS).select("bucket"), run, "large")
    filed = docs.mapInPandas(_file(width, buckets), FILED)
    usual = filed.join(F.broadcast(large), "bucket", "left_anti").groupBy("bucket").applyInPandas(_compare(width), COMPARED)
    compared = paths.materialise(usual, run, "compared")
    settled = _edges(docs, compared, run, "edges").mapInPandas(
        _surroundings(width, buckets), "bucket int, name long, id long, first long, n long, at long, bytes binary"
    ).groupBy("bucket").applyInPandas(_settle(width), "name long, first long, n long")
    found = compared.where("not edge").select("name", "first", "n").union(settled)
    if not large.isEmpty():
        common = paths.materialise(_compare_common(filed.join(F.broadcast(large), "bucket", "left_semi"), width), run, "common")
        strings = _edges(docs, common, run, "common-edges").mapInPandas(_strings(width), "string binary, name long, id long, first long")
        strings = paths.materialise(strings, run, "strings")
        again = strings.join(strings.groupBy("string").agg(F.min("id").alias("earliest")), "string").where("id > earliest")
        found = found.union(common.where("not edge").select("name", "first", "n")).union(again.select("name", "first", F.lit(1).cast("long")))
    packed = found.groupBy("name").agg(F.collect_set(F.expr("first * 4294967296 + n")).alias("starts"))
    union = F.pandas_udf(_union(width), "array<long>")
    return paths.materialise(packed.select("name", union("starts").alias("spans")), run, "spans")


def _edges(docs: DataFrame, compared: DataFrame, run: str, table: str) -> DataFrame:
    """The documents that hold edges, with the list of these."""
    edge = compared.where("edge").select("name", F.expr("first * 4294967296 + n * 65536 + at").alias("at"))
    listed = paths.materialise(edge.groupBy("name").agg(F.collect_set("at").alias("listed")), run, table)
    # Lists grow with the texts, so they are never broadcast, however few they are.
    return docs.join(listed.hint("shuffle_hash"), "name")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 50) -> DataFrame:
    """``docs`` with its repeats cut out of ``text``, and n_bytes, n_removed,
    n_spans and kept_sha256, which columns of these names give way to.

    ``key`` is an integer. Rows of equal keys don't count as earlier than each
    other, and those without a key come last. NULL is the empty text. Where a cut
    parts a character, its other bytes leave the text too, though not the digest.
    """
    made = ("n_bytes", "n_removed", "n_spans", "kept_sha256")
    content = F.coalesce(F.col(text), F.lit(""))
    # Rows are named by key and content, so that every scan finds the same names.
    name = F.xxhash64(F.col(key), F.col(text))
    found = spans(docs.select(F.coalesce(F.col(key).cast("long"), F.lit(int(LAST))).alias("id"), name.alias("name"), content.alias("text")), width)
    rows = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in made), name.alias("__name"))
    rows = rows.join(found.withColumnsRenamed({"name": "__name", "spans": "__spans"}).hint("shuffle_hash"), "__name", "left")

    @F.pandas_udf("text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            for k in range(0, len(texts), 1000):
                out = []
                for t, s in zip(texts[k:k + 1000], spans[k:k + 1000]):
                    data = t.encode()
                    edges = [0, *([] if s is None else map(int, s)), len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    out.append((kept.decode(errors="ignore"), len(data), len(data) - len(kept), len(edges) // 2 - 1, hashlib.sha256(kept).hexdigest()))
                yield pd.DataFrame(out, columns=["text", *made])

    rows = rows.withColumn("__cut", cut(content, "__spans"))
    return rows.select(*(F.col("__cut.text").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c not in made), *(f"__cut.{c}" for c in made))
