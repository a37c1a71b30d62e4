"""Repeated passages against a search of every string."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from tidewater.llm import repeats


def brute(rows, width):
    first = {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - width + 1):
            s = data[i:i + width]
            first[s] = min(first.get(s, 1 << 62), (1 << 62) - 1 if key is None else key)
    out = []
    for key, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if first[data[i:i + width]] < ((1 << 62) - 1 if key is None else key):
                gone[i:i + width] = b"\1" * width
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((key, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def made_up_rows():
    """Texts made up for the test: passages of many lengths shared at random
    places, periodic text, other scripts, NULLs, repeated and empty rows."""
    draw = random.Random(3)
    letters = "abcdefgh é世\0 "
    fresh = lambda n: "".join(draw.choice(letters) for _ in range(n))
    passages = [fresh(n) for n in (20, 40, 48, 49, 50, 51, 52, 60, 75, 90, 140, 400)] + ["ab" * 60, "x" * 130, "word " * 40]
    rows = []
    for key in range(120):
        rows.append((key, fresh(draw.randrange(70)) + "".join(draw.choice(passages)[draw.randrange(9):] + fresh(draw.randrange(40)) for _ in range(draw.randrange(5)))))
    draw.shuffle(rows)
    return rows + [(200, None), (201, ""), (None, passages[-4]), (3, rows[0][1]), (3, rows[0][1]), (7, passages[-4] * 2)]


@pytest.mark.parametrize("width, task_anchors", [(24, 4_000_000), (50, 4_000_000), (50, 300), (50, 0)])
def test_equals_a_search_of_every_string(spark, width, task_anchors, monkeypatch):
    """However few anchors a task may compare, the result is the same."""
    monkeypatch.setattr(repeats, "TASK_ANCHORS", task_anchors)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 4000)
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("text", "body").selectExpr("*", "'mine' as n_spans", "1 as name", "2 as id").repartition(3)
    got = repeats.remove_repeats(df, text="body", width=width)
    assert got.columns == ["doc_id", "body", "name", "id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    got = sorted((tuple(r) for r in got.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()), key=str)
    assert got == brute(rows, width)


def test_texts_longer_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 100)
    draw = random.Random(5)
    text = "".join(draw.choice("abcdefgh ") for _ in range(1500))
    rows = [(1, text), (2, text[333:1200]), (3, text[:700] + "-" + text[600:]), (4, text)]
    file = repeats._file(50, 1)
    import pandas as pd
    batch = pd.DataFrame({"id": [r[0] for r in rows], "name": [r[0] for r in rows], "text": [r[1] for r in rows]})
    compared = repeats._compare(50)(pd.concat(file([batch])))
    edges = compared[compared["edge"]]
    listed = pd.DataFrame([(k, k, t, [int(f * 2**32 + n * 65536 + a) for f, n, a in edges.loc[edges["name"] == k, ["first", "n", "at"]].itertuples(index=False)]) for k, t in rows],
                          columns=["name", "id", "text", "listed"])
    settled = pd.concat([repeats._settle(50)(g) for _, g in pd.concat(repeats._surroundings(50, 3)([listed])).groupby("bucket")])
    starts = {k: set() for k, _ in rows}
    for k, first, n in pd.concat([compared[~compared["edge"]], settled])[["name", "first", "n"]].itertuples(index=False):
        starts[k].update(range(first, first + n))
    for k, t in rows:
        assert starts[k] == {i for i in range(len(t) - 49) if any(t[i:i + 50] in u for j, u in rows if j < k)}


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_memory_of_a_task():
    """Anchors are filed, and those of a usual bucket compared, in little memory."""
    draw = np.random.default_rng(1)
    texts = [draw.integers(97, 123, 1 << 14, np.uint8).tobytes().decode() for _ in range(repeats.BUCKET_BYTES >> 14)]
    batch = pd.DataFrame({"id": range(len(texts)), "name": range(len(texts)), "text": texts})
    tracemalloc.start()
    try:
        filed = pd.concat(repeats._file(50, 1)([batch]))
        filing = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        repeats._compare(50)(filed)
        comparing = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert filing < 80e6 and comparing < 120e6
