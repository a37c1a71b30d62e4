"""Near-duplicate documents and vectors against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
import xxhash

from tidewater.llm import simhash, vectors


def smallest_reachable(keys, linked):
    """Component of each position: the smallest key that links reach."""
    label = list(range(len(keys)))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(label[i], label[j])
            changed |= label[i] != low or label[j] != low
            label[i] = label[j] = low
    least = {}
    for key, l in zip(keys, label):
        least[l] = min((k for k in (key, least.get(l)) if k is not None), default=None)
    return [least[l] for l in label]


def slow_fingerprint(text, words=3):
    tokens = [t for t in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if t]
    runs = [" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture
def documents():
    draw = random.Random(1)
    long = [" ".join(draw.choice(["Été", "b", "cc", "The", "x y", "世界"]) + str(draw.randrange(40)) for _ in range(300)) for _ in range(12)]
    texts = [None, "", " \n", "one", "One", "one two", "one two three", "one two three four", "x " * 9000]
    for t in long:
        w = t.split(" ")
        texts += [t, t.upper(), t + " more", " ".join(w[:150] + ["changed"] + w[151:]), t.replace(" ", "\n\t ")]
    rows = [(i * 3 % 101, t, "made", i) for i, t in enumerate(texts)]
    return rows + [(None, long[0], "made", 0), (None, "alone here", None, 1), rows[20], rows[20]]


def test_simhash_components(spark, documents):
    got = simhash.components(spark.createDataFrame(documents, "doc_id long, text string, fp string, row int"))
    prints = [slow_fingerprint(t) for _, t, *_ in documents]
    pairs = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    want = [(d[0], f"{p:016x}", c) for d, p, c in zip(documents, prints, smallest_reachable([d[0] for d in documents], pairs))]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert len(pairs) > 40


def test_links_find_every_pair_within_the_bits(spark):
    draw = random.Random(2)
    base = [draw.getrandbits(64) for _ in range(50)]
    prints = sorted({b ^ sum(1 << x for x in draw.sample(range(64), draw.randrange(5))) for b in base for _ in range(6)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    for bits in (0, 1, 2, 3):
        got = {tuple(r) for r in simhash.links(spark.createDataFrame([(s,) for s in signed], "fp long"), bits).distinct().collect()}
        assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits}


def test_deduplicate_keeps_the_smallest_key_of_each_group(spark, documents):
    df = spark.createDataFrame(documents, "doc_id long, text string, fp string, row int")
    kept = simhash.deduplicate(df)
    assert kept.columns == df.columns
    groups = {}
    for r in simhash.components(df).collect():
        groups.setdefault((r.component_id, r.fingerprint if r.component_id is None else None), r.component_id)
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(groups.values(), key=str)


def test_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_ROWS", 20)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 7)
    draw = np.random.default_rng(4)
    rows = []
    for _ in range(25):
        centre = draw.normal(size=8)
        rows += [(centre + draw.normal(size=8) * s).astype(np.float32).tolist() for s in (0, .1, .2, .25, .3)]
    rows += [rows[3], rows[3], [2 * x for x in rows[3]], [0.0] * 8, None, [], [math.nan] + [1.0] * 7, [math.inf] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0]]
    keys = draw.permutation(len(rows)).tolist()
    unit = [np.array(r, float) / np.linalg.norm(np.array(r, float)) if r and all(x is not None and math.isfinite(x) for x in r) and any(r) else None for r in rows]
    pairs = [(i, j) for i in range(len(rows)) for j in range(i) if unit[i] is not None and unit[j] is not None and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.95]
    components = smallest_reachable(keys, pairs)
    want = [(k, sum(i in p for p in pairs), c, k == c) for i, (k, c) in enumerate(zip(keys, components))]
    got = vectors.near_duplicates(spark.createDataFrame(list(zip(keys, rows, ["x"] * len(rows))), "vec_id long, embedding array<float>, vector string"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert len(pairs) > 60


def test_empty_tables(spark):
    assert simhash.components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert simhash.deduplicate(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
