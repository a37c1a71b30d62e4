"""Decontamination, packing and the quality classifier."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import decontamination, packing, quality, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_a_search_of_every_window(spark):
    draw = random.Random(6)
    vocabulary = ["the", "of", "a", "Élan", "x1", "2024", "世界", "rare", "words"] + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(draw.choice(vocabulary) + draw.choice(["", ",", "."]) for _ in range(n))
    items = [(i, text(draw.choice([5, 13, 14, 30]))) for i in range(20)] + [(20, "the of the"), (21, ""), (22, None), (23, "Solitary!"), (3, text(15)), (24, "the " * 20)]
    items.append(items[0])
    docs = []
    for i in range(80):
        source = [WORD.findall(draw.choice(items)[1] or "") for _ in range(3)]
        docs.append((i, " ".join(text(draw.randrange(30)) + " -- " + " ".join(s[draw.randrange(3):]).upper() for s in source[:draw.randrange(4)]) + " " + text(draw.randrange(9))))
    docs += [(90, None), (91, ""), (92, "..."), (93, "solitary"), docs[0], (None, docs[1][1]), (94, items[0][1] + " " + items[0][1])]
    got = decontamination.contamination(spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, n_hit int, words string"),
                                        spark.createDataFrame(items, "item_id long, text string"))
    want = []
    for key, t in docs:
        w, hit, found = split(t), set(), set()
        for item, q in items:
            q = split(q)
            n = min(13, len(q))
            windows = {tuple(q[i:i + n]) for i in range(len(q) - n + 1)} if q else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item))
        want.append((key, "x", len(w), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(w)))
    rows = [tuple(r) for r in got.select("doc_id", "words", "n_words", "n_hit", "items", "contaminated").collect()]
    assert sorted(rows, key=str) == sorted(want, key=str)
    assert sum(r[-1] for r in want) > 20


def test_places_are_not_broadcast(spark):
    docs, items = spark.createDataFrame([(1, "some words")], "doc_id long, text string"), spark.createDataFrame([(1, "words")], "item_id long, text string")
    found = decontamination.contamination(docs, items)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.first().n_hit == 1


def test_near_passages_equal_a_search_around_every_rare_word(spark):
    draw = random.Random(4)
    vocabulary = ["the", "of"] * 9 + [f"w{i}" for i in range(120)]
    items = [(i, " ".join(draw.choice(vocabulary) for _ in range(draw.choice([5, 13, 16])))) for i in range(12)] + [(20, "solitary"), (21, None)]
    reworded = items[1][1].split()
    reworded[2:4] = [reworded[3], "new", reworded[2]]
    docs = [(i, " ".join(draw.choice(vocabulary) for _ in range(draw.randrange(120)))) for i in range(40)]
    docs += [(50, f"before {' '.join(reworded)} after"), (51, "a solitary word"), (52, None), (53, items[0][1]), (54, items[0][1])]
    got = decontamination.near_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), terms_used=3, distance=15)
    count = Counter(w for t in {t for _, t in docs} for w in split(t))
    want = Counter()
    for item, q in items:
        q = split(q)
        for window in {(i, *q[i:i + 13]) for i in range(max(1, len(q) - 12))} if q else ():
            rare = sorted(set(window[1:]), key=lambda w: (count[w], w))[:3]
            for key, t in docs:
                w = split(t)
                want[key, item] += any(w[p] == rare[0] and set(rare) <= set(w[max(0, p - 15):p + 16]) for p in range(len(w)))
    assert {(r.doc_id, r.item): r.n_windows for r in got.collect()} == {k: n for k, n in want.items() if n}
    assert want[50, 1] and want[51, 20] and want[53, 0] == want[54, 0] > 0


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return queries.tokenizer_json()


def test_packing_keeps_every_token_once(spark, tokenizer):
    draw = random.Random(8)
    texts = ["word " * n for n in (0, 1, 63, 64, 65, 500)] + [None, "don't  stop\r\nÀ l'été <|endoftext|> x́y İ 12 34!?"]
    texts += [" ".join(draw.choice(["some", "Words", "of", "text,", "42"]) for _ in range(draw.randrange(90))) for _ in range(150)]
    rows = [(i % 150, t) for i, t in enumerate(texts)] + [(None, "a b c")] * 3
    got = packing.pack(packing.pieces(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer, capacity=64), 64, group_rows=60).collect()
    plain, want = Tokenizer.from_str(tokenizer), []
    for key, t in rows:
        ids = plain.encode(t or "", add_special_tokens=False).ids + [1]
        want += [(key, k, at, len(ids[at:at + 64]), zlib.crc32(np.array(ids[at:at + 64], "<u4").tobytes())) for k, at in enumerate(range(0, len(ids), 64))]
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.03 * sum(r.length for r in got) / 64 + 3


def test_packing_joins_what_groups_leave_part_filled(spark):
    cut = spark.range(6000).select("id", (10 + F.col("id") % 21).alias("length"))
    got = packing.pack(cut, 512, group_rows=300).collect()
    assert sorted((r.id, r.length) for r in got) == [(i, 10 + i % 21) for i in range(6000)]
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) <= sum(r.length for r in got) / 512 + 3


def test_quality_on_held_out_documents(spark, sf01):
    scored = queries.document_quality(spark, sf01)
    assert scored.count() == queries.table(spark, sf01, "documents").count()
    known = scored.where("held_out").join(queries.table(spark, sf01, "labels"), "doc_id")
    right, n = known.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right >= 0.95 * n


def test_quality_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None, 2.0), (2, "", 2.0), (None, "text " * 9, None)], "doc_id long, text string, score double")
    none = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in quality.score(docs, none).collect()] == [0.5] * 3
    one = quality.fit(docs, spark.createDataFrame([(1, 1), (2, 1), (None, 0), (2, None)], "doc_id long, quality int"))
    assert [r.score for r in quality.score(docs, one).collect()] == [pytest.approx(0.75)] * 3


def test_tree_rules():
    text = "Model\n  Tree 0 (weight 1.0):\n    If (feature 0 <= 5.0)\n     If (feature 0 <= 2.0)\n      Predict: 0.0\n     Else (feature 0 > 2.0)\n      Predict: 1.0\n    Else (feature 0 > 5.0)\n     Predict: 0.0"
    assert quality.tree_rules(text, ("n",)) == [(("n", "<=", 5.0),), (("n", "<=", 2.0),), (("n", "<=", 5.0), ("n", ">", 2.0)), (("n", ">", 5.0),)]
