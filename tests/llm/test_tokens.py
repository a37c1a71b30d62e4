"""Prefix token counts against the tokenizer itself, which encodes every prefix anew."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import tokens
from tidewater.llm.queries import tokenizer_json

PARTS = [" ", "  ", "    ", "\n", "\r\n", "\t", "\xa0", "\x1c", "a", "the", "ing", "don't", "'", "'re", "'ll", "s", "!", "--", "1", "23", "=",
         "é", "日本", "\U00020000", "😀", "ſ", "xxxxxxxxx", "<|endoftext|>", "<|end"]


@pytest.fixture(scope="module")
def byte_bpe() -> str:
    return tokenizer_json(name="byte_bpe_50k.json")


def test_every_prefix_has_the_count_of_its_own_encoding(byte_bpe):
    tokenizer, counter, rng = Tokenizer.from_str(byte_bpe), tokens.PrefixCounter(byte_bpe), random.Random(7)
    for _ in range(1500):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12)))
        wanted = [len(e.ids) for e in tokenizer.encode_batch([text[:i] for i in range(1, len(text) + 1)], add_special_tokens=False)]
        assert np.cumsum(counter.steps(text), dtype=int).tolist() == wanted, repr(text)


def test_rows_keep_their_counts_and_answer_later_questions(spark, byte_bpe):
    tokenizer = Tokenizer.from_str(byte_bpe)
    texts = {1: None, 2: "", 3: "Plain words, twice.", 4: "Plain words, twice.", 5: "ab" * 200_000, 6: "naïve  <|endoftext|> end"}
    docs = spark.createDataFrame([(k, t, "extra") for k, t in texts.items()], "doc_id long, text string, n_tokens string")
    counted = tokens.prefix_counts(docs, byte_bpe)
    rows = counted.select("*", tokens.longest_within("token_steps", 3).alias("fits")).collect()
    found = {r.doc_id: r for r in rows}
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    for k, t in texts.items():
        t = t or ""
        assert (found[k].n_bytes, found[k].n_tokens) == (len(t.encode()), count(t))
        near = t[:60]
        assert found[k].fits == max((i for i in range(len(near) + 1) if count(near[:i]) <= 3), default=0)
    firsts = counted.select("doc_id", tokens.tokens_of_first("token_steps", counted["doc_id"]).alias("n")).collect()
    assert {r.doc_id: r.n for r in firsts} == {k: count((t or "")[:k]) for k, t in texts.items()}
    assert tokens.prefix_counts(docs.limit(0), byte_bpe).count() == 0


def test_other_tokenizers_are_refused(byte_bpe):
    with pytest.raises(ValueError):
        tokens.PrefixCounter(tokenizer_json())
    spaced = json.loads(byte_bpe)
    spaced["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError):
        tokens.PrefixCounter(json.dumps(spaced))
