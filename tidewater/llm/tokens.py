"""Exact token counts of every prefix of a text, for byte-level BPE tokenizers.

The last token of a prefix settles the rest of its encoding: going through a text,
the token that ends at a place is the one that merging would leave apart from the
last token of what lies before it. So one pass gives the count at every place, and
later questions (how many tokens are the first n characters, where to cut a text
for a budget of n tokens) are answered from the stored counts, without encoding again.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from operator import sub

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, functions as F
from tokenizers import Tokenizer

#: Strings between spaces whose counts a worker keeps, and their greatest length.
KEPT_STRINGS, KEPT_LENGTH = 700_000, 64

#: White space and what follows it. The tokenizer never joins text across the end of one.
_PARTS, _SPACE = regex.compile(r"\s*\S+|\s+"), regex.compile(r"\s*")

#: The tokenizer splits these off a word, but not their first two characters.
_ENDINGS = {"'re", "'ve", "'ll"}


class Merges:
    """The merge rules of a byte-level BPE tokenizer, and encoding by prefixes."""

    def __init__(self, model: dict):
        ids = model["vocab"]
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.made = dict.fromkeys(ids.values(), -1)
        self.ends = ahocorasick.Automaton()
        for token in ids:
            if len(token) == 1:
                self.ends.add_word(token, (ids[token], 1))
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pair, token = (ids[a], ids[b]), ids[a + b]
            # A rule that an earlier one always forestalls never makes its token.
            if self.made[token] < 0 and self._apart(*pair):
                self.made[token], self.halves[token] = rank, pair
                self.ends.add_word(a + b, (token, len(a + b)))
            self.rank[pair] = rank
        self.ends.make_automaton()
        self.apart = lru_cache(1 << 17)(self._apart)

    def _apart(self, a: int, b: int) -> bool:
        """Whether neighbours ``a`` and ``b`` stay two tokens.

        Their merges are undone, the latest first. Wherever the two parts at the
        border could be merged before either is taken up by its own token, they are.
        """
        a_taken = b_taken = len(self.rank) + 1
        while True:
            rank = self.rank.get((a, b))
            if rank is not None and rank < a_taken and rank <= b_taken:
                return False
            if self.made[a] > self.made[b]:
                a_taken, a = self.made[a], self.halves[a][1]
            elif self.made[b] >= 0:
                b_taken, b = self.made[b], self.halves[b][0]
            else:
                return True

    def steps(self, piece: str) -> list[int]:
        """By how much each byte of a piece, given as a character, changes the count."""
        last, counts, done = [0], [0], 0
        for end, (token, length) in self.ends.iter(piece):
            # One token fits at every place; the others found there are passed over.
            if end == done:
                start = end + 1 - length
                if start == 0 or self.apart(last[start], token):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    done += 1
        return list(map(sub, counts[1:], counts))


class PrefixCounter:
    """Counts the tokens of every prefix of texts, as the tokenizer would encode it."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if model["type"] != "BPE" or not plain or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before.get("use_regex", True) or spec["normalizer"]:
            raise ValueError("prefix counts need a plain byte-level BPE tokenizer")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        self.split = Tokenizer.from_str(tokenizer).pre_tokenizer.pre_tokenize_str
        self.merges = Merges(model)
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.known: dict[str, bytes] = {}

    def steps(self, text: str) -> np.ndarray:
        """By how much each character changes the token count, as 16-bit integers:
        their running sum is the count of every prefix."""
        if self.added is None or not self.added.search(text):
            return np.frombuffer(self._plain(text), dtype="int16")
        parts, at = [], 0
        for found in self.added.finditer(text):
            # Up to its last character, an added token is ordinary text.
            part = np.frombuffer(self._plain(text[at:found.end() - 1]), dtype="int16")
            before = int(part[:found.start() - at].sum(dtype="int64"))
            parts += [part, [before + 1 - int(part.sum(dtype="int64"))]]
            at = found.end()
        parts.append(np.frombuffer(self._plain(text[at:]), dtype="int16"))
        return np.concatenate(parts).astype("int16")

    def _plain(self, text: str) -> bytes:
        parts = _PARTS.findall(text)
        known = self.known
        try:
            return b"".join([known[p] for p in parts])
        except KeyError:
            pass
        out = []
        for part in parts:
            steps = known.get(part)
            if steps is None:
                steps = self._part(part)
                if len(known) < KEPT_STRINGS and len(part) <= KEPT_LENGTH:
                    known[part] = steps
            out.append(steps)
        return b"".join(out)

    def _part(self, part: str) -> bytes:
        steps: list[int] = []
        for piece, (start, end) in self.split(part):
            found = self.merges.steps(piece)
            if len(found) > end - start:
                left = iter(found)
                found = [sum(islice(left, len(c.encode()))) for c in part[start:end]]
            elif piece in _ENDINGS:
                found[1:] = [1, sum(found) - 2]
            steps += found
        space = _SPACE.match(part).end()
        if 1 < space < len(part):
            # Without what follows, all the white space is one piece.
            change = sum(sum(self.merges.steps(p)) for p, _ in self.split(part[:space])) - sum(steps[:space])
            steps[space - 1] += change
            steps[space] -= change
        return array("h", steps).tobytes()


_counters: dict[str, PrefixCounter] = {}


def _counter(tokenizer: str) -> PrefixCounter:
    """One per Python worker and tokenizer; workers serve many tasks."""
    if tokenizer not in _counters:
        _counters[tokenizer] = PrefixCounter(tokenizer)
    return _counters[tokenizer]


def prefix_counts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens, token_steps) for every row.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer; strings of its added
    tokens count as these tokens, and nothing is added or cut. ``token_steps`` holds the
    counts of all prefixes; ``tokens_of_first`` and ``longest_within`` read it. NULL
    counts as the empty text, which has no tokens. Repeated keys give a row each.
    """
    key_type = docs.select(F.col(key).alias("id")).schema["id"].dataType.simpleString()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps_of = _counter(tokenizer).steps
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at:at + 1024]
                steps = [steps_of(t) for t in part["text"]]
                yield pd.DataFrame({"id": part["id"], "n_bytes": part["n_bytes"], "n_tokens": [int(s.sum(dtype="int64")) for s in steps],
                                    "token_steps": [s.tobytes() for s in steps]})

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("id"), whole.alias("text"), F.octet_length(whole).cast("long").alias("n_bytes"))
    return rows.mapInPandas(count, f"id {key_type}, n_bytes long, n_tokens long, token_steps binary").withColumnRenamed("id", key)


def _running(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, dtype="int16"), dtype=np.int64)


def tokens_of_first(steps: Column | str, chars: Column | str) -> Column:
    """Tokens of the first ``chars`` characters of a text (all, if it has fewer)."""
    @F.pandas_udf("long")
    def count(steps: pd.Series, chars: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(s, dtype="int16")[:max(n, 0)].sum(dtype="int64")) for s, n in zip(steps, chars)], dtype="int64")

    return count(steps, chars)


def longest_within(steps: Column | str, budget: int) -> Column:
    """Characters of the longest prefix of a text that has ``budget`` tokens at most.
    A longer prefix can have fewer tokens, so the last place within the budget counts."""
    @F.pandas_udf("long")
    def chars(steps: pd.Series) -> pd.Series:
        within = (np.flatnonzero(_running(s) <= budget) for s in steps)
        return pd.Series([int(w[-1]) + 1 if len(w) else 0 for w in within], dtype="int64")

    return chars(steps)
