"""Ordered per-group jobs against straightforward pandas versions."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tests import brute
from tests.conftest import data_root
from tidewater.plans import estimates, keys, timeline


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def table(folder):
    return pd.read_parquet(os.path.join(folder, "user_messages.parquet"))


def test_late_messages(spark, folder, table):
    t = table.drop_duplicates(["topic", "partition", "offset"]).sort_values(["topic", "partition", "offset"])
    t["hw"] = t.groupby(["topic", "partition"])["timestamp"].transform(lambda s: s.cummax().shift())
    late = t[(t["hw"] - t["timestamp"]).dt.total_seconds() > 60]
    got = {(r.partition, r.offset) for r in timeline.late_message_report(spark, folder).collect()}
    assert got == set(zip(late["partition"], late["offset"]))


def test_offset_gaps(spark, folder, table):
    want = set()
    for (topic, part), g in table.groupby(["topic", "partition"]):
        offs = sorted(set(g["offset"]))
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                want.add((topic, part, a + 1, b - 1, b - a - 1))
    got = {tuple(r) for r in timeline.partition_offset_gaps(spark, folder).collect()}
    assert got == want


def test_sessions(spark, folder, table):
    t = table[table["key"].notna()].copy()
    t["k"] = t["key"].map(lambda b: b.decode("utf-8", "replace"))
    want = set()
    for k, g in t.sort_values(["timestamp", "offset", "partition"]).groupby("k"):
        start, last, n = None, None, 0
        for ts in g["timestamp"]:
            if last is not None and (ts - last) > pd.Timedelta(minutes=30):
                want.add((k, start, n))
                start, n = None, 0
            start = ts if start is None else start
            last, n = ts, n + 1
        want.add((k, start, n))
    got = {(r.key_text, pd.Timestamp(r.session_start, tz="UTC"), r.messages) for r in keys.key_sessions(spark, folder).collect()}
    assert got == want


def test_address_history(spark, folder, table):
    t = table.drop_duplicates(["topic", "partition", "offset"])
    t = t[t["key"].notna()].copy()
    t["obj"] = t["value"].map(lambda b: brute.as_object(None if b is None else b.decode("utf-8", "replace")))
    t = t[t["obj"].notna()]
    t["addr"] = t["obj"].map(lambda o: (brute.leaf(o, ("location", "country"), "string"), brute.leaf(o, ("location", "city"), "string"),
                                        brute.leaf(o, ("location", "street", "name"), "string"),
                                        brute.leaf(o, ("location", "street", "number"), "int")))
    t["k"] = t["key"].map(lambda b: b.decode("utf-8", "replace"))
    want = set()
    for k, g in t.sort_values(["timestamp", "offset", "partition"]).groupby("k"):
        prev, v = object(), 0
        for addr in g["addr"]:
            if addr != prev:
                v += 1
                want.add((k, v) + addr)
            prev = addr
    got = {(r.key, r.version, r.country, r.city, r.street_name, r.street_number) for r in keys.profile_history_scd2(spark, folder).collect()}
    assert got == want


def test_identity_components_match_union_find(spark, folder, table):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for b in table["value"]:
        o = brute.as_object(None if b is None else b.decode("utf-8", "replace"))
        if o is None or not isinstance(o.get("login"), dict) or o["login"].get("uuid") is None:
            continue
        u = brute.read(o["login"]["uuid"], "string")
        parent.setdefault(u, u)
        e = brute.read(o.get("email"), "string")
        n = brute.read(o["login"].get("username"), "string")
        for attr in ([("e", e.strip().lower())] if e and e.strip() else []) + ([("u", n)] if n else []):
            if attr in owners:
                ra, rb = find(u), find(owners[attr])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
            else:
                owners[attr] = u
    comp = {u: find(u) for u in parent}
    got = {r.uuid: r.component for r in keys.identity_components(spark, folder).collect()}
    assert got == {u: min(x for x in comp if comp[x] == c) for u, c in comp.items()}


def test_heavy_hitters_against_exact(spark, folder, table):
    k = table["key"].dropna().map(bytes)
    counts = k.value_counts()
    n = len(k)
    got = {r.key_text: r.est_rows for r in estimates.approx_top_keys(spark, folder).collect()}
    must = {c.decode("utf-8", "replace") for c, v in counts.items() if v >= 0.01 * n}
    may = {c.decode("utf-8", "replace"): v for c, v in counts.items() if v >= 0.005 * n}
    assert must <= set(got) <= set(may)
    assert all(abs(got[x] - may[x]) <= 0.001 * n for x in got)
