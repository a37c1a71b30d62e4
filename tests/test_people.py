"""Moves, releases and merged profiles against plain Python over the small tables."""

from __future__ import annotations

import datetime
import json
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.brute import NAMES, as_object, flat, fold, log_rows
from tests.conftest import data_root
from tidewater.plans import people

@pytest.fixture(scope="module")
def log():
    return log_rows(os.path.join(data_root(), "sf0.01"))


def test_moves_by_day(spark, log):
    latest = defaultdict(dict)
    for r in sorted((r for r in log if r["key"] and fold(r["location_country"])), key=lambda r: (r["timestamp"], r["offset"], r["partition"])):
        latest[r["key"]][r["timestamp"].date()] = fold(r["location_country"])
    counts, lived = defaultdict(Counter), Counter()
    for days in latest.values():
        home = None
        for day, new in sorted(days.items()):
            if home is None:
                counts[day, new]["joined"] += 1
            elif home != new:
                counts[day, new]["moved_in"] += 1
                counts[day, home]["moved_out"] += 1
            home = new
    wanted = set()
    for (day, country), c in sorted(counts.items()):
        lived[country] += c["joined"] + c["moved_in"] - c["moved_out"]
        wanted.add((day, country, c["joined"], c["moved_in"], c["moved_out"], lived[country]))
    assert {tuple(r) for r in people.country_moves_daily(spark, os.path.join(data_root(), "sf0.01")).collect()} == wanted


def test_release_hides_small_groups(spark, log):
    latest = {}
    for r in sorted((r for r in log if r["key"] is not None and as_object(r["text"]) is not None), key=lambda r: (r["timestamp"], r["offset"], r["partition"])):
        latest[r["key"]] = r
    left = Counter((fold(r["location_country"]), r["location_city"], r["gender"], None if r["dob_age"] is None else r["dob_age"] // 10 * 10) for r in latest.values())
    wanted = set()
    for level, used in enumerate(((0, 1, 2, 3), (0, 2, 3), (0,)), 1):
        groups = Counter()
        for g, n in left.items():
            groups[tuple(v if i in used else None for i, v in enumerate(g))] += n
        wanted |= {(level, *g, n) for g, n in groups.items() if n >= 5}
        left = Counter({g: n for g, n in groups.items() if n < 5})
    found = people.anonymous_people_release(spark, os.path.join(data_root(), "sf0.01"))
    assert {tuple(r) for r in found.collect()} == wanted and min(r.people for r in found.collect()) >= 5


def test_merged_profiles(spark, log):
    responses = pq.read_table(os.path.join(data_root(), "sf0.01", "response_batches.parquet")).to_pylist()
    seen = {(r["topic"], r["partition"], r["offset"]): (r["timestamp"], r["text"]) for r in log}
    for r in responses:
        body = as_object(r["body"]) if r["status"] is not None and r["status"] < 400 else None
        if body and isinstance(body.get("results"), list):
            seen |= {("response", r["response_id"], i): (r["fetched_at"], json.dumps(e)) for i, e in enumerate(body["results"])}
    by_email = defaultdict(list)
    for at, text in seen.values():
        obj = as_object(text)
        if obj is None:
            continue
        row = dict(zip(NAMES, flat(text)))
        phone = obj.get("phone")
        row["phone"] = re.sub("[^0-9]", "", phone if isinstance(phone, str) else json.dumps(phone)) or None if isinstance(phone, (str, int, float)) and not isinstance(phone, bool) else None
        row["uuid"] = obj["login"].get("uuid") if isinstance(obj.get("login"), dict) else None
        if row["email"] and row["email"].strip():
            by_email[row["email"].strip().lower()].append((at, row))
    wanted = set()
    for email, rows in by_email.items():
        latest = lambda *names: max(((at, *(r[n] for n in names)) for at, r in rows if all(r[n] is not None for n in names)), default=(None,) * (len(names) + 1))[1:]
        wanted.add((email, len(rows), len({r["uuid"] for _, r in rows} - {None}), min(a for a, _ in rows), max(a for a, _ in rows),
                    *latest("gender"), *latest("name_first"), *latest("name_last"), *latest("dob_age"), *latest("phone"), *latest("location_country", "location_city")))
    naive = lambda v: v.replace(tzinfo=None) if isinstance(v, datetime.datetime) else v
    found = people.golden_profiles(spark, os.path.join(data_root(), "sf0.01"))
    assert {tuple(map(naive, r)) for r in found.collect()} == {tuple(map(naive, r)) for r in wanted}
