"""Small tables that streams keep instead of the messages: hourly sketches and runs of offsets."""

from __future__ import annotations

import datetime
import json
import os
import random
import tempfile

from pyspark.sql import functions as F

from tidewater import sources
from tidewater.schemas import ENVELOPE
from tidewater.streaming import completeness, sketches

START = datetime.datetime(2026, 3, 1)


def _land(spark, folder, rows):
    """rows: (key, age, hours after the start, partition, offset), made up for the test."""
    made = [(k and k.encode(), json.dumps({"dob": {"age": a}}).encode(), "users", p, o, START + datetime.timedelta(hours=h), 0) for k, a, h, p, o in rows]
    spark.createDataFrame(made, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def test_rolling_people_from_hourly_sketches(spark):
    rng, run = random.Random(8), tempfile.mkdtemp(prefix="sketch-")
    people = [(f"person {i}", rng.choice([None, *range(18, 90)])) for i in range(700)]
    rows = [(*rng.choice(people), rng.randrange(24 * 12), 0, o) for o in range(4000)] + [(None, 40, 24 * 40, 0, 9999)]
    for part in (rows[:2500], rows[2500:]):  # each has rows of all days, so half of them are late
        _land(spark, os.path.join(run, "landing"), part)
        hours = sketches.keep_summaries(spark, sources.stream_messages(spark, os.path.join(run, "landing")), run)
    assert hours.count() == len({r[2] for r in rows[:-1]})
    found = {(r.day - START.date()).days: r for r in sketches.rolling(hours).collect()}
    assert set(found) == {r[2] // 24 for r in rows[:-1]}
    for day, r in found.items():
        assert r.messages == sum(h // 24 == day for k, _, h, *_ in rows if k)
        for n in (1, 7, 28):
            exact = len({k for k, _, h, *_ in rows if k and day - n < h // 24 <= day})
            assert abs(r[f"people_{n}d"] - exact) <= max(3, exact / 10)
        ages = [a for k, a, h, *_ in rows if k and a is not None and day - 28 < h // 24 <= day]
        assert sum(a < r.median_age_28d for a in ages) <= 0.52 * len(ages) and sum(a <= r.median_age_28d for a in ages) >= 0.48 * len(ages)
    hour = lambda h: F.lit(START + datetime.timedelta(hours=h))
    some = sketches.between(hours, hour(30), hour(55)).first()
    assert some.messages == sum(30 <= h < 55 for k, _, h, *_ in rows if k)
    assert tuple(sketches.between(hours, hour(9000), hour(9001)).first())[2] is None


def test_a_repeated_batch_adds_its_messages_once(spark):
    run = tempfile.mkdtemp(prefix="again-")
    for n, part in enumerate([[("a", 1, 0, 0, 1), ("b", 2, 1, 0, 2)], [("a", 1, 0, 0, 3)]]):
        _land(spark, os.path.join(run, str(n)), part)
        for _ in range(2):
            sketches.add(spark, sources.read_messages(spark, os.path.join(run, str(n))), os.path.join(run, "hours"), n)
    hours = sketches.keyed.read_latest(spark, os.path.join(run, "hours"), key="hour")
    assert sorted(r.messages for r in hours.collect()) == [1, 2]


def test_late_records_close_gaps_in_any_order(spark):
    rng, run = random.Random(9), tempfile.mkdtemp(prefix="gaps-")
    edge = completeness.RANGE
    # Partition 0 crosses two borders of ranges, partition 1 one; some offsets never come.
    offsets = {0: [*range(edge - 20, edge + 15), *range(2 * edge - 3, 2 * edge + 4)], 1: [*range(edge - 9, edge + 9)], 2: [5]}
    all_rows = [("k", 1, 0, p, o) for p, some in offsets.items() for o in some if (p, o) not in {(0, edge - 7), (0, edge + 3), (1, edge + 5)}]
    rng.shuffle(all_rows)
    landed = []
    for part in (all_rows[:20], all_rows[15:45], all_rows[45:]):
        _land(spark, os.path.join(run, "landing"), part)
        landed += part
        found = completeness.keep_ranges(spark, sources.stream_messages(spark, os.path.join(run, "landing")), run)
        for r in found.collect():
            here = {o for *_, p, o in landed if p == r.partition}
            first, last = min(here), max(here)
            complete = next(o for o in range(first, last + 2) if o + 1 not in here)
            gaps = sum(o + 1 not in here for o in here) - 1
            assert tuple(r) == ("users", r.partition, first, last, len(here), last - first + 1 - len(here), gaps, complete)
    assert found.count() == 3
