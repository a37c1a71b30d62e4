"""Address history: any split into micro-batches gives the history of all rows at once."""

from __future__ import annotations

import datetime
import itertools
import json
import os
import random
import tempfile

from tidewater import sources
from tidewater.plans import keys
from tidewater.schemas import ENVELOPE

START = datetime.datetime(2026, 3, 3)


def plain(rows):
    """The versions of (key, country, minute, offset) rows, in plain Python."""
    out = []
    for key, mine in itertools.groupby(sorted(set(rows), key=lambda r: (r[0], r[2], r[3])), key=lambda r: r[0]):
        runs = [next(g) for _, g in itertools.groupby(mine, key=lambda r: r[1])]
        for n, (run, after) in enumerate(itertools.zip_longest(runs, runs[1:]), 1):
            at = lambda r: r and START + datetime.timedelta(minutes=r[2])
            out.append((key, n, at(run), at(after), after is None, run[1]))
    return sorted(out)


def test_late_rows_cut_versions_whatever_the_batches(spark):
    rng = random.Random(11)
    # Made-up people who move often; "busy" sends most of the messages.
    rows = [(rng.choice(["busy", "busy", "busy", "b", "c"]), rng.choice(["France", "Norway", None]), rng.randrange(6000), o) for o in range(160)]
    run = tempfile.mkdtemp(prefix="history-")
    landing, landed = os.path.join(run, "landing"), []
    for part in (rows[:70], rows[60:110], [("c", "Spain", 3000, 999)], rows[110:]):
        made = [(k.encode(), json.dumps({"location": {"country": c}}).encode(), "users", 0, o, START + datetime.timedelta(minutes=m), 0) for k, c, m, o in part]
        spark.createDataFrame(made, ENVELOPE).coalesce(1).write.mode("append").parquet(landing)
        landed += part
        found = keys.keep_history(spark, sources.stream_messages(spark, landing), run)
        assert sorted(tuple(r) for r in found.select("key", "version", "valid_from", "valid_to", "is_current", "country").collect()) == plain(landed)
    changes = spark.read.parquet(os.path.join(run, "versions"))
    assert [r.key for r in changes.where("snapshot = 2").select("key").distinct().collect()] == ["c"]
