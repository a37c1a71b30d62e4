"""Tables that streams keep by key: replays, copies that land later, people who
move, and the topic dealt anew."""

from __future__ import annotations

import datetime
import json
import os
import tempfile
from collections import defaultdict

import pandas as pd

from tests.conftest import data_root
from tidewater import sources
from tidewater.operators import quality, records as R
from tidewater.plans import records, summaries
from tidewater.schemas import ENVELOPE
from tidewater.sinks import keyed
from tidewater.streaming import residents

START = datetime.datetime(2026, 3, 3)


def _land(spark, folder, rows):
    """rows: (key, country, age, minute, offset), made up for the test."""
    made = [(k.encode(), json.dumps({"location": {"country": c}, "dob": {"age": a}}).encode(), "users", 0, o, START + datetime.timedelta(minutes=m), 0) for k, c, a, m, o in rows]
    spark.createDataFrame(made, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def test_people_move_between_micro_batches(spark):
    run = tempfile.mkdtemp(prefix="people-")
    landing = os.path.join(run, "landing")

    def step(rows):
        _land(spark, landing, rows)
        return {tuple(r) for r in residents.keep_counts(spark, sources.stream_messages(spark, landing), run).collect()}

    assert step([("a", "France", 30, 0, 1), ("b", "France", 50, 0, 2)]) == {("France", 2, 40.0)}
    assert step([("a", "Norway", 31, 9, 3)]) == {("France", 1, 50.0), ("Norway", 1, 31.0)}
    assert step([("a", "Spain", 29, 5, 4), ("c", None, None, 0, 5)]) == {("France", 1, 50.0), ("Norway", 1, 31.0), (None, 1, None)}
    assert step([("b", "Norway", None, 20, 6), ("a", "Norway", 31, 9, 3)]) == {("Norway", 2, 31.0), (None, 1, None)}


def test_people_are_told_apart_by_bytes(spark):
    run = tempfile.mkdtemp(prefix="bytes-")
    value = json.dumps({"location": {"country": "France"}}).encode()
    rows = [(k, value, "users", 0, o, START, 0) for o, k in enumerate([b"\xff", b"\xfe", None])]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(os.path.join(run, "landing"))
    found = residents.keep_counts(spark, sources.stream_messages(spark, os.path.join(run, "landing")), run)
    assert [tuple(r) for r in found.collect()] == [("France", 2, None)]


def test_a_repeated_batch_of_moves_counts_once(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="moves-"), "t")
    batches = [[("France", 1, 30, 1)], [("France", -1, -30, -1), ("Norway", 1, 31, 1)]]
    for n in (0, 0, 1, 1):
        residents.apply_moves(spark, spark.createDataFrame(batches[n], "country string, people long, age_sum long, aged long"), root, n)
    assert [tuple(r) for r in residents.read(spark, root).collect()] == [("Norway", 1, 31.0)]


def test_a_replayed_batch_changes_nothing(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="keyed-"), "t")
    batches = [[(1, "x"), (2, "x")], [(2, "x"), (3, "y")], [(3, "y"), (4, "x")]]
    for n in (0, 1, 1, 2, 2):
        keyed.write(spark, spark.createDataFrame(batches[n], "id int, place string"), root, n, key=["id"], slot="place")
    assert sorted(r.id for r in keyed.read(spark, root, slot="place").collect()) == [1, 2, 3, 4]


def test_upserts_store_changed_rows_only(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    for rows in ([("a", 1), ("b", 1)], [("a", 2)], [("a", 2)]):
        keyed.upsert(spark, spark.createDataFrame(rows, "k string, n int"), root, key="k")
    assert spark.read.parquet(root).count() == 4
    assert sorted(map(tuple, keyed.read_latest(spark, root, key="k").collect())) == [("a", 2), ("b", 1)]


def test_merged_changes_are_read_once(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")
    for n in range(8):
        keyed.upsert(spark, spark.createDataFrame([("all", n), (f"k{n}", n)], "k string, n int"), root, key="k", merge_after=3)
        got = keyed.read_latest(spark, root, key="k")
        assert sorted(map(tuple, got.collect())) == sorted([("all", n)] + [(f"k{i}", i) for i in range(n + 1)])
        # Never more than the merged table and the changes since.
        assert len(got.inputFiles()) <= 3 * 8 and len({os.path.dirname(f) for f in got.inputFiles()}) <= 3
    assert len(os.listdir(root)) < 8


def test_erasing_rewrites_only_folders_with_such_rows(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="erase-"), "t")
    for n, rows in enumerate([[(1, "x"), (2, "x"), (3, "y")], [(4, "x"), (5, "z")]]):
        keyed.write(spark, spark.createDataFrame(rows, "id int, place string"), root, n, key=["id"], slot="place")
    files = lambda: {os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")}
    before = files()
    gone = spark.createDataFrame([(1, "x"), (5, "z"), (9, "x")], "id int, place string")
    keyed.erase(spark, gone, root, key="id", slot="place")
    assert sorted(r.id for r in keyed.read(spark, root, slot="place").collect()) == [2, 3, 4]
    assert len(before & files()) == 2  # those of rows 3 and 4
    after = files()
    keyed.erase(spark, gone, root, key="id", slot="place")
    assert files() == after
    # A rewrite that was finished, but not applied when the job ended, is applied later.
    (applied,) = [f for f in os.listdir(root + "-rewrites") if f.startswith("applied")]
    os.remove(os.path.join(root + "-rewrites", applied))
    keyed.erase(spark, gone, root, key="id", slot="place")
    assert sorted(r.id for r in keyed.read(spark, root, slot="place").collect()) == [2, 3, 4]


def test_topic_dealt_anew_keeps_records_and_order(spark):
    folder = os.path.join(data_root(), "sf0.01")
    log = pd.read_parquet(os.path.join(folder, "user_messages.parquet")).drop_duplicates(["partition", "offset"])
    got = records.repartition_topic(spark, folder, partitions=12).toPandas()
    assert set(zip(got.source_partition, got.source_offset)) == set(zip(log.partition, log.offset)) and len(got) == len(log)
    assert sorted(got.partition.unique()) == list(range(12))
    for _, part in got.groupby("partition"):
        assert sorted(part.offset) == list(range(len(part)))
    last, home = defaultdict(lambda: -1), {}
    for r in got[got.key.notna()].sort_values(["partition", "offset"]).itertuples():
        key = bytes(r.key)
        assert home.setdefault(key, r.partition) == r.partition and last[key, r.source_partition] < r.source_offset
        last[key, r.source_partition] = r.source_offset


def test_unified_profiles_take_both_shapes(spark):
    # Made-up profiles: API shape, plain shape, coordinates out of range, no object.
    values = ['{"login":{"uuid":"u1"},"phone":"(05) 55-1","location":{"country":"X","coordinates":{"latitude":"-12.5","longitude":"7"}}}',
              '{"phone":5550003,"coordinates":{"latitude":1.5,"longitude":180}}',
              '{"phone":"none","coordinates":{"latitude":91,"longitude":0},"location":{"coordinates":{"latitude":" 1","longitude":"2"}}}', "[]", None]
    rows = [(None, v and v.encode(), "users", 0, i, None, 0) for i, v in enumerate(values)]
    got = R.unify(spark.createDataFrame(rows + rows[:1], ENVELOPE)).orderBy("offset")
    assert [tuple(r) for r in got.select("login_uuid", "phone", "latitude", "longitude", "location_country").collect()] == [
        ("u1", "05551", -12.5, 7.0, "X"), (None, "5550003", 1.5, 180.0, None), (None, None, None, None, None)]
    assert "login_password" not in got.columns and len(got.columns) == 20


def test_a_filter_does_not_repeat_the_parse(spark):
    folder = os.path.join(data_root(), "sf0.001")
    for job in (summaries.registration_year_cohorts, summaries.geo_grid_counts, summaries.age_histogram_by_country):
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        lines = [line for line in plan.splitlines() if "from_json" in line]
        assert len(lines) == 1 and "Filter" not in lines[0], plan


def test_unified_profiles_tell_json_types_apart(spark):
    # Made-up members: the same characters as text, as a number and as an array or object.
    cases = [('"[5]"', '"1.5"', "5", 1.5), ("[5]", '"1e1"', None, None), ('{"a":1}', "1e1", None, 10.0), ('"{7}"', "2", "7", 2.0), ("true", "[1]", None, None),
             ("12345678901234567890123", '"+1"', "12345678901234567890123", None)]
    rows = [(None, f'{{"phone":{p},"coordinates":{{"latitude":{lat},"longitude":0}}}}'.encode(), "users", 0, i, None, 0) for i, (p, lat, _, _) in enumerate(cases)]
    got = R.unify(spark.createDataFrame(rows, ENVELOPE)).orderBy("offset").select("phone", "latitude").collect()
    assert [tuple(r) for r in got] == [(p, lat) for _, _, p, lat in cases]


def test_undeclared_paths_beside_very_long_numbers(spark):
    rows = [(None, ('{"extra":' + "9" * 5000 + "}").encode(), "users", 0, 0, None, 0)]
    assert [tuple(r) for r in quality.undeclared_paths(spark.createDataFrame(rows, ENVELOPE)).collect()] == [("extra", 1)]


def test_stored_keys_are_not_broadcast(spark, monkeypatch):
    root = os.path.join(tempfile.mkdtemp(prefix="keys-"), "t")
    rows = spark.createDataFrame([("a", "x"), ("b", "x")], "id string, slot string")
    keyed.write(spark, rows, root, 0, key=["id"], slot="slot")
    plans = []
    monkeypatch.setattr(keyed, "_replace", lambda df, *_: plans.append(df._jdf.queryExecution().executedPlan().toString()))
    keyed.write(spark, rows, root, 1, key=["id"], slot="slot")
    assert "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]


def test_people_of_a_slot_move_in_one_call():
    class State:
        exists, get = False, None

        def update(self, new):
            self.exists, self.get = True, new

    def call(*batches):
        frames = [pd.DataFrame(b, columns=["person", "at", "offset", "partition", "country", "age"]) for b in batches]
        return sorted(tuple(r) for out in residents._moves((0,), iter(frames), state) for r in out.itertuples(index=False))

    state = State()
    assert call([("a", 5, 1, 0, "France", 30), ("b", 5, 2, 0, "France", 50)], [("a", 4, 3, 0, "Spain", 29)]) == [("France", 1, 30, 1), ("France", 1, 50, 1)]
    assert call([("a", 4, 4, 0, "Spain", 29), ("b", 5, 2, 0, "France", 50)]) == []
    assert call([("b", 6, 5, 0, "Norway", None)]) == [("France", -1, -50, -1), ("Norway", 1, 0, 0)]
