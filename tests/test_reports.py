"""Reports over the message log against plain Python over the same rows."""

from __future__ import annotations

import datetime
import json
import os
import re
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.brute import as_object, fold, log_rows
from tests.conftest import data_root
from tests.oracle import same_rows
from tidewater.operators import records as R
from tidewater.plans import estimates, keys, quality, records, streams, summaries, timeline
from tidewater.schemas import PROFILE, SUMMARY_CONTRACT, leaves, struct_paths

FOLDER = os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def log():
    return log_rows(FOLDER)


@pytest.fixture(scope="module")
def once(log):
    """One row per place in the topic."""
    return list({(r["topic"], r["partition"], r["offset"]): r for r in log}.values())


def place(r):
    return r["topic"], r["partition"], r["offset"]


def groups(rows, *names, value=None):
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[n] for n in names)].append(r if value is None else r[value])
    return out


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def check(spark, job, wanted):
    assert same_rows([tuple(r) for r in job(spark, FOLDER).collect()], list(wanted))


def test_country_reports(spark, log):
    rollup = [(level, *(g + (None, None))[:2], len(ages), mean(ages)) for level, names in (("country_gender", ("location_country", "gender")), ("country", ("location_country",)), ("all", ()))
              for g, ages in groups(log, *names, value="dob_age").items()]
    check(spark, summaries.country_gender_rollup, rollup)
    by_country = groups(log, "location_country")
    ages = {c: [r["dob_age"] for r in rows if r["dob_age"] is not None] for (c,), rows in by_country.items()}
    check(spark, summaries.median_age_by_country, [(c, len(a), float(statistics.median(a)) if a else None) for c, a in ages.items()])
    check(spark, summaries.distinct_people_per_country, [(c, len(rows), len({r["key"] for r in rows} - {None})) for (c,), rows in by_country.items()])
    folded = defaultdict(list)
    for r in log:
        folded[fold(r["location_country"])].append(r)
    check(spark, summaries.normalized_country_summary, [(c, len(rows), mean(r["dob_age"] for r in rows)) for c, rows in folded.items()])
    spellings = {c: Counter(r["location_country"] for r in rows) for c, rows in folded.items() if c}
    check(spark, summaries.country_spelling_variants, [(c, v, n) for c, found in spellings.items() if len(found) > 1 for v, n in found.items()])
    check(spark, streams.country_summary_upsert, [("__null__" if c is None else c, len(rows), mean(r["dob_age"] for r in rows)) for (c,), rows in by_country.items()])


def test_cities_and_domains(spark, log):
    cities = Counter((r["location_country"], r["location_city"]) for r in log if r["location_country"] is not None and r["location_city"] is not None)
    ranked = [(c, city, n, 1 + sum(m > n for (d, _), m in cities.items() if d == c)) for (c, city), n in cities.items()]
    check(spark, summaries.top_cities_per_country, [r for r in ranked if r[3] <= 3])
    domains = defaultdict(list)
    for r in log:
        if r["email"] is not None:
            e = r["email"].strip().lower()
            domains[e.rpartition("@")[2] or None if "@" in e else None].append(e)
    check(spark, summaries.email_domain_counts, [(d, len(es), len(set(es))) for d, es in domains.items()])


def test_profiles_serialised_and_read_again(spark, once):
    rows = {tuple(r)[:3]: json.loads(r.json) for r in records.serialize_profiles(spark, FOLDER).collect()}
    assert len(rows) == len(once)

    def shaped(schema, obj):
        assert obj is None or set(obj) == set(schema.names)
        for f in schema.fields:
            if hasattr(f.dataType, "fields") and obj is not None:
                shaped(f.dataType, obj[f.name])

    for r in once:
        shaped(PROFILE, obj := rows[place(r)])
        for path, _ in leaves(PROFILE):
            value = obj
            for name in path:
                value = value and value[name]
            assert value == r["_".join(path)]


def test_quality_reports(spark, once):
    declared, below = {".".join(p) for p in struct_paths(PROFILE)}, {".".join(p) for p, _ in leaves(PROFILE)}

    def walk(obj, prefix=""):
        for name, value in obj.items():
            path = prefix + name
            if path not in below:
                yield from () if path in declared else (path,)
                yield from walk(value, path + ".") if isinstance(value, dict) else ()

    paths = Counter(p for r in once if (obj := as_object(r["text"])) for p in set(walk(obj)))
    check(spark, quality.undeclared_fields_report, paths.items())
    hours = defaultdict(list)
    for r in once:
        hours[r["timestamp"].replace(minute=0, second=0, microsecond=0)].append(as_object(r["text"]) is None)
    check(spark, quality.parse_quality_by_hour, [(h.replace(tzinfo=None), len(bad), sum(bad), sum(bad) / len(bad)) for h, bad in hours.items()])
    text = lambda key: None if key is None else key.decode()
    check(spark, quality.age_range_violations, [(*place(r), text(r["key"]), r["dob_age"]) for r in once if r["dob_age"] is not None and not 0 <= r["dob_age"] <= 120])
    outside = lambda r: any(r[f"coordinates_{n}"] is not None and abs(r[f"coordinates_{n}"]) > most for n, most in (("latitude", 90), ("longitude", 180)))
    check(spark, quality.coordinate_range_violations, [(*place(r), r["coordinates_latitude"], r["coordinates_longitude"]) for r in once if outside(r)])

    def instant(date):
        if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z", date, re.A):
            try:
                return datetime.datetime.fromisoformat(date[:-1])
            except ValueError:
                pass

    check(spark, quality.registered_date_parse, [(*place(r), d, instant(d), instant(d) is not None) for r in once if (d := r["registered_date"]) is not None])

    def phone(r):
        value = (as_object(r["text"]) or {}).get("phone")
        return value if value is None or isinstance(value, str) else json.dumps(value)

    check(spark, quality.phone_number_recovery, [(*place(r), p, re.sub("[^0-9]", "", p) or None, r["phone"]) for r in once if (p := phone(r)) is not None])


def test_progress_and_hours(spark, once):
    progress = {(r["sink"], r["partition"]): r["next_offset"] for r in pq.read_table(os.path.join(FOLDER, "stream_progress.parquet")).to_pylist() if r["topic"] == "users"}
    wanted = []
    for sink in {s for s, _ in progress}:
        for (partition,), offsets in groups(once, "partition", value="offset").items():
            start = progress.get((sink, partition))
            pending = 0 if start == -1 else sum(start is None or o >= start for o in offsets)
            wanted.append((sink, partition, start, (sink, partition) in progress, pending))
    check(spark, timeline.partition_progress_lag, wanted)
    hours = Counter(int(r["timestamp"].timestamp()) // 3600 for r in once)
    counts = [hours[h] for h in range(min(hours), max(hours) + 1)]
    middle, spread = statistics.fmean(counts), statistics.pstdev(counts)
    at = lambda h: datetime.datetime.fromtimestamp(h * 3600, datetime.timezone.utc).replace(tzinfo=None)
    check(spark, timeline.anomalous_ingest_hours, [(at(h), hours[h], z) for h in range(min(hours), max(hours) + 1) if abs(z := (hours[h] - middle) / spread) > 3])


def test_estimates_stay_near_the_exact_values(spark, log):
    people = {c: len({r["key"] for r in rows} - {None}) for (c,), rows in groups(log, "location_country").items()}
    for r in estimates.approx_distinct_people_per_country(spark, FOLDER).collect():
        assert abs(r.people_estimate - people[r.country]) <= max(3, people[r.country] * 0.1)


def test_a_count_beyond_32_bits_fails_the_contract(spark):
    rows = spark.createDataFrame([("France", 2**31 - 1, 1.0), (None, None, None)], "country string, user_count long, avg_age double")
    assert [r.user_count for r in R.conform(rows, SUMMARY_CONTRACT).collect()] == [2**31 - 1, None]
    with pytest.raises(PySparkException, match="does not fit"):
        R.conform(rows.selectExpr("country", "user_count + 1 AS user_count", "avg_age"), SUMMARY_CONTRACT).collect()
