"""Parsing by the declared profile schema: golden cases and a row-by-row
comparison with the plain-Python rules."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_root
from tidewater.operators import records
from tidewater.operators.quality import leaf_type_counts, quarantine_reason
from tidewater.plans import quality, records as record_jobs
from tidewater.schemas import ENVELOPE, PROFILE, leaves

# Made-up message values covering the dirty shapes: clean, mistyped leaves,
# misplaced or mis-cased fields, broken JSON and a missing value.
CASES = [
    ('{"location":{"country":"France"},"dob":{"age":30},"phone":5550001,"coordinates":{"latitude":1.5}}', "France", 30, 5550001, 1.5),
    ('{"phone":"555-0002","location":{"country":"France"},"dob":{"age":40}}', "France", 40, None, None),
    ('{"phone":5550000003,"location":{"country":"France"}}', "France", None, None, None),
    ('{"dob":{"age":"25"},"location":{"country":"Norway"}}', "Norway", None, None, None),
    ('{"dob":{"age":25.5},"location":{"country":"Norway"}}', "Norway", None, None, None),
    ('{"location":{"country":"france"},"dob":{"age":20},"extra":1}', "france", 20, None, None),
    ('{"location":{"country":"Türkiye","coordinates":{"latitude":1.5}},"dob":{"age":50}}', "Türkiye", 50, None, None),
    ('{"coordinates":{"latitude":"1.5"},"location":{"country":"Türkiye"},"dob":{"age":51}}', "Türkiye", 51, None, None),
    ('{"location":"France","dob":{"age":60}}', None, 60, None, None),
    ('{"Location":{"country":"France"},"dob":{"age":70}}', None, 70, None, None),
    ('{"location":{"country":"France"},"dob":{"age":3', None, None, None, None),
    ("not json", None, None, None, None),
    ('[{"location":{"country":"France"}}]', None, None, None, None),
    (None, None, None, None, None),
    ("{'location': {'country': 'France'}}", None, None, None, None),
    ("", None, None, None, None),
    ("null", None, None, None, None),
    ('{"location":{"country":{"a":1}},"dob":{"age":2147483648}}', '{"a":1}', None, None, None),
]


def _messages(spark, values):
    rows = [(None, None if v is None else v.encode(), "users", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_golden_parse_cases(spark):
    df = _messages(spark, [c[0] for c in CASES])
    p = records.parse(df, keep=["offset"]).orderBy("offset").collect()
    for row, (_, country, age, phone, lat) in zip(p, CASES):
        got_country = row.location.country if row.location else None
        if country and country.startswith("{"):
            assert json.loads(got_country) == json.loads(country)
        else:
            assert got_country == country
        assert (row.dob.age if row.dob else None) == age
        assert row.phone == phone
        assert (row.coordinates.latitude if row.coordinates else None) == lat


def test_pruned_parse_equals_full_parse(spark):
    df = _messages(spark, [c[0] for c in CASES])
    full = records.parse(df, keep=["offset"]).select("offset", "location.country", "dob.age").orderBy("offset").collect()
    cut = records.parse(df, keep=["offset"], paths=["location.country", "dob.age"]).select(
        "offset", "location.country", "dob.age").orderBy("offset").collect()
    assert full == cut


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    if isinstance(a, str) and isinstance(b, str) and a != b and a[:1] in "{[" and b[:1] in "{[":
        return json.loads(a) == json.loads(b)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_flatten_matches_python_rules(spark, folder):
    d = os.path.join(data_root(), folder)
    if not os.path.exists(d):
        pytest.skip("no such table folder")
    got = record_jobs.flatten_profiles(spark, d).collect()
    raw = record_jobs.decode_messages(spark, d).collect()
    want = {(r.partition, r.offset): brute.flat(r.value_text) for r in raw}
    assert len(got) == len(raw)
    for r in got:
        exp = want[(r.partition, r.offset)]
        vals = list(r)[3:]
        assert all(_same(a, b) for a, b in zip(vals, exp)), (r.partition, r.offset, vals, exp)


def test_leaf_type_counts_match_python_rules(spark):
    d = os.path.join(data_root(), "sf0.001")
    got = {r.leaf: (r.present, r.mistyped) for r in quality.field_type_violations(spark, d).collect()}
    seen = {}
    for r in record_jobs.dedup_landed_repeats(spark, d).select(records.utf8("value").alias("v")).collect():
        obj = brute.as_object(r.v)
        if obj is None:
            continue
        for path, dt in leaves(PROFILE):
            name = ".".join(path)
            p, m = seen.get(name, (0, 0))
            if brute.present(obj, path):
                p += 1
                m += brute.leaf(obj, path, dt.simpleString()) is None
            seen[name] = (p, m)
    assert got == seen
    assert len(got) == 17


def test_quarantine_reasons(spark):
    values = ['{"a":1}', None, "", "   ", "not json", '{"a":', "null", "[1]", '"text"', "{'a':1}", '{"phone":"x"}']
    want = [None, "null_value", "empty", "empty", "invalid_json", "invalid_json", "not_object", "not_object", "not_object",
            "invalid_json", None]
    df = _messages(spark, values)
    got = [r.reason for r in df.select("offset", quarantine_reason(F.col("value")).alias("reason")).orderBy("offset").collect()]
    assert got == want


def test_leaf_counts_include_every_leaf(spark):
    df = _messages(spark, ['{"dob":{"age":"x"}}'])
    rows = {r.leaf: (r.present, r.mistyped) for r in leaf_type_counts(df).collect()}
    assert rows["dob.age"] == (1, 1)
    assert rows["gender"] == (0, 0)
    assert len(rows) == 17
