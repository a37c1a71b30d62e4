"""Per-country summaries against DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from tests import oracle
from tidewater.plans import summaries


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_country_summary_matches_duckdb(spark, scale):
    from tests.conftest import data_root

    d = f"{data_root()}/{scale}"
    got = [tuple(r) for r in summaries.country_summary_batch(spark, d).collect()]
    want = oracle.run(summaries.COUNTRY_SUMMARY_SQL, d)
    assert oracle.same_rows(got, want)
    total = oracle.run("SELECT count(*) FROM user_messages", d)[0][0]
    assert sum(r[1] for r in got) == total


def test_ranking_positions_are_gap_free(spark, sf001):
    rows = summaries.country_ranking(spark, sf001).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    counts = [r.user_count for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_summary_contract_types(spark, sf001):
    df = summaries.summary_contract(spark, sf001)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("country", "string"), ("user_count", "int"), ("avg_age", "double")]


def test_shares_sum_to_one(spark, sf001):
    rows = summaries.country_share_of_messages(spark, sf001).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
