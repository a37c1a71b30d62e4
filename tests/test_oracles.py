"""Jobs whose results a DuckDB statement over the same tables can state."""

from __future__ import annotations

import os

import pytest

from tests import oracle
from tests.conftest import data_root
from tidewater.plans import quality, records, summaries, timeline

CASES = [
    (summaries.country_summary_batch, summaries.COUNTRY_SUMMARY_SQL),
    (quality.message_size_by_partition, quality.MESSAGE_SIZE_BY_PARTITION_SQL),
    (records.dedup_retried_sends, records.DEDUP_RETRIED_SENDS_SQL),
    (timeline.new_keys_per_day, timeline.NEW_KEYS_PER_DAY_SQL),
    (timeline.partition_offset_gaps, timeline.PARTITION_OFFSET_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    if not os.path.exists(d):
        pytest.skip("no such table folder")
    got = [tuple(r) for r in job(spark, d).collect()]
    want = oracle.run(sql, d)
    assert oracle.same_rows(got, want)
