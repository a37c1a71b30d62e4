"""Plan shape of the flagship: a pruned JSON read, partial aggregation
before the shuffle, and no Python in the plan."""

from __future__ import annotations

import os

from tests.conftest import data_root
from tidewater.plans import summaries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark):
    d = os.path.join(data_root(), "sf0.001")
    plan = _plan(summaries.country_summary_batch(spark, d))
    assert "partial_count" in plan and "partial_avg" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<value:binary>" in plan
    assert "gender" not in plan.split("from_json")[1].split(")")[0]
