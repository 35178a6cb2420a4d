"""Physical plans of the batch reports: no pair explosions, no Python, no single-task stages."""

import pytest

from flightlens.plans import features, navigation, windows
from tests.helpers import data_dir

# Top-k reports rank at most k rows in one task, after per-task top-k lists are merged.
TOP_K = [navigation.top_error_planes, windows.preview_windows]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", TOP_K, ids=[r.__name__ for r in TOP_K])
def test_top_k_plans_limit_before_the_single_task(spark, report):
    plan = _executed_plan(report(spark, data_dir("sf0.01")))
    for op in FORBIDDEN:
        assert op not in plan, op
    assert "TakeOrderedAndProject" in plan


def test_scan_prunes_columns_and_pushes_the_type_filter(spark):
    df = navigation.rolling_max_error(spark, data_dir("sf0.01"))
    plan = _executed_plan(df)
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,NAV)" in plan
    assert "nav_total_error" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_busy_plane_cuts_are_broadcast(spark):
    from flightlens.operators import navigation as nav
    from flightlens.sources import tables

    events = tables.flight_events(spark, data_dir("sf0.01"))
    df = nav.navigation_errors(events, rows_per_chunk=50)
    plan = _executed_plan(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # Tails are limited per chunk before their shuffle.
    assert "WindowGroupLimit" in plan
