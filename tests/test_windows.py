"""Sliding-window and speed reports against DuckDB statements of the same results."""

import math

import pytest

from flightlens.plans import navigation as nav_plans
from flightlens.plans import windows as plans
from tests.helpers import assert_same_rows, data_dir, duckdb_rows

CASES = [
    ("plane_window_max", plans.plane_window_max, plans.PLANE_WINDOW_MAX_SQL),
    ("preview_windows", plans.preview_windows, plans.PREVIEW_WINDOWS_SQL),
    ("sliding_window_events", plans.sliding_window_events, plans.SLIDING_WINDOW_EVENTS_SQL),
    ("sliding_window_max_error", plans.sliding_window_max_error,
     plans.SLIDING_WINDOW_MAX_ERROR_SQL),
    ("window_max_warmup", plans.window_max_warmup, plans.WINDOW_MAX_WARMUP_SQL),
    ("average_speed", plans.average_speed, plans.AVERAGE_SPEED_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), folder, sql)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_planes_estimate_is_close(spark, scale):
    folder = data_dir(scale)
    got = {r.window_start: r for r in plans.approx_distinct_planes_per_window(spark, folder).collect()}
    _, exact = duckdb_rows(folder, plans.EXACT_DISTINCT_PLANES_PER_WINDOW_SQL)
    assert set(got) == {w for w, _, _ in exact}
    within5 = 0
    for start, n_planes, n_rows in exact:
        row = got[start]
        assert row.n_rows == n_rows and row.window_end == start + 60000
        err = abs(row.n_planes - n_planes) / n_planes
        assert err <= 0.15
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(exact)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_error_quantiles_have_bounded_rank_error(spark, scale):
    folder = data_dir(scale)
    got = {r.planeCode: r for r in plans.approx_error_quantiles(spark, folder).collect()}
    _, rows = duckdb_rows(
        folder,
        f"SELECT planeCode, list(nav_total_error ORDER BY nav_total_error) FROM "
        f"({nav_plans.NAVIGATION_ERRORS_SQL}) WHERE nav_total_error IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {p for p, _ in rows}
    for plane, totals in rows:
        n = len(totals)
        row = got[plane]
        assert row.n_errors == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, t in enumerate(totals) if t == v]
            assert ranks, (plane, q, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (plane, q)
