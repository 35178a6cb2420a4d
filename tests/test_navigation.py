"""Navigation-error reports against DuckDB statements of the same results."""

import pytest

from flightlens.plans import navigation as plans
from tests.helpers import assert_same_rows, data_dir

CASES = [
    ("filter_nav_events", plans.filter_nav_events, plans.FILTER_NAV_EVENTS_SQL),
    ("nav_rejects", plans.nav_rejects, plans.NAV_REJECTS_SQL),
    ("previous_nav_event", plans.previous_nav_event, plans.PREVIOUS_NAV_EVENT_SQL),
    ("axis_errors", plans.axis_errors, plans.AXIS_ERRORS_SQL),
    ("total_error", plans.total_error, plans.TOTAL_ERROR_SQL),
    ("rolling_max_error", plans.rolling_max_error, plans.ROLLING_MAX_ERROR_SQL),
    ("error_histogram", plans.error_histogram, plans.ERROR_HISTOGRAM_SQL),
    ("plane_error_stats", plans.plane_error_stats, plans.PLANE_ERROR_STATS_SQL),
    ("top_error_planes", plans.top_error_planes, plans.TOP_ERROR_PLANES_SQL),
    ("plane_state", plans.plane_state, plans.PLANE_STATE_SQL),
    ("plane_tracks", plans.plane_tracks, plans.PLANE_TRACKS_SQL),
    ("plane_activity", plans.plane_activity, plans.PLANE_ACTIVITY_SQL),
    ("duplicate_event_ids", plans.duplicate_event_ids, plans.DUPLICATE_EVENT_IDS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), folder, sql)
