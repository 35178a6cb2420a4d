"""Laws the operators obey, on generated and on irregular inputs."""

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flightlens.functions.parsing import parse_events
from flightlens.operators import navigation as nav
from flightlens.operators import summaries
from flightlens.schema import DOUBLE_FIELDS, EVENT_FIELDS, EVENT_TYPES, LONG_FIELDS
from flightlens.sources import tables
from tests.helpers import data_dir, normalise

SCHEMA = (
    "id string, type string, time long, planeCode long, nav_x long, nav_y long, nav_z long, "
    "v_x long, v_y long, v_z long"
)


@st.composite
def trapezoid_tracks(draw):
    """A plane whose every move equals the trapezoid-rule move of its velocities."""
    n = draw(st.integers(2, 12))
    steps = draw(st.lists(st.integers(0, 5000), min_size=n - 1, max_size=n - 1))
    velocities = draw(st.lists(st.tuples(*[st.integers(-300, 300)] * 3), min_size=n, max_size=n))
    rows, t, pos = [], 1_700_000_000_000, [0, 0, 0]
    for i in range(n):
        if i:
            dt = steps[i - 1]
            # Even time steps keep dt·(v + v_prev)/2 an integer.
            dt -= dt % 2
            t += dt
            pos = [p + dt * (v + w) // 2 for p, v, w in zip(pos, velocities[i], velocities[i - 1])]
        rows.append((f"e{i:03d}", "NAV", t, 7, *pos, *velocities[i]))
    return rows


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(trapezoid_tracks())
def test_motion_that_fits_the_rule_has_zero_error(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = nav.navigation_errors(df).where(F.col("prev_id").isNotNull()).collect()
    assert all(
        (r.nav_error_x, r.nav_error_y, r.nav_error_z, r.nav_total_error) == (0.0, 0.0, 0.0, 0.0)
        for r in out
    )


def test_histogram_counts_sum_to_events_minus_one(spark):
    events = tables.flight_events(spark, data_dir("odd"))
    errors = nav.navigation_errors(events)
    hist = summaries.error_histogram(errors).groupBy("planeCode", "axis").agg(F.sum("n").alias("s"))
    per_plane = errors.groupBy("planeCode").agg((F.count(F.lit(1)) - 1).alias("samples"))
    joined = hist.join(per_plane, "planeCode")
    assert joined.where(F.col("s") != F.col("samples")).count() == 0


def test_order_and_partitioning_do_not_change_results(spark):
    events = tables.flight_events(spark, data_dir("odd"))
    cols = ["id", "planeCode", "time", "nav_total_error", "nav_Mean_Error_5_samples"]
    want = normalise(nav.navigation_errors(events).select(*cols).collect())
    shuffled = events.orderBy(F.rand(7)).repartition(13)
    assert normalise(nav.navigation_errors(shuffled).select(*cols).collect()) == want


@st.composite
def positioned(draw):
    n = draw(st.integers(2, 25))
    return [
        (f"p{i}", draw(st.integers(1, 4)), draw(st.integers(0, 40_000)),
         draw(st.integers(-10**11, 10**11)), draw(st.integers(-10**11, 10**11)),
         draw(st.integers(-10**7, 10**7)))
        for i in range(n)
    ]


INT64 = st.integers(-(2**63), 2**63 - 1)


@st.composite
def events_as_json(draw):
    """A well-formed event object and the fields it should parse into."""
    obj, want = {}, {f: None for f in EVENT_FIELDS}
    want["id"] = ""
    if draw(st.booleans()):
        obj["id"] = want["id"] = draw(st.text(max_size=12))
    choice = draw(st.sampled_from(["absent", "null", "name", "ordinal"]))
    if choice == "null":
        obj["type"] = None
    elif choice == "name":
        obj["type"] = want["type"] = draw(st.sampled_from(EVENT_TYPES))
    elif choice == "ordinal":
        i = draw(st.integers(0, 2))
        obj["type"], want["type"] = i, EVENT_TYPES[i]
    for f in LONG_FIELDS:
        kind = draw(st.sampled_from(["absent", "null", "int", "text"]))
        if kind == "null":
            obj[f] = None
        elif kind in ("int", "text"):
            v = draw(INT64)
            obj[f], want[f] = (v if kind == "int" else str(v)), v
    for f in DOUBLE_FIELDS:
        if draw(st.booleans()):
            v = draw(st.floats(allow_nan=False, allow_infinity=False, width=64))
            obj[f], want[f] = v, v
    return json.dumps(obj, ensure_ascii=draw(st.booleans())), want


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(events_as_json(), min_size=1, max_size=40))
def test_well_formed_events_round_trip(spark, cases):
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "n int, value string")
    got = {r.n: r.asDict() for r in parse_events(df, "value", keep=("n",)).collect()}
    for i, (text, want) in enumerate(cases):
        row = dict(got[i])
        row.pop("n")
        assert row == want, text
