"""Splitting a plane's timeline into chunks must not change any per-event result."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from flightlens.operators import navigation as nav
from flightlens.sources import tables
from tests.helpers import data_dir, normalise

COLS = ["id", "planeCode", "time", "prev_id", "dt", "nav_error_x", "nav_error_y",
        "nav_error_z", "nav_total_error", "nav_Mean_Error_5_samples"]


def brute_force(valid):
    """The same quantities with windows over whole planes, the unsplit definition."""
    order = ["time", "id", *nav.EVENT_TIEBREAK]
    w = Window.partitionBy("planeCode").orderBy(*order)
    dt = F.col("time") - F.lag("time").over(w)
    out = valid.withColumns({"prev_id": F.lag("id").over(w), "dt": dt})
    for a in "xyz":
        p, v = f"nav_{a}", f"v_{a}"
        out = out.withColumn(
            f"nav_error_{a}",
            (F.col(p) - F.lag(p).over(w)).cast("double")
            - (dt * (F.col(v) + F.lag(v).over(w))).cast("double") / 2,
        )
    out = out.withColumn(
        "nav_total_error",
        F.sqrt(sum(F.col(f"nav_error_{a}") ** 2 for a in "xyz")),
    )
    return out.withColumn(
        "nav_Mean_Error_5_samples", F.max("nav_total_error").over(w.rowsBetween(-4, 0))
    )


def test_small_chunks_equal_whole_planes(spark):
    events = tables.flight_events(spark, data_dir("odd"))
    valid = nav.valid_nav_events(events)
    want = normalise(brute_force(valid).select(*COLS).collect())
    for rows_per_chunk in (1, 3, 7, 50):
        got = nav.with_navigation_errors(valid, rows_per_chunk=rows_per_chunk)
        assert normalise(got.select(*COLS).collect()) == want, rows_per_chunk


def test_errors_follow_the_formula(spark):
    """A curved track, listed out of order, against the formula applied row by row."""
    times = [1_000 + 130 * k + 17 * (k % 4) for k in range(23)]
    track = [(f"c{t}", t, t * t // 900, 5 * t - 40, 77, t // 450, 5, -(t % 3)) for t in times]
    df = spark.createDataFrame(
        [(i, "NAV", t, 88, *motion) for i, t, *motion in sorted(track, key=lambda r: r[1] % 7)],
        "id string, type string, time long, planeCode long, nav_x long, nav_y long, "
        "nav_z long, v_x long, v_y long, v_z long",
    )
    want, totals = {track[0][0]: (None, None)}, []
    for (_, t0, *before), (i, t1, *now) in zip(track, track[1:]):
        errors = [
            now[a] - before[a] - (t1 - t0) * (now[3 + a] + before[3 + a]) / 2 for a in range(3)
        ]
        totals.append(sum(e * e for e in errors) ** 0.5)
        want[i] = (totals[-1], max(totals[-5:]))
    for rows_per_chunk in (2, 1000):
        got = nav.navigation_errors(df, rows_per_chunk=rows_per_chunk).collect()
        rows = {r.id: (r.nav_total_error, r.nav_Mean_Error_5_samples) for r in got}
        # The last five samples include the event itself, and the first event has no sample.
        assert normalise([(k, *v) for k, v in rows.items()]) == normalise(
            [(k, *v) for k, v in want.items()]
        )


def test_errors_beyond_64_bits(spark):
    """One extreme message gives a large error instead of stopping the job."""
    rows = [("a", 0, 0, 5), ("b", 10**10, 0, 10**10 - 5)]
    df = spark.createDataFrame(
        [(i, "NAV", t, 1, x, 0, 0, v, 0, 0) for i, t, x, v in rows],
        "id string, type string, time long, planeCode long, nav_x long, nav_y long, "
        "nav_z long, v_x long, v_y long, v_z long",
    )
    errors = {r.id: r.nav_error_x for r in nav.navigation_errors(df).collect()}
    assert errors["b"] == -5e19


def test_average_speed_after_very_fast_earlier_events(spark):
    from flightlens.operators import speed

    hour = 3_600_000
    rows = [("far", 0, 10**9), ("a", 5 * hour, 3), ("b", 5 * hour + 1_000, 4), ("c", 6 * hour, 5)]
    df = spark.createDataFrame(
        [(i, t, 9, v, 0, 0) for i, t, v in rows],
        "id string, time long, planeCode long, v_x long, v_y long, v_z long",
    )
    got = {r.id: (r.avgSpeed10Min, r.avgSpeedHour) for r in speed.average_speed(df).collect()}
    assert got == {"far": (1e9, 1e9), "a": (3.0, 3.0), "b": (3.5, 3.5), "c": (5.0, 4.5)}


def test_late_messages_small_chunks_equal_whole_planes(spark):
    from flightlens.operators import ingest
    from flightlens.sources import messages

    parsed = ingest.parse_events(
        messages.read_capture(spark, data_dir("odd")), keep=("arrival_ts",)
    )
    want = normalise(ingest.late_nav_messages(parsed).collect())
    got = ingest.late_nav_messages(parsed, rows_per_chunk=4).collect()
    assert normalise(got) == want


def test_a_stray_early_row_leaves_chunks_even(spark):
    """A busy plane is cut by rows, so one row from long ago doesn't put the rest into one chunk."""
    from flightlens.operators import chunking

    minute = 60_000
    rows = [(1, 0)] + [(1, 10**12 + k * minute // 10) for k in range(5_000)] + [(2, 5)]
    df = spark.createDataFrame(rows, "planeCode long, time long")
    chunks = chunking.with_time_chunks(df, rows_per_chunk=500).rows
    sizes = {(r.planeCode, r._chunk): r["count"] for r in chunks.groupBy("planeCode", "_chunk").count().collect()}
    assert sizes.pop((2, 0)) == 1
    assert len(sizes) >= 10 and max(sizes.values()) <= 510
