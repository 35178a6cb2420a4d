"""Velocity calibration against SQL, and on planes whose velocities are off by a known rule."""

import pytest

from flightlens.operators.calibration import velocity_calibration
from flightlens.plans import flights
from tests.helpers import data_dir, duckdb_rows

NAV = (
    "topic string, kafka_partition int, kafka_offset long, id string, type string, time long, planeCode long,"
    " nav_x long, nav_y long, nav_z long, v_x long, v_y long, v_z long"
)


def by_key(rows):
    return {tuple(r[:2]): tuple(r[2:]) for r in rows}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_job_matches_sql(spark, scale):
    folder = data_dir(scale)
    got = flights.velocity_calibration_job(spark, folder)
    columns, want = duckdb_rows(folder, flights.VELOCITY_CALIBRATION_SQL)
    assert got.columns == columns
    got, want = by_key(got.collect()), by_key(want)
    assert got.keys() == want.keys() and got
    for key, values in got.items():
        n_samples, scale, drift, before, after = values
        expected = want[key]
        assert (n_samples, scale is None, drift is None) == (expected[0], expected[1] is None, expected[2] is None)
        assert before == pytest.approx(expected[3], abs=1e-3), key
        if scale is None:
            assert after is None and expected[4] is None
        else:
            assert scale == pytest.approx(expected[1], rel=1e-6), key
            assert (drift, after) == pytest.approx((expected[2], expected[4]), abs=1e-3), key
            assert after <= before


def flown(plane, speeds, reported):
    """A plane that changes its speed evenly between events and reports its own view of it."""
    time, place, rows = 0, 0, []
    for k, speed in enumerate(speeds):
        if k:
            time += 1000 * k
            place += 1000 * k * (speeds[k - 1] + speed) // 2
        rows.append(("t", 0, 100 * plane + k, str(k), "NAV", time, plane, *[place] * 3, *[reported(speed)] * 3))
    return rows


def test_known_corrections(spark):
    speeds = [10, 14, 30, 22, 8, 40, 26]
    rows = flown(1, speeds, lambda v: v) + flown(2, speeds, lambda v: 2 * v + 3)
    rows += flown(3, [7] * 5, lambda v: v + 1) + flown(4, speeds[:3], lambda v: v + 1) + flown(5, [9], abs)
    # An absurd jump of position is no sample.
    rows.append(("t", 0, 900, "z", "NAV", 10**6, 1, *[9 * 10**18] * 3, 1, 1, 1))
    valid = spark.createDataFrame(rows, NAV)
    for rows_per_chunk in (3, 1000):
        got = by_key(velocity_calibration(valid, rows_per_chunk=rows_per_chunk).collect())
        assert len(got) == 12
        assert got[1, "x"] == pytest.approx((6, 1.0, 0.0, 0.0, 0.0), abs=1e-9)
        assert got[2, "y"][:3] == pytest.approx((6, 0.5, -1.5))
        assert got[2, "y"][4] == pytest.approx(0, abs=1e-6) and got[2, "y"][3] > 1000
        assert got[3, "z"][:3] == (4, None, None) and got[3, "z"][4] is None
        assert got[4, "x"][:3] == (2, None, None)
    assert velocity_calibration(valid.where("false")).count() == 0
