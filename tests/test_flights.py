"""Jobs on planes' histories against SQL, for any split into batches or chunks."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flightlens.operators import history
from flightlens.operators import navigation as nav
from flightlens.operators.history import MESSAGE_ORDER
from flightlens.plans import flights
from flightlens.sources import messages
from flightlens.streaming import io, jobs, planes
from tests.helpers import assert_same_rows, data_dir, normalise

CASES = [
    (flights.plane_state_as_of, flights.PLANE_STATE_AS_OF_SQL),
    (flights.flight_legs_job, flights.FLIGHT_LEGS_SQL),
    (flights.live_error_correction_job, flights.LIVE_ERROR_CORRECTION_SQL),
    (flights.resume_from_history_job, flights.RESUME_FROM_HISTORY_SQL),
    (flights.nav_alert_job, flights.NAV_ALERT_SQL),
    (flights.live_plane_board_job, flights.LIVE_PLANE_BOARD_SQL),
    (flights.stream_nav_rejects, flights.STREAM_NAV_REJECTS_SQL),
]


@pytest.mark.parametrize(("query", "sql"), CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, query, sql):
    folder = data_dir("odd")
    assert assert_same_rows(query(spark, folder), folder, sql) > 0


@pytest.fixture(scope="module")
def valid(spark, tmp_path_factory):
    """Valid NAV messages of the capture, parsed once."""
    return flights.landed_nav_messages(spark, data_dir("odd"), str(tmp_path_factory.mktemp("valid")))


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("operator", [history.flight_legs, history.live_error_corrections])
def test_chunks_change_nothing(valid, operator):
    want = rows(operator(valid))
    for rows_per_chunk in (5, 60):
        assert rows(operator(valid, rows_per_chunk=rows_per_chunk)) == want


def in_batches(spark, valid, folder, bounds, start):
    """Land messages in files by time, and run a stream to its end after each of them."""
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        part = valid.where((F.col("time") > low) & (F.col("time") <= high))
        part.coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        start(spark.readStream.schema(valid.schema).parquet(f"{folder}/landing"))


@pytest.fixture(scope="module")
def thirds(valid):
    low, a, b, high = valid.agg(F.expr("percentile(time, array(0, 0.3, 0.6, 1))")).first()[0]
    return [int(low) - 1, int(a), int(b), int(high)]


def test_resumed_errors_for_any_cut_over(spark, valid, thirds, tmp_path):
    """Batch rows up to the cut-over and streamed rows after it are the whole result, across stops."""
    columns = [*nav.MOTION_FIELDS[:2], "id", "kafka_offset", "nav_total_error", "nav_Mean_Error_5_samples"]
    whole = nav.with_navigation_errors(valid, order=MESSAGE_ORDER).select(*columns)
    low, a, b, high = thirds
    for k, cut_over in enumerate((low, a, b)):  # at the first, there is no history
        states = history.plane_states_as_of(valid, cut_over)
        out, checkpoint = str(tmp_path / f"out{k}"), str(tmp_path / f"checkpoint{k}")
        in_batches(
            spark, valid, tmp_path / f"in{k}", [cut_over, (cut_over + high) // 2, high],
            lambda stream: io.run(planes.start_errors_from_states(stream, states, out, checkpoint)),
        )
        resumed = spark.read.parquet(out).select(*columns)
        assert rows(whole.where(F.col("time") <= cut_over).unionByName(resumed)) == rows(whole)


def test_alerts_are_reported_once(spark, valid, thirds, tmp_path):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    in_batches(
        spark, valid, tmp_path, thirds, lambda stream: io.run(planes.start_alerts(stream, out, checkpoint))
    )
    columns = ["planeCode", "episode", "start_time", "end_time", "n_events", "peak_error", "is_open"]
    found = planes.alert_episodes(spark, out).select(*columns)
    assert_same_rows(found, data_dir("odd"), flights.NAV_ALERT_SQL)
    reports = planes.alerts(spark, out).groupBy("planeCode", "episode").agg(
        F.sum(F.col("opened").cast("int")), F.sum(F.col("ended").cast("int"))
    )
    ended = {(r.planeCode, r.episode): int(not r.is_open) for r in found.collect()}
    assert {(p, e): (o, n) for p, e, o, n in reports.collect()} == {k: (1, v) for k, v in ended.items()}


def test_board_keeps_silent_planes(spark, valid, thirds, tmp_path):
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    in_batches(
        spark, valid, tmp_path, thirds, lambda stream: io.run(planes.start_plane_board(stream, out, checkpoint))
    )
    assert_same_rows(planes.plane_board(spark, out), data_dir("odd"), flights.LIVE_PLANE_BOARD_SQL)


# Made-up messages of one plane that flies along x at 2 mm/ms: number, time and arrival in seconds.
def one_plane(spark, moves):
    columns = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    table = []
    for n, seconds, arrival in moves:
        event = {"id": str(n), "type": "NAV", "time": 1000 * seconds, "planeCode": 7, "nav_x": 2000 * seconds}
        event |= {"nav_y": 0, "nav_z": 0, "v_x": 2, "v_y": 0, "v_z": 0}
        at = datetime(2026, 3, 2) + timedelta(seconds=arrival)
        table.append(("t", 0, n, at, None, json.dumps(event).encode()))
    return spark.createDataFrame(table, columns)


def parsed(topic):
    return nav.valid_nav_events(jobs.parsed_message_stream(messages.from_kafka_rows(topic), keep=("arrival_ts",)))


def test_late_message_is_corrected(spark):
    """Message 2 arrives after 3: live, 3 follows 1, 2 follows 3, and 4 follows 2."""
    late = one_plane(spark, [(1, 10, 10), (2, 20, 41), (3, 30, 30), (4, 50, 50)])
    found = {r.id: (r.live_prev_time, r.prev_time) for r in history.live_error_corrections(parsed(late)).collect()}
    assert found == {"2": (30_000, 10_000), "3": (10_000, 20_000), "4": (20_000, 30_000)}
    in_time = one_plane(spark, [(n, 10 * n, 10 * n) for n in range(1, 6)])
    assert history.live_error_corrections(parsed(in_time)).count() == 0


def test_board_follows_a_live_topic(spark, tmp_path):
    """Rows shaped like Spark's Kafka source; a late message doesn't move the plane back."""
    landing, out, checkpoint = (str(tmp_path / n) for n in ("topic", "board", "checkpoint"))
    for moves in ([(1, 10, 10), (2, 90, 90)], [(3, 50, 95)]):
        one_plane(spark, moves).write.mode("append").parquet(landing)
        topic = spark.readStream.schema(one_plane(spark, moves).schema).parquet(landing)
        io.run(planes.start_plane_board(parsed(topic), out, checkpoint))
    (row,) = planes.plane_board(spark, out).collect()
    assert (row.last_id, row.last_time, row.nav_x, row.silent_ms) == ("2", 90_000, 180_000, 0)


def test_legs_of_one_plane(spark):
    moves = [(1, 0, 0), (2, 600, 0), (3, 1201, 0), (4, 1202, 0), (5, 9000, 0)]
    found = history.flight_legs(parsed(one_plane(spark, moves)), rows_per_chunk=2).orderBy("leg").collect()
    assert [(r.leg, r.start_time, r.end_time, r.n_events, r.path_length) for r in found] == [
        (1, 0, 600_000, 2, 1_200_000.0),
        (2, 1_201_000, 1_202_000, 2, 2_000.0),
        (3, 9_000_000, 9_000_000, 1, 0.0),
    ]
