"""Streams end where the batch definitions of the same results are."""

import os
import tempfile
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flightlens.operators import navigation as nav
from flightlens.plans import features as feature_plans
from flightlens.plans import ingest as ingest_plans
from flightlens.plans import navigation as nav_plans
from flightlens.plans import streams
from flightlens.plans import windows as window_plans
from flightlens.schema import EVENT_SCHEMA
from flightlens.sources import messages
from flightlens.streaming import io, jobs, state
from tests.helpers import assert_same_rows, data_dir, normalise

CASES = [
    ("stream_navigation_errors", streams.stream_navigation_errors, nav_plans.ROLLING_MAX_ERROR_SQL),
    ("stream_state_snapshot", streams.stream_state_snapshot, streams.STREAM_STATE_SNAPSHOT_SQL),
    ("stream_error_histogram", streams.stream_error_histogram, nav_plans.ERROR_HISTOGRAM_SQL),
    ("stream_plane_window_max", streams.stream_plane_window_max, window_plans.PLANE_WINDOW_MAX_SQL),
    ("stream_sliding_window_max", streams.stream_sliding_window_max,
     window_plans.SLIDING_WINDOW_MAX_ERROR_SQL),
    ("stream_average_speed", streams.stream_average_speed, window_plans.AVERAGE_SPEED_SQL),
    ("stream_feature_upsert", streams.stream_feature_upsert, feature_plans.UPSERT_FEATURE_SQL),
    ("stream_message_quality", streams.stream_message_quality,
     ingest_plans.MESSAGE_QUALITY_REPORT_SQL),
    ("ingest_messages_job", streams.ingest_messages_job, ingest_plans.PARSE_EVENTS_SQL),
    ("nav_error_stream_job", streams.nav_error_stream_job, streams.NAV_ERROR_STREAM_JOB_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_sql(spark, name, query, sql):
    folder = data_dir("odd")
    assert_same_rows(query(spark, folder), folder, sql)


def _split_by_time(spark, folder, parts):
    """Write the event log as ``parts`` files in time order, one per future micro-batch."""
    events = spark.read.parquet(os.path.join(folder, "flight_events.parquet"))
    bounds = events.agg(F.min("time"), F.max("time")).first()
    lo, hi = bounds[0], bounds[1] + 1
    out = tempfile.mkdtemp(prefix="flightlens-split-")
    paths = []
    for i in range(parts):
        a = lo + (hi - lo) * i // parts
        b = lo + (hi - lo) * (i + 1) // parts
        cond = (F.col("time") >= a) & (F.col("time") < b)
        if i == 0:
            cond = cond | F.col("time").isNull()
        path = os.path.join(out, f"part{i}")
        events.where(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_errors_survive_restart_across_batches(spark, tmp_path):
    """Three time-ordered batches, with a stop and restart in between, equal one batch pass."""
    folder = data_dir("odd")
    parts = _split_by_time(spark, folder, 3)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    out, ck = str(tmp_path / "enriched"), str(tmp_path / "ck")

    def run_once():
        stream = io.folder_stream(spark, landing, EVENT_SCHEMA, max_files_per_trigger=1)
        io.run(jobs.start_navigation_errors(nav.valid_nav_events(stream), out, ck))

    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(landing, f"{i}-{name}"))
        run_once()  # each run is a fresh start of the query on the same checkpoint

    cols = ["id", "planeCode", "time", "nav_error_x", "nav_error_y", "nav_error_z",
            "nav_total_error", "nav_Mean_Error_5_samples"]
    got = spark.read.parquet(out).select(*cols).collect()
    want = nav_plans.rolling_max_error(spark, folder).select(*cols).collect()
    assert normalise(got) == normalise(want)
    snapshot = state.navigation_state_snapshot(spark, ck).collect()
    batch_state = nav_plans.plane_state(spark, folder).select(
        "planeCode", "last_id", "last_time", "samples", "last_five"
    ).collect()
    assert normalise(snapshot) == normalise(batch_state)


def test_late_event_pairs_with_last_processed(spark, tmp_path):
    """A late event is paired with the plane's last processed event, as a stream must."""
    # A plane at 6 mm/ms along x; the event of time 500 arrives after that of time 900.
    rows = [[("p", 100, 0), ("q", 900, 4_800)], [("late", 500, 2_400)], [("r", 1_000, 5_410)]]
    landing = str(tmp_path / "landing")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for i, batch in enumerate(rows):
        df = spark.createDataFrame(
            [(e, "NAV", t, 64, x, 0, 0, 6, 0, 0) for e, t, x in batch],
            "id string, type string, time long, planeCode long, nav_x long, nav_y long, "
            "nav_z long, v_x long, v_y long, v_z long",
        )
        for f in EVENT_SCHEMA.fields:
            if f.name not in df.columns:
                df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
        df.select(*EVENT_SCHEMA.names).coalesce(1).write.mode("append").parquet(landing)
        stream = io.folder_stream(spark, landing, EVENT_SCHEMA)
        io.run(jobs.start_navigation_errors(nav.valid_nav_events(stream), out, ck))
    got = {r.id: r for r in spark.read.parquet(out).collect()}
    assert got["p"].nav_total_error is None
    assert got["q"].nav_error_x == 0.0
    assert got["late"].nav_error_x == 0.0  # from q back to time 500, a step of -400
    assert got["r"].nav_error_x == 10.0  # from the late event, the last one processed


def test_console_preview_runs(spark, tmp_path, capsys):
    stream = io.table_stream(spark, data_dir("odd"), "flight_events", EVENT_SCHEMA)
    query = io.start_console_preview(
        stream.select("id", "planeCode", "time"), 3, checkpoint=str(tmp_path / "ck")
    )
    io.run(query)
    assert query.lastProgress["numInputRows"] > 0


def test_ingest_keeps_late_messages_and_drops_copies(spark, tmp_path):
    """Rows made up for this test: a copy, and a message that arrives three hours late."""
    landing, out, ck = (str(tmp_path / name) for name in ("landing", "events", "ck"))
    cols = "topic string, kafka_partition int, kafka_offset long, arrival_ts timestamp, " \
           "msg_key string, msg_value string"
    at = [datetime(2026, 3, 2, hour) for hour in (12, 13, 9)]
    for batch in ([(1, at[0]), (2, at[1])], [(2, at[1]), (3, at[2])]):
        rows = [("t", 0, n, ts, None, f'{{"id":"{n}"}}') for n, ts in batch]
        spark.createDataFrame(rows, cols).coalesce(1).write.mode("append").parquet(landing)
        capture = spark.readStream.schema(cols).parquet(landing)
        io.run(jobs.start_ingest(capture, out, ck))  # each run resumes from the checkpoint
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == ["1", "2", "3"]


def test_stream_job_takes_a_live_topic(spark, tmp_path):
    """Rows shaped like Spark's Kafka source pass through ingestion and the error job."""
    cols = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    event = '{{"id":"{0}","type":"NAV","time":{0},"planeCode":5,"nav_x":{0},"nav_y":0,"nav_z":0,' \
            '"v_x":1,"v_y":0,"v_z":0}}'
    rows = [(None, event.format(n).encode(), "t", 0, n, datetime(2026, 3, 2)) for n in (10, 20, 30)]
    spark.createDataFrame(rows, cols).coalesce(1).write.parquet(str(tmp_path / "topic"))

    def topic():
        return messages.from_kafka_rows(spark.readStream.schema(cols).parquet(str(tmp_path / "topic")))

    io.run(jobs.start_ingest(topic(), str(tmp_path / "events"), str(tmp_path / "ck")))
    assert spark.read.parquet(str(tmp_path / "events")).count() == 3
    job = jobs.NavErrorStreamJob(spark, str(tmp_path / "job"))
    io.run(job.start_events(topic()))
    io.run(job.start_errors(spark.read.parquet(job.path("nav_events")).schema))
    errors = [r.nav_error_x for r in spark.read.parquet(job.path("enriched")).orderBy("time").collect()]
    assert errors == [None, 0.0, 0.0]


def test_feature_upsert_stream_resumes_without_double_applying(spark, tmp_path):
    from flightlens.operators import features
    from flightlens.sources import tables

    folder = data_dir("odd")
    writes = tables.feature_writes(spark, folder)
    schema = writes.schema
    landing = str(tmp_path / "writes")
    store_dir, ck = str(tmp_path / "store"), str(tmp_path / "ck")
    store = tables.feature_store(spark, folder)
    # Writes arrive in two files, newest first, with a restart in between.
    half = writes.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    for i, cond in enumerate([F.col("seq") > half, F.col("seq") <= half]):
        writes.where(cond).coalesce(1).write.mode("append").parquet(landing)
        stream = io.folder_stream(spark, landing, schema).select("id", "feature", "value", "seq")
        io.run(jobs.start_feature_upsert(spark, store, stream, store_dir, ck))
        # The log grows by the batch's own writes only.
        log = spark.read.parquet(f"{store_dir}/log").where(F.col("batch") == i)
        assert log.count() == features.upsert_features(store.limit(0), writes.where(cond)).count()
    want = normalise(features.upsert_features(store, writes).collect())
    assert normalise(jobs.latest_store(spark, store_dir).collect()) == want
    jobs.compact_store(spark, store_dir)
    assert normalise(jobs.latest_store(spark, store_dir).collect()) == want


def test_a_broken_first_write_of_the_store_is_repaired(spark, tmp_path):
    """What a first start left behind before its base was complete is never read.  Rows are made up."""
    columns = "id string, feature string, value string, seq long"
    store = spark.createDataFrame([("a", "f", "1", 1), ("b", "f", "2", 2)], columns)
    store_dir, landing = str(tmp_path / "store"), str(tmp_path / "writes")
    store.limit(1).write.parquet(f"{store_dir}/base/broken-off")
    spark.createDataFrame([("b", "f", "3", 9), ("b", "f", "0", 8)], columns).write.parquet(landing)
    writes = spark.readStream.schema(columns).parquet(landing)
    io.run(jobs.start_feature_upsert(spark, store, writes, store_dir, str(tmp_path / "ck")))
    assert sorted(map(tuple, jobs.latest_store(spark, store_dir).collect())) == [("a", "f", "1", 1), ("b", "f", "3", 9)]


def test_late_rows_update_their_windows(spark, tmp_path):
    """Events of earlier time arriving in a later batch update every window that holds them."""
    from flightlens.operators import windows

    folder = data_dir("odd")
    parts = _split_by_time(spark, folder, 2)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    enriched, ck = str(tmp_path / "enriched"), str(tmp_path / "ck")
    slots, slots_ck = str(tmp_path / "slots"), str(tmp_path / "slots_ck")
    schema = None
    # The later half lands first, the earlier half second (late).
    for i, part in enumerate(reversed(parts)):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(landing, f"{i}-{name}"))
        events = io.folder_stream(spark, landing, EVENT_SCHEMA)
        io.run(jobs.start_navigation_errors(nav.valid_nav_events(events), enriched, ck))
        schema = schema or spark.read.parquet(enriched).schema
        io.run(jobs.start_slot_summaries(io.folder_stream(spark, enriched, schema), slots, slots_ck))
    got = jobs.current_windows(spark, slots).collect()
    want = windows.plane_window_max(spark.read.parquet(enriched)).collect()
    assert normalise(got) == normalise(want)
    stamped = jobs.current_window_events(spark, slots, spark.read.parquet(enriched)).select(
        "planeCode", "window_start", "id", "time", "nav_max_error_10sec"
    )
    batch = windows.sliding_window_max_error(spark.read.parquet(enriched)).select(
        "planeCode", "window_start", "id", "time", "nav_max_error_10sec"
    )
    assert normalise(stamped.collect()) == normalise(batch.collect())


def test_stream_job_queries_run_side_by_side(spark, tmp_path):
    folder = data_dir("odd")
    schema = spark.read.parquet(os.path.join(folder, "flight_messages.parquet")).schema
    capture = io.table_stream(spark, folder, "flight_messages", schema)
    job = jobs.NavErrorStreamJob(spark, str(tmp_path / "job"))
    queries = job.start_continuous(capture, trigger={"processingTime": "1 second"})
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    got = job.stamped().select("topic", "kafka_partition", "kafka_offset", "window_start",
                                    "nav_max_error_10sec")
    want = streams.nav_error_stream_job(spark, folder).select(
        "topic", "kafka_partition", "kafka_offset", "window_start", "nav_max_error_10sec"
    )
    assert normalise(got.collect()) == normalise(want.collect())


def test_other_columns_order_a_planes_events_in_ties_alone(monkeypatch):
    """Sorting by every column costs more than all else that a plane with few events needs."""
    motion = {c: [0, 0, 0] for c in ("nav_x", "nav_y", "nav_z", "v_y", "v_z")}
    events = pd.DataFrame({"id": ["b", None, "a"], "time": [3, 1, 2], "v_x": [2, 4, 6], **motion})
    tied = events.assign(time=[1, 1, 1])
    errors, after = state.navigation_step(tied, ("time", "id"), None)
    assert errors["v_x"].tolist() == [4, 6, 2] and after[0] == "b"

    monkeypatch.delattr(pd.DataFrame, "sort_values")
    errors, after = state.navigation_step(events, ("time", "id"), None)
    assert errors["time"].tolist() == [1, 2, 3] and after[:2] == ("b", 3)
    assert errors["nav_total_error"].tolist()[1:] == [5.0, 4.0]
    assert errors[state.ROLLING_COLUMN].tolist()[1:] == [5.0, 5.0]
