"""Message sources."""

import json

from flightlens.operators import ingest
from flightlens.operators import navigation as nav
from flightlens.sources import messages


def test_json_lines_with_empty_lines(spark, tmp_path):
    # Messages made up for this test: a plane that drifts 7 mm off its reported speed.
    def line(event, time, x):
        fields = {"id": event, "type": "NAV", "time": time, "planeCode": 4711, "nav_x": x}
        rest = {"nav_y": 0, "nav_z": 500, "v_x": 20, "v_y": 0, "v_z": 0}
        return json.dumps(fields | rest)

    path = tmp_path / "events.json"
    path.write_text(f"{line('k-1', 60_000, 100)}\n\n{line('k-2', 60_250, 5_107)}\n\n")
    msgs = messages.read_json_lines(spark, str(path))
    events = ingest.with_blank_flag(ingest.parse_events(msgs))
    assert events.count() == 4
    assert events.where("blank").count() == 2
    errors = {r.id: r for r in nav.navigation_errors(events.drop("blank")).collect()}
    assert errors["k-1"].nav_error_x is None
    assert errors["k-2"].nav_error_x == 7.0


def test_kafka_rows_decode_to_message_text(spark):
    # Made-up rows shaped like Spark's Kafka source output.
    raw = spark.createDataFrame(
        [(b"4711", b'{"type":"NAV","time":1}', "flight-events", 3, 17, None),
         (None, None, "flight-events", 3, 18, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    rows = messages.from_kafka_rows(raw).collect()
    assert [(r.topic, r.kafka_partition, r.kafka_offset, r.key, r.value) for r in rows] == [
        ("flight-events", 3, 17, "4711", '{"type":"NAV","time":1}'),
        ("flight-events", 3, 18, None, None),
    ]
    events = ingest.with_blank_flag(ingest.parse_events(messages.from_kafka_rows(raw))).collect()
    assert [e.blank for e in events] == [False, True]


def test_read_messages_from_a_capture(spark):
    import os

    from tests.helpers import data_dir

    path = os.path.join(data_dir("odd"), "flight_messages.parquet")
    got = messages.read_messages(spark, "capture", {"path": path})
    want = spark.read.parquet(path).dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
    assert got.count() == want.count()
    assert got.columns == ["topic", "kafka_partition", "kafka_offset", "arrival_ts", "key", "value"]
