"""Message parsing and feed-quality reports."""

import pytest

from flightlens.functions.parsing import parse_events
from flightlens.plans import ingest as plans
from flightlens.schema import EVENT_FIELDS
from tests.helpers import assert_same_rows, data_dir

CASES = [
    ("read_messages", plans.read_messages, plans.READ_MESSAGES_SQL),
    ("parse_events", plans.parse_events, plans.PARSE_EVENTS_SQL),
    ("blank_invalid_events", plans.blank_invalid_events, plans.BLANK_INVALID_EVENTS_SQL),
    ("message_quality_report", plans.message_quality_report, plans.MESSAGE_QUALITY_REPORT_SQL),
    ("late_nav_messages", plans.late_nav_messages, plans.LATE_NAV_MESSAGES_SQL),
    ("nav_error_batch_job", plans.nav_error_batch_job, plans.NAV_ERROR_BATCH_JOB_SQL),
    ("hourly_error_profile", plans.hourly_error_profile, plans.HOURLY_ERROR_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), folder, sql)


# Made-up message values covering each parsing rule.
MESSAGES = [
    ('{"type":"NAV","time":1}', {"id": "", "type": "NAV", "time": 1}),
    ('{"type":"NAV","time":1,"zz":1}', None),
    ('{"type":"nav","time":1}', None),
    ('{"type":2,"time":1}', {"id": "", "type": "NAV", "time": 1}),
    ('{"type":0}', {"id": "", "type": "SPEED"}),
    ('{"type":3}', None),
    ('{"type":"2"}', None),
    ('{"type":"NAV","time":"12"}', {"id": "", "type": "NAV", "time": 12}),
    ('{"type":"NAV","time":1.9}', {"id": "", "type": "NAV", "time": 1}),
    ('{"time":-1.9}', {"id": "", "time": -1}),
    ('{"type":"NAV","time":"x"}', None),
    ('{"time":"12.5"}', None),
    ('{"nav_y":910000000000000019538}', None),
    ('{"nav_total_error":910000000000000019538}', {"id": "", "nav_total_error": 9.1e20}),
    ('{"nav_total_error":"1.5"}', None),
    ('{"type":"NAV"', None),
    ('[{"type":"NAV"}]', None),
    ("{}", {"id": ""}),
    ("", None),
    ("null", None),
    (None, None),
    ('{"id":null,"time":null}', {"id": None}),
    ('{"id":12}', None),
    ('{"id":" \\u00e9 Ab "}', {"id": " é Ab "}),
    ('{"time":true}', None),
    ('{"id":"a"} x', None),
    ('{"id":"a"}{"id":"b"}', None),
    ('{"id":"a"}, {"id":"b"}', None),
    ('{"id":"a"}] [1', None),
    ('{"id":"]"}', {"id": "]"}),
    ('{"time":"12\\n"}', None),
]


def test_parsing_rules(spark):
    df = spark.createDataFrame([(v,) for v, _ in MESSAGES], "value string")
    rows = parse_events(df, "value").collect()
    for (value, expected), row in zip(MESSAGES, rows):
        want = {f: None for f in EVENT_FIELDS}
        want["id"] = ""
        if expected is not None:
            want.update(expected)
        assert row.asDict() == want, value


def test_batch_job_quarantines_rejects_with_their_coordinates(spark, tmp_path):
    import os

    from pyspark.sql import functions as F

    from flightlens.sources import messages

    folder = data_dir("odd")
    capture = spark.read.parquet(os.path.join(folder, "flight_messages.parquet"))
    paths = plans.run_nav_error_batch_job(messages.from_capture(capture), str(tmp_path / "job"))
    rejects = spark.read.parquet(paths["rejects"])
    quality = plans.message_quality_report(spark, folder).agg(F.sum("n_nav_rejects")).first()[0]
    assert rejects.count() == quality
    assert rejects.where(F.size("missing") == 0).count() == 0
    assert rejects.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]).count() == quality


def test_message_texts_are_not_shuffled(spark, tmp_path):
    """A capture in many files is parsed where it is read."""
    capture = spark.read.parquet(f"{data_dir('odd')}/flight_messages.parquet")
    capture.repartition(12).write.parquet(str(tmp_path / "flight_messages.parquet"))
    parsed = plans.parse_events(spark, str(tmp_path))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Generate", 1)
    assert "Aggregate" in above and "msg_value" not in above
    assert "msg_value" in below and "Repartition" not in below
    assert_same_rows(parsed, data_dir("odd"), plans.PARSE_EVENTS_SQL)
