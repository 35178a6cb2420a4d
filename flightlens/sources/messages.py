"""The event topic as ``(topic, kafka_partition, kafka_offset, key, value)`` text rows.

A live topic is read with Spark's Kafka source (subscribe, newest offsets on a fresh start).  A
landed capture of the topic (``flight_messages``) gives the same shape from Parquet; copies of a
message that the capture re-read count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.schema import MESSAGE_KEY

MESSAGE_COLUMNS = (*MESSAGE_KEY, "key", "value")


def from_kafka_rows(raw: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source as message rows with key and value decoded as text."""
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str, streaming: bool = True, **options
) -> DataFrame:
    """Subscribe to one topic; a fresh streaming start begins at the newest offsets."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "latest" if streaming else "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return from_kafka_rows(reader.load())


def from_capture(capture: DataFrame) -> DataFrame:
    """Message rows of a landed capture, without deduplication (usable on a stream)."""
    return capture.select(
        *MESSAGE_KEY,
        "arrival_ts",
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message coordinate (copies of a message are identical, any one is kept)."""
    return messages.dropDuplicates(list(MESSAGE_KEY))


def read_capture(spark: SparkSession, folder: str) -> DataFrame:
    """The landed topic capture as distinct message rows."""
    capture = spark.read.parquet(f"{folder.rstrip('/')}/flight_messages.parquet")
    return distinct_messages(from_capture(capture))


def read_json_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Files of one JSON message per line as message rows (empty lines are messages too).

    ``topic`` is the file the line came from, ``kafka_partition`` is 0 and ``kafka_offset`` is a
    unique increasing number; ``key`` is null.  On a stream, new files are picked up as they land.
    """
    lines = spark.readStream.text(path) if streaming else spark.read.text(path)
    return lines.select(
        F.input_file_name().alias("topic"),
        F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.current_timestamp().alias("arrival_ts"),
        F.lit(None).cast("string").alias("key"),
        F.col("value"),
    )


def read_messages(
    spark: SparkSession,
    format: str,
    options: dict[str, str],
    streaming: bool = False,
    schema=None,
) -> DataFrame:
    """Messages ``(topic, kafka_partition, kafka_offset, arrival_ts, key, value)`` from a source.

    ``format`` is ``"kafka"`` (options ``kafka.bootstrap.servers`` and ``subscribe``, plus any
    other Kafka source option), ``"capture"`` (a landed capture in Parquet; option ``path``,
    and ``schema`` when streaming) or ``"text"`` (JSON-lines files; option ``path``).
    """
    opts = dict(options)
    if format == "kafka":
        servers = opts.pop("kafka.bootstrap.servers")
        topic = opts.pop("subscribe")
        return read_kafka(spark, servers, topic, streaming=streaming, **opts)
    if format == "capture":
        path = opts.pop("path")
        if streaming:
            reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
            for k, v in opts.items():
                reader = reader.option(k, v)
            return from_capture(reader.parquet(path))
        return distinct_messages(from_capture(spark.read.parquet(path)))
    if format == "text":
        return read_json_lines(spark, opts["path"], streaming=streaming)
    raise ValueError(f"unknown message format {format!r}")
