"""Stream sources and sinks.

* File streams of landed Parquet tables, for replays and tests; a live topic uses
  ``flightlens.sources.messages.read_kafka``.
* Append sinks to Parquet: the file sink logs committed files, so a downstream stream that reads
  the folder sees whole micro-batches only, and a restart neither loses nor repeats rows.
* Changelog sinks for update-mode aggregates: every micro-batch writes the rows it changed into
  ``batch=<id>/attempt=<uuid>``.  Nothing is ever overwritten or removed; a batch replayed after
  a failure writes an identical second attempt, and the current table (the latest row per key)
  is the same with or without it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Process everything available, then stop: the default for replays and scheduled runs.
AVAILABLE_NOW = {"availableNow": True}


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A landed table ``<folder>/<name>.parquet`` (a file or a folder of files) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob lets the file source take a single landed file as well as a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def folder_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of Parquet files (for example another stream's sink) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def start_append(
    stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once file commits."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def start_changelog(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "update",
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Write the rows each micro-batch changes into ``<path>/batch=<id>/attempt=<uuid>``.

    ``on_batch`` runs after the batch's rows are written, with the batch rows and id.
    """

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.parquet(attempt_path(path, batch_id))
        if on_batch is not None:
            on_batch(df, batch_id)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def attempt_path(path: str, batch_id: int) -> str:
    """A new folder for one attempt at writing micro-batch ``batch_id`` below ``path``."""
    return f"{path}/batch={batch_id}/attempt={uuid.uuid4().hex}"


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` or ``once`` trigger to finish."""
    query.awaitTermination()
    return query


def read_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current table of a changelog: per key, the row of the latest batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c not in ("batch", "attempt")]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch")).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def start_console_preview(
    stream: DataFrame,
    num_rows: int = 10,
    output_mode: str = "append",
    trigger: dict | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Print the first ``num_rows`` rows of every micro-batch to the console."""
    writer = (
        stream.writeStream.format("console")
        .option("numRows", num_rows)
        .option("truncate", False)
        .outputMode(output_mode)
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
