"""Keep the enriched event table current as late messages land.

The captured topic is replayed in two parts by arrival time: the first makes the table, the second,
late events included, is merged in, and then merged again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens import session
from flightlens.operators import merge
from flightlens.operators import navigation as nav
from flightlens.plans.ingest import ENRICHED_COLUMNS, NAV_ERROR_BATCH_JOB_SQL, parsed_capture

# After all merges the table equals the batch job over every message.
ENRICHED_EVENTS_MERGE_SQL = NAV_ERROR_BATCH_JOB_SQL


def enriched_events_merge(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parsed_capture(spark, folder, keep=("arrival_ts",))
    valid = session.materialize(nav.valid_nav_events(parsed))  # every merge reads it
    lo, hi = valid.agg(F.min("arrival_ts"), F.max("arrival_ts")).first()
    cut = lo + (hi - lo) / 2
    first = valid.where(F.col("arrival_ts") < cut)
    rest = valid.where(F.col("arrival_ts") >= cut)
    root = session.new_job_dir(spark, "enriched_events_merge")
    merge.enrich(first).write.parquet(f"{root}/v0")
    table = spark.read.parquet(f"{root}/v0")
    for version in (1, 2):
        merge.merge_enriched(table, rest).write.parquet(f"{root}/v{version}")
        table = spark.read.parquet(f"{root}/v{version}")
    return table.select(*ENRICHED_COLUMNS)
