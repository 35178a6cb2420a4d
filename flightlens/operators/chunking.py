"""Split a busy plane's timeline into chunks so that one plane never lands in one task.

Per-plane ordered work (predecessors, trailing frames, running maxima) would otherwise be a
window partitioned by plane alone, and a plane holding a third of all rows would be processed by
a single task.  One aggregate counts rows per plane and short slot of time.  A plane with more than
``rows_per_chunk`` rows is cut where its running count passes a multiple of that number, so chunks
are of equal size however unevenly the plane reports; every other plane stays one chunk.  Work is
then partitioned by ``(planeCode, _chunk)``, and a few carry-in rows from the preceding chunk are
added to each chunk of a split plane, in the same shuffle, so results equal the unsplit computation.

The cuts have a row for each slot in which a split plane reports.  They are written once, and
adaptive execution picks the join.  When no plane is split, nothing is joined or carried.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightlens.session import materialize

# Target rows per chunk of one plane; planes with fewer rows are never split.
DEFAULT_ROWS_PER_CHUNK = 2_000_000
# Length of a slot, in units of the time column: a minute of milliseconds.
SLOT = 60_000

CHUNK = "_chunk"


@dataclass
class Chunked:
    """Rows with ``_chunk`` (0 for planes kept whole) and ``_cut`` (whether the plane was split).

    ``split`` tells whether any plane was split, i.e. whether carry-in rows are needed at all.
    """

    rows: DataFrame
    split: bool


def hot_key_cuts(
    df: DataFrame, key: str, time_col: str, rows_per_chunk: int, slot: int = SLOT
) -> DataFrame:
    """``key, _slot, _chunk`` of the keys with more than ``rows_per_chunk`` rows."""
    slots = df.groupBy(key, _slot(time_col, slot).alias("_slot")).agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(key)
    before = whole.orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    chunk = F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0)) / rows_per_chunk)
    return (
        slots.withColumn("_all", F.sum("_n").over(whole))
        .where(F.col("_all") > rows_per_chunk)
        .select(key, "_slot", chunk.cast("long").alias(CHUNK))
    )


def _slot(time_col: str, slot: int) -> Column:
    return F.floor(F.col(time_col) / slot).cast("long")


def with_time_chunks(
    df: DataFrame,
    key: str = "planeCode",
    time_col: str = "time",
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    slot: int = SLOT,
) -> Chunked:
    """Assign chunks: hot keys are cut by rows in order of time, all other keys form chunk 0."""
    cuts = materialize(hot_key_cuts(df, key, time_col, rows_per_chunk, slot))
    if cuts.isEmpty():
        whole = {CHUNK: F.lit(0).cast("long"), "_cut": F.lit(False)}
        return Chunked(df.withColumns(whole), split=False)
    rows = (
        df.withColumn("_slot", _slot(time_col, slot))
        .join(cuts, on=[key, "_slot"], how="left")
        .withColumn("_cut", F.col(CHUNK).isNotNull())
        .withColumn(CHUNK, F.coalesce(CHUNK, F.lit(0).cast("long")))
        .select(*df.columns, CHUNK, "_cut")
    )
    return Chunked(rows, split=True)


def tail_rows(chunked: DataFrame, key: str, order: list[Column], k: int) -> DataFrame:
    """The last ``k`` rows of every chunk of a split key (a per-group limit before the shuffle)."""
    w = Window.partitionBy(key, CHUNK).orderBy(*[c.desc() for c in order])
    return (
        chunked.where("_cut")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= k)
        .drop("_rn")
    )


def carry_in_rows(chunked: DataFrame, key: str, order: list[Column], k: int) -> DataFrame:
    """For every chunk of a split key, copies of the ``k`` rows that precede the chunk.

    Only chunk tails can precede a later chunk within ``k`` rows, so the work runs on at most
    ``k`` rows per chunk.  Each tail row is copied into every following chunk whose first tail
    row lies within the next ``k`` tail rows.  The copies carry the target chunk number.
    """
    tails = tail_rows(chunked, key, order, k)
    w = Window.partitionBy(key).orderBy(F.col(CHUNK), *order)
    starts = F.coalesce(F.lag(CHUNK).over(w) != F.col(CHUNK), F.lit(True))
    targets = F.collect_list(F.when(F.col("_starts"), F.col(CHUNK))).over(w.rowsBetween(1, k))
    tails = tails.withColumn("_starts", starts).withColumn("_targets", targets)
    cols = [c for c in chunked.columns if c != CHUNK]
    return tails.select(*cols, F.explode("_targets").alias(CHUNK))


def in_order(
    df: DataFrame,
    key: str,
    order: tuple[str, ...],
    lookback: int,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    slot: int = SLOT,
) -> tuple[DataFrame, WindowSpec]:
    """Rows and a window in which each row sees at least ``lookback`` of its predecessors.

    ``order`` starts with the time column that split keys are cut by.  Rows with ``_carry`` are
    copies for the sake of the chunk after them; drop them, ``_carry`` and ``_chunk`` in the end.
    """
    columns = [F.col(c) for c in order]
    chunked = with_time_chunks(df, key, order[0], rows_per_chunk, slot)
    rows = chunked.rows.withColumn("_carry", F.lit(False))
    if chunked.split:
        carried = carry_in_rows(chunked.rows, key, columns, lookback)
        rows = rows.unionByName(carried.withColumn("_carry", F.lit(True)))
    return rows.drop("_cut"), Window.partitionBy(key, CHUNK).orderBy(*columns)
