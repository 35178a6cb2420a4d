"""Live jobs with several states per plane: errors from a known start, alerts and the plane board.

Each job is a processor that Spark calls with a plane's new events.  The processors share the state
of the error stream (last event, last totals), and may start from a table of such states, so a job
can take up a plane in the middle of its history.  Within a micro-batch a plane's events are taken
in order of time; a late event is compared with the last one processed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from flightlens.schema import MESSAGE_KEY, POSITION_FIELDS, VELOCITY_FIELDS
from flightlens.streaming import io
from flightlens.streaming.state import (
    ERROR_COLUMNS,
    NAV_STATE_SCHEMA,
    ROLLING_COLUMN,
    navigation_step,
)

#: A five-sample maximum above this is an alarm: one kilometre in millimetres.
ALERT_LIMIT = 1_000_000.0
#: How far the board's recent worst error reaches back.
BOARD_SPAN_MS = 60_000

MESSAGE_ORDER = ("time", "id", *MESSAGE_KEY)
_MOTION = (*POSITION_FIELDS, *VELOCITY_FIELDS)
_INPUT = (*MESSAGE_KEY, "id", "planeCode", "time", *_MOTION)

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class _PlaneProcessor(StatefulProcessor):
    """Computes the errors of a plane's new events; subclasses say what becomes of them."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.navigation = handle.getValueState("navigation", NAV_STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True)
        before = self.navigation.get() if self.navigation.exists() else None
        errors, after = navigation_step(pdf, MESSAGE_ORDER, before)
        self.navigation.update(after)
        yield self.result(key[0], errors)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        row = initialState.iloc[0]
        self.navigation.update(
            (
                row["last_id"],
                int(row["last_time"]),
                *[int(row[c]) for c in _MOTION],
                [float(x) for x in row["last_five"]],
                int(row["samples"]),
            )
        )

    def close(self) -> None:
        pass

    def result(self, plane: int, errors: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError


def _processed(
    valid: DataFrame,
    processor: _PlaneProcessor,
    schema: T.StructType | str,
    states: DataFrame | None,
    output_mode: str = "update",
) -> DataFrame:
    return (
        valid.select(*_INPUT)
        .groupBy("planeCode")
        .transformWithStateInPandas(
            processor,
            schema,
            output_mode,
            "none",
            initialState=None if states is None else states.groupBy("planeCode"),
        )
    )


def _started(stream: DataFrame, start) -> StreamingQuery:
    """Start a query whose processor keeps several states, which Spark stores in RocksDB only.

    The query keeps the setting that it was started with; the session gets its own back.
    """
    conf = stream.sparkSession.conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, _ROCKS_DB)
    try:
        return start()
    finally:
        conf.set(_STATE_STORE, before)


# --- errors from a known state ---


class _Errors(_PlaneProcessor):
    def result(self, plane: int, errors: pd.DataFrame) -> pd.DataFrame:
        return errors[[*MESSAGE_KEY, "id", "planeCode", "time", *ERROR_COLUMNS, ROLLING_COLUMN]]


def start_errors_from_states(
    valid: DataFrame, states: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the errors of a stream of valid NAV messages to ``path``, continuing from ``states``.

    ``states`` is a row per plane, as ``history.plane_states_as_of`` gives it.  It is read when the
    checkpoint is new; a restart goes on from the checkpoint.  Planes without a row start afresh.
    """
    schema = T.StructType(
        [valid.schema[c] for c in (*MESSAGE_KEY, "id", "planeCode", "time")]
        + [T.StructField(c, T.DoubleType()) for c in (*ERROR_COLUMNS, ROLLING_COLUMN)]
    )
    errors = _processed(valid, _Errors(), schema, states, output_mode="append")
    return _started(errors, lambda: io.start_append(errors, path, checkpoint, trigger))


# --- alerts ---


class _Alerts(_PlaneProcessor):
    """Episodes of alarms.  The open one is kept until an event without alarm ends it."""

    def __init__(self, limit: float) -> None:
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.episode = handle.getValueState(
            "episode", "number long, start long, end long, n long, peak double, is_open boolean"
        )

    def result(self, plane: int, errors: pd.DataFrame) -> pd.DataFrame:
        alarm = errors[ROLLING_COLUMN].to_numpy() > self.limit  # a missing maximum is no alarm
        time, total = errors["time"].to_numpy(), errors["nav_total_error"].to_numpy()
        number, start, end, n, peak, is_open = (
            self.episode.get() if self.episode.exists() else (0, 0, 0, 0, 0.0, False)
        )
        rows, opened = [], False
        cuts = [0, *(np.flatnonzero(alarm[1:] != alarm[:-1]) + 1), len(alarm)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if alarm[low]:
                if not is_open:
                    number, start, n, peak, is_open, opened = number + 1, int(time[low]), 0, 0.0, True, True
                end, n = int(time[high - 1]), n + int(high - low)
                peak = max(peak, float(np.nanmax(total[low:high])))
            elif is_open:
                is_open = False
                rows.append((plane, number, start, end, n, peak, False, opened, True))
                opened = False
        if is_open and alarm[-1]:
            rows.append((plane, number, start, end, n, peak, True, opened, False))
        if rows:
            self.episode.update((number, start, end, n, peak, is_open))
        return pd.DataFrame(rows, columns=_EPISODE_COLUMNS)


_EPISODES = (
    "planeCode long, episode long, start_time long, end_time long, n_events long,"
    " peak_error double, is_open boolean, opened boolean, ended boolean"
)
_EPISODE_COLUMNS = [field.split()[0] for field in _EPISODES.split(",")]


def start_alerts(
    valid: DataFrame,
    path: str,
    checkpoint: str,
    limit: float = ALERT_LIMIT,
    states: DataFrame | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Follow the episodes in which a plane's five-sample maximum error stays above ``limit``.

    Each micro-batch writes the episodes it changes.  ``opened`` and ``ended`` mark the rows that
    are alerts (see ``alerts``); the others only bring an open episode up to date.
    """
    episodes = _processed(valid, _Alerts(limit), _EPISODES, states)
    return _started(episodes, lambda: io.start_changelog(episodes, path, checkpoint, trigger))


def alert_episodes(spark: SparkSession, path: str) -> DataFrame:
    """Every episode as it stands after the last micro-batch."""
    return io.read_changelog(spark, path, ["planeCode", "episode"]).drop("opened", "ended")


def alerts(spark: SparkSession, path: str) -> DataFrame:
    """What to report: each episode once when it opens and once when it ends.

    An episode that does both within one micro-batch is reported once.
    """
    log = spark.read.parquet(path).where("opened or ended")
    return log.dropDuplicates(["batch", "planeCode", "episode"]).drop("attempt")


# --- the plane board ---


class _Board(_PlaneProcessor):
    """A plane's latest event, and the totals that may still become its recent worst one."""

    def __init__(self, span: int) -> None:
        self.span = span

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.latest = handle.getValueState("latest", _LATEST)
        self.worst = handle.getValueState("worst", "times array<long>, totals array<double>")

    def result(self, plane: int, errors: pd.DataFrame) -> pd.DataFrame:
        row = [_plain(errors[c].iloc[-1]) for c in _LATEST_COLUMNS]
        if self.latest.exists():
            row = max(list(self.latest.get()), row, key=_place)
        self.latest.update(tuple(row))

        times, totals = self.worst.get() if self.worst.exists() else ([], [])
        times = np.array([*times, *errors["time"]], np.int64)
        totals = np.nan_to_num(np.array([*totals, *errors["nav_total_error"]], float), nan=-np.inf)
        order = np.lexsort((totals, times))
        times, totals = times[order], totals[order]
        # A total counts until a later event has one as large, or it is too old.
        later = np.append(np.maximum.accumulate(totals[::-1])[::-1][1:], -np.inf)
        kept = (totals > later) & (times > row[1] - self.span)
        times, totals = times[kept], totals[kept]
        self.worst.update((times.tolist(), totals.tolist()))
        return pd.DataFrame(
            [(plane, *row[:2], *row[5:], totals[0] if len(totals) else None)], columns=_BOARD_COLUMNS
        )


_LATEST = (
    "id string, time long, topic string, kafka_partition int, kafka_offset long, nav_x long,"
    f" nav_y long, nav_z long, nav_total_error double, {ROLLING_COLUMN} double"
)
_LATEST_COLUMNS = [field.split()[0] for field in _LATEST.split(",")]
_BOARD = (
    "planeCode long, last_id string, last_time long, nav_x long, nav_y long, nav_z long,"
    f" nav_total_error double, {ROLLING_COLUMN} double, max_error_60s double"
)
_BOARD_COLUMNS = [field.split()[0] for field in _BOARD.split(",")]


def _plain(value):
    """A value of a pandas column as Spark's state takes it."""
    return None if pd.isna(value) else value.item() if isinstance(value, np.generic) else value


def _place(row: list) -> tuple:
    """Where an event stands in its plane's order: time, id (null first), coordinates."""
    return row[1], row[0] is not None, row[0] or "", *row[2:5]


def start_plane_board(
    valid: DataFrame,
    path: str,
    checkpoint: str,
    span: int = BOARD_SPAN_MS,
    states: DataFrame | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep one current row for each plane: each micro-batch writes the planes it heard of."""
    board = _processed(valid, _Board(span), _BOARD, states)
    return _started(board, lambda: io.start_changelog(board, path, checkpoint, trigger))


def plane_board(spark: SparkSession, path: str) -> DataFrame:
    """The current row of every plane, silent ones too, and for how long each has been silent."""
    board = io.read_changelog(spark, path, ["planeCode"])
    newest = board.agg(F.max("last_time")).first()[0]
    return board.withColumn("silent_ms", F.lit(newest).cast("long") - F.col("last_time"))
