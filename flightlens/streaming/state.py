"""Keyed state per plane for streams: navigation errors and trailing mean speeds.

Window functions over a plane's history are not available on a stream, so the state kept per
plane carries what the next micro-batch needs:

* navigation errors: the last event (id, time, position, velocity), the last five totals and the
  number of error samples.  Each batch's events of a plane are sorted by time, then id, and
  paired with the previous event, the first with the last event of earlier batches.  A late event
  is therefore paired with the last *processed* event, as a stream must.  State never expires.
* trailing speeds: the plane's speed samples of the last hour before its latest event.

Both run as ``applyInPandasWithState``: each group's rows arrive as Arrow batches and are
processed with vectorised NumPy.  A plane's rows of one micro-batch go to one task, so the
micro-batch size (``maxFilesPerTrigger`` / ``maxOffsetsPerTrigger``) bounds that task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flightlens.operators.navigation import ROLLING_SAMPLES
from flightlens.schema import AXES, POSITION_FIELDS, VELOCITY_FIELDS

NAV_STATE_SCHEMA = T.StructType(
    [
        T.StructField("last_id", T.StringType()),
        T.StructField("last_time", T.LongType()),
        *[T.StructField(f"last_{f}", T.LongType()) for f in (*POSITION_FIELDS, *VELOCITY_FIELDS)],
        T.StructField("recent", T.ArrayType(T.DoubleType())),
        T.StructField("samples", T.LongType()),
    ]
)

ERROR_COLUMNS = ("nav_error_x", "nav_error_y", "nav_error_z", "nav_total_error")
ROLLING_COLUMN = "nav_Mean_Error_5_samples"


def _error_output_schema(stream: DataFrame, carry: tuple[str, ...]) -> T.StructType:
    fields = [stream.schema[c] for c in carry]
    derived = [T.StructField(c, T.DoubleType()) for c in (*ERROR_COLUMNS, ROLLING_COLUMN)]
    return T.StructType(fields + derived)


def _exact(whole: np.ndarray, rounded: np.ndarray) -> np.ndarray:
    """The 64-bit result where it did not overflow, else the same computed in doubles."""
    return np.where(np.abs(rounded) < 2.0**62, whole.astype(np.float64), rounded)


def _in_order(pdf: pd.DataFrame, order: tuple[str, ...]) -> pd.DataFrame:
    """The rows sorted by ``order``, nulls first; the other columns are looked at for ties alone."""
    first = pdf[order[0]].to_numpy()
    if first.dtype == np.int64:
        places = np.argsort(first, kind="stable")
        steps = np.diff(first[places])
        if (steps != 0).all():
            return pdf if (places[1:] > places[:-1]).all() else pdf.take(places)
    return pdf.sort_values(list(order), kind="mergesort", na_position="first")


def navigation_step(
    pdf: pd.DataFrame, order: tuple[str, ...], last: tuple | None
) -> tuple[pd.DataFrame, tuple]:
    """A plane's next events with their errors, and its new state.

    ``last`` is the plane's state (the fields of ``NAV_STATE_SCHEMA``), or None for a new plane.  The
    events are returned sorted by ``order``, nulls first.

    Most planes have few events in a batch, so the cost of a call counts more than that of a row:
    columns are computed as arrays, and the table is put together once.
    """
    motion = (*POSITION_FIELDS, *VELOCITY_FIELDS)
    out = _in_order(pdf, order)
    n = len(out)
    t = out["time"].to_numpy(np.int64)
    cur = {f: out[f].to_numpy(np.int64) for f in motion}
    if last is None:
        last = (None, 0, *[0] * len(motion), [], 0)
        paired = np.arange(n) > 0
    else:
        paired = np.ones(n, dtype=bool)
    recent, samples = list(last[-2] or []), int(last[-1] or 0)
    prev_t = np.concatenate([[last[1]], t[:-1]])
    prev = {f: np.concatenate([[last[2 + i]], cur[f][:-1]]) for i, f in enumerate(motion)}
    dt = t - prev_t
    columns = {c: out[c].array for c in out.columns}
    squares = np.zeros(n)
    for axis, pos, vel in zip(AXES, POSITION_FIELDS, VELOCITY_FIELDS):
        a, b = cur[pos], prev[pos]
        moved = _exact(a - b, a.astype(float) - b)
        v, w = cur[vel], prev[vel]
        predicted = _exact(dt * (v + w), (t.astype(float) - prev_t) * (v.astype(float) + w)) / 2.0
        err = np.where(paired, moved - predicted, np.nan)
        columns[f"nav_error_{axis}"] = err
        squares = squares + err * err
    total = np.sqrt(squares)
    columns["nav_total_error"] = total
    history = np.array(recent[-(ROLLING_SAMPLES - 1):], dtype=np.float64)
    before = np.concatenate([np.full(ROLLING_SAMPLES - 1 - len(history), np.nan), history, total])
    columns[ROLLING_COLUMN] = np.fmax.reduce([before[i : i + n] for i in range(ROLLING_SAMPLES)])
    fresh = total[~np.isnan(total)]
    recent = (recent + fresh.tolist())[-ROLLING_SAMPLES:]
    last_id = out["id"].iloc[-1]
    state = (last_id, int(t[-1]), *[int(cur[f][-1]) for f in motion], recent, samples + len(fresh))
    return pd.DataFrame(columns, index=out.index), state


def _navigation_update(order: tuple[str, ...], carry: tuple[str, ...]):
    def update(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        out, after = navigation_step(pdf, order, state.get if state.exists else None)
        state.update(after)
        yield out[[*carry, *ERROR_COLUMNS, ROLLING_COLUMN]]

    return update


def navigation_errors_stream(
    valid: DataFrame,
    carry: tuple[str, ...] = ("id", "planeCode", "time"),
    order: tuple[str, ...] = ("time", "id", *POSITION_FIELDS, *VELOCITY_FIELDS),
) -> DataFrame:
    """Errors and five-sample maxima of a stream of valid NAV events, carried across batches.

    ``carry`` columns are passed through to the output; ``order`` sorts a plane's events within
    a micro-batch.  Output mode is append: one row per input row.
    """
    needed = sorted(set(carry) | set(order) | {"planeCode", "time", *POSITION_FIELDS, *VELOCITY_FIELDS})
    return (
        valid.select(*needed)
        .groupBy("planeCode")
        .applyInPandasWithState(
            _navigation_update(order, carry),
            _error_output_schema(valid, carry),
            NAV_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def navigation_state_snapshot(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The kept state of every plane, read from the stream's checkpoint after its last batch."""
    state = spark.read.format("statestore").load(checkpoint)
    s = "value.groupState"
    return state.select(
        F.col("key.planeCode").alias("planeCode"),
        F.col(f"{s}.last_id").alias("last_id"),
        F.col(f"{s}.last_time").alias("last_time"),
        F.col(f"{s}.samples").alias("samples"),
        F.col(f"{s}.recent").alias("last_five"),
    )


SPEED_STATE_SCHEMA = T.StructType(
    [
        T.StructField("times", T.ArrayType(T.LongType())),
        T.StructField("speeds", T.ArrayType(T.DoubleType())),
    ]
)


def _speed_update(spans: dict[str, int], carry: tuple[str, ...]):
    reach = max(spans.values())

    def update(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        old_t, old_s = (
            (np.array(state.get[0], dtype=np.int64), np.array(state.get[1], dtype=np.float64))
            if state.exists
            else (np.zeros(0, dtype=np.int64), np.zeros(0))
        )
        t_new = pdf["time"].to_numpy(np.int64)
        v = [pdf[c].to_numpy(np.float64) for c in VELOCITY_FIELDS]
        s_new = np.sqrt(v[0] * v[0] + v[1] * v[1] + v[2] * v[2])
        times = np.concatenate([old_t, t_new])
        speeds = np.concatenate([old_s, s_new])
        order = np.argsort(times, kind="mergesort")
        times, speeds = times[order], speeds[order]
        cumulative = np.concatenate([[0.0], np.cumsum(speeds)])
        out = pdf[list(carry)].copy()
        hi = np.searchsorted(times, t_new, side="right")
        for name, span in spans.items():
            lo = np.searchsorted(times, t_new - span, side="right")
            out[name] = (cumulative[hi] - cumulative[lo]) / (hi - lo)
        keep = times > times[-1] - reach
        state.update((times[keep].tolist(), speeds[keep].tolist()))
        yield out

    return update


def average_speed_stream(
    events: DataFrame, spans: dict[str, int], carry: tuple[str, ...] = ("id", "planeCode", "time")
) -> DataFrame:
    """Trailing mean speeds of a stream of events that carry plane, time and velocity.

    Each event is evaluated when it arrives, against the plane's samples of the last hour kept
    in state and the other events of its micro-batch.
    """
    schema = T.StructType(
        [events.schema[c] for c in carry] + [T.StructField(n, T.DoubleType()) for n in spans]
    )
    return (
        events.select(*sorted(set(carry) | {"planeCode", "time", *VELOCITY_FIELDS}))
        .groupBy("planeCode")
        .applyInPandasWithState(
            _speed_update(spans, carry), schema, SPEED_STATE_SCHEMA, "append",
            GroupStateTimeout.NoTimeout,
        )
    )
