"""How far planes' reported velocities are off, judged by the moves that they should explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators import chunking
from flightlens.operators.history import MESSAGE_ORDER
from flightlens.operators.navigation import with_navigation_errors
from flightlens.schema import AXES, VELOCITY_FIELDS
from flightlens.session import materialize

#: Larger total errors come from wrong positions or times and say nothing about velocities.
LARGEST_ERROR = 1_000_000


def velocity_calibration(
    valid: DataFrame,
    largest_error: float = LARGEST_ERROR,
    order: tuple[str, ...] = MESSAGE_ORDER,
    rows_per_chunk: int = chunking.DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """The ``scale`` and ``drift`` per plane and axis that turn reported velocities into true ones.

    ``valid`` holds valid NAV events.  Samples are the events that come after their predecessor and
    have a total error of at most ``largest_error``.  ``scale`` and ``drift`` are the least-squares
    solution of ``move = dt * (scale * u + drift)``, where ``u`` is the mean of the two velocities.
    ``rms_before`` and ``rms_after`` are the root mean squares of the navigation error with
    ``u`` as reported and as corrected.  All but ``rms_before`` are null where fewer than three
    samples or a constant ``u`` leave the solution open.

    The correction is fitted to the navigation errors, which are small, and to velocities less their
    mean, so that no sum loses small differences between large numbers.  That takes three passes
    over the samples; each reduces a busy plane within the tasks before anything is shuffled.
    """
    errors = with_navigation_errors(
        valid, order=order, rows_per_chunk=rows_per_chunk, previous=("time", *VELOCITY_FIELDS)
    )
    dt = F.coalesce(
        F.col("dt").cast("double"), F.col("time").cast("double") - F.col("prev_time").cast("double")
    )
    speeds = {
        f"u_{a}": (F.col(v).cast("double") + F.col(f"prev_{v}").cast("double")) / 2
        for a, v in zip(AXES, VELOCITY_FIELDS, strict=True)
    }
    samples = materialize(
        errors.where((dt > 0) & (F.col("nav_total_error") <= largest_error)).select(
            "planeCode",
            dt.alias("dt"),
            *[u.alias(name) for name, u in speeds.items()],
            *[F.col(f"nav_error_{a}").alias(f"error_{a}") for a in AXES],
        )
    )

    # A shift of the velocities alone: the errors' mean slope over time.
    weight = F.sum(F.col("dt") * F.col("dt"))
    shifts = samples.groupBy("planeCode").agg(
        F.count("*").alias("n_samples"),
        *[(F.sum(F.col("dt") * F.col("dt") * F.col(f"u_{a}")) / weight).alias(f"mean_{a}") for a in AXES],
        *[(F.sum(F.col("dt") * F.col(f"error_{a}")) / weight).alias(f"shift_{a}") for a in AXES],
        *[(F.min(f"u_{a}") < F.max(f"u_{a}")).alias(f"varies_{a}") for a in AXES],
    )

    def path(a: str):
        """What a sample's velocity, less the plane's mean, adds to its move."""
        return F.col("dt") * (F.col(f"u_{a}") - F.col(f"mean_{a}"))

    def left(a: str):
        return F.col(f"error_{a}") - F.col("dt") * F.col(f"shift_{a}")

    known = F.col("n_samples") >= 3
    slopes = (
        samples.join(shifts, "planeCode")
        .groupBy("planeCode")
        .agg(
            *[
                F.try_divide(F.sum(path(a) * left(a)), F.sum(path(a) * path(a))).alias(f"slope_{a}")
                for a in AXES
            ]
        )
    )
    fits = materialize(
        shifts.join(slopes, "planeCode").withColumns(
            {f"slope_{a}": F.when(known & F.col(f"varies_{a}"), F.col(f"slope_{a}")) for a in AXES}
        )
    )

    def rms(x):
        return F.sqrt(F.avg(x * x))

    spreads = (
        samples.join(fits, "planeCode")
        .groupBy("planeCode")
        .agg(
            *[rms(F.col(f"error_{a}")).alias(f"before_{a}") for a in AXES],
            *[rms(left(a) - path(a) * F.col(f"slope_{a}")).alias(f"after_{a}") for a in AXES],
        )
    )
    by_axis = [
        F.struct(
            F.lit(a).alias("axis"),
            "n_samples",
            (1 + F.col(f"slope_{a}")).alias("scale"),
            (F.col(f"shift_{a}") - F.col(f"slope_{a}") * F.col(f"mean_{a}")).alias("drift"),
            F.col(f"before_{a}").alias("rms_before"),
            # Rounding must not make a correction look harmful.
            F.when(F.col(f"after_{a}").isNotNull(), F.least(f"after_{a}", f"before_{a}")).alias("rms_after"),
        )
        for a in AXES
    ]
    return fits.join(spreads, "planeCode").select("planeCode", F.inline(F.array(*by_axis)))
