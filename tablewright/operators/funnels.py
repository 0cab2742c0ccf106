"""Funnel analysis: track each group's events through ordered steps within a conversion window."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import column, all_not_null
from tablewright.functions.dates import interval_literal
from tablewright.operators.ordered import SlicedWindow, last_non_null
from tablewright.workspace import materialize, release


def funnel(
    df: DataFrame,
    by: Sequence[str],
    ts_col: str,
    event_col: str,
    steps: Sequence[str],
    limit: timedelta,
) -> DataFrame:
    """Return ``steps_reached`` and the ``<step>_at`` timestamps of each group's longest path through the funnel.

    Ties go to the earliest path, and groups without a first-step event are omitted.

    A path follows the distinct ``steps`` in order with strictly increasing timestamps, and ends within ``limit``
    of its start. Taking the earliest next step is always optimal, so one backward scan per step finds the paths
    from all entry events at once, without a self-join.
    """
    step = F.array_position(F.lit(list(steps)), column(event_col))
    events = df.filter(
        all_not_null(*by, ts_col) & column(event_col).isin(*steps)
    ).select(*by, ts_col, step.alias("_step"))
    # Sort later steps first on timestamp ties, so the backward scan cannot match simultaneous events.
    window = SlicedWindow.fit(events, by, [ts_col, -F.col("_step")])
    empty_path = F.slice(F.array(ts_col), 1, 0)
    scanned = window.assign(events).withColumn("_path", empty_path)
    checkpoint = events
    for step_number in range(len(steps), 1, -1):
        path_suffix = F.when(
            F.col("_step") == step_number, F.array_prepend("_path", column(ts_col))
        )
        scanned = window.scan(
            scanned, _onward=last_non_null(path_suffix).backward()
        ).filter(F.col("_step") < step_number)
        scanned = scanned.withColumn("_path", F.coalesce("_onward", empty_path)).drop(
            "_onward"
        )
        if window.is_cut:
            previous = checkpoint
            checkpoint = materialize(scanned)
            scanned = checkpoint
            release(previous)
    path = F.filter(
        F.array_prepend("_path", column(ts_col)),
        lambda ts: ts - column(ts_col) <= interval_literal(limit),
    )
    best_paths = scanned.groupBy(*by).agg(
        F.min_by(path, F.struct(-F.array_size(path), column(ts_col))).alias("_best")
    )
    step_times = (
        F.get("_best", index).alias(f"{name}_at") for index, name in enumerate(steps)
    )
    return best_paths.select(
        *by, F.array_size("_best").cast("long").alias("steps_reached"), *step_times
    )
