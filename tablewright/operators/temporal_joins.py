"""Temporal joins: as-of joins, and aggregation over the intervals that contain a timestamp."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    column,
    evaluate_once,
    all_not_null,
    alias_columns,
)
from tablewright.functions.numbers import zero_if_null, widen_decimal
from tablewright.operators.intervals import explode_boundaries
from tablewright.operators.ordered import (
    Measure,
    SlicedWindow,
    last_non_null,
    running_sum,
)
from tablewright.operators.search import binary_search
from tablewright.operators.skew import is_small

_MAX_BROADCAST_VERSIONS = 250_000
# Spark skips code generation for very wide rows, and would then copy a key's versions into each of its rows.
_MAX_SEARCH_COLUMNS = 50


class TemporalColumns(NamedTuple):
    """A table's timestamp and row ID columns. Rows with the same ``row_id`` are duplicates and are counted once."""

    time: str
    row_id: str


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    by: Sequence[str],
    as_of: TemporalColumns,
    valid_from: TemporalColumns,
) -> DataFrame:
    """Join each row to the latest version of its key whose ``valid_from`` time is at or before its ``as_of`` time.

    Ties are broken by the highest ID, and a version with a null timestamp is valid from the beginning of time.
    All columns of ``versions`` except the join key and timestamp are added. They are null if no version matches,
    or if the row's key or timestamp is null.

    A small versions table is broadcast and binary-searched, which avoids sorting the rows. A large one is unioned
    and sorted with the rows. Either way, each row is compared with only a few of its key's versions.
    """
    value_cols = [
        name for name in versions.columns if name not in (*by, valid_from.time)
    ]
    changes = versions.filter(all_not_null(*by)).select(
        *by,
        *alias_columns(
            {
                "_time": valid_from.time,
                "_change_id": valid_from.row_id,
                "_version": F.struct(*value_cols),
            }
        ),
    )
    can_search = is_small(changes) and len(df.columns) <= _MAX_SEARCH_COLUMNS
    if can_search and (num_versions := changes.count()) <= _MAX_BROADCAST_VERSIONS:
        joined = _search_versions(df.distinct(), changes, by, as_of.time, num_versions)
    else:
        joined = _sweep_line_join(
            df, changes, by, as_of, _found=last_non_null("_version")
        )
    matched_version = F.when(all_not_null(as_of.time), F.col("_found"))
    return joined.select(
        *df.columns, *(matched_version[name].alias(name) for name in value_cols)
    )


def add_interval_totals(
    df: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    as_of: TemporalColumns,
    start: TemporalColumns,
    end_col: str,
    amount_col: str,
) -> DataFrame:
    """Add ``covering_count`` and ``covering_total`` over the key's intervals where ``start <= as_of < end_col``.

    An interval with a null ``end_col`` is open-ended. To avoid a range join, each interval adds its amount at its
    start and subtracts it at its end, and each row reads the running sums.
    """
    boundaries = explode_boundaries(
        intervals.filter(all_not_null(*by)), start.time, end_col
    )
    delta = F.when(F.col("step") > 0, column(amount_col)).otherwise(-column(amount_col))
    changes = boundaries.select(
        *by,
        *alias_columns(
            {"_time": "at", "_change_id": start.row_id, "_step": "step", "_by": delta}
        ),
    )
    joined = _sweep_line_join(
        df,
        changes,
        by,
        as_of,
        _count=running_sum("_step"),
        _total=running_sum(widen_decimal("_by")),
    )
    totals = {
        "covering_count": zero_if_null("_count"),
        "covering_total": zero_if_null("_total"),
    }
    return joined.select(*df.columns, *alias_columns(totals))


def _search_versions(
    df: DataFrame,
    changes: DataFrame,
    by: Sequence[str],
    time_col: str,
    num_versions: int,
) -> DataFrame:
    history = F.sort_array(
        F.collect_list(F.struct("_time", "_change_id", "_version"))
    ).alias("_history")
    histories = (
        changes.groupBy(*by)
        .agg(history)
        .select(*by, "_history._time", "_history._version")
    )

    def can_advance(index: Column, step: int) -> Column:
        valid_from = F.get("_time", index + step - 1)
        return (index + step <= F.array_size("_time")) & (
            valid_from.isNull() | (valid_from <= column(time_col))
        )

    indexed = binary_search(
        df.join(F.broadcast(histories), list(by), "left"),
        "_earlier",
        num_versions,
        can_advance,
    )
    return indexed.select(
        *df.columns,
        evaluate_once(F.get("_version", F.col("_earlier") - 1)).alias("_found"),
    )


def _sweep_line_join(
    df: DataFrame,
    changes: DataFrame,
    by: Sequence[str],
    as_of: TemporalColumns,
    **measures: Measure,
) -> DataFrame:
    """Compute ``measures`` over the time-ordered union of ``df`` and ``changes``, and return only the rows of ``df``."""
    events = df.withColumns(
        {"_time": column(as_of.time), "_row_id": column(as_of.row_id)}
    )
    timeline = events.unionByName(changes, allowMissingColumns=True)
    # Changes have a null _row_id, so they sort before events with the same timestamp.
    window = SlicedWindow.fit(timeline, by, ["_time", "_row_id", "_change_id"])
    return window.scan(window.distinct(timeline), **measures).filter(
        all_not_null("_row_id")
    )
