"""Window functions that stay parallel on skewed data.

Spark sorts each window partition in a single task. A :class:`SlicedWindow` samples the table, splits skewed
groups into contiguous slices and evaluates the window within each slice. Contributions from a group's other
slices come from one summary row per slice. There are at most a few summaries per shuffle task, so they are
broadcast. Groups of normal size are not split, and results don't depend on the slice boundaries.

    window = SlicedWindow.fit(postings, by=["account_id"], order=["posted_at", "posting_id"])
    window.scan(postings, balance=running_sum("amount"), previous_amount=lag_value("amount"))
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnOrName,
    all_of,
    column,
    alias_columns,
    make_struct,
    sort_key,
)
from tablewright.functions.numbers import add_present
from tablewright.operators.search import Cuts
from tablewright.operators.skew import (
    SAMPLES_PER_BUCKET,
    is_small,
    key_hash,
    sample_for_bucketing,
)

SLICE = "_slice"

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class _Direction:
    """Aggregates that select the first or last value of a slice in the scan direction."""

    position: Column
    reverse: bool

    def first(self, value: Column) -> Column:
        return replace(self, reverse=not self.reverse).last(value)

    def last(self, value: Column) -> Column:
        """Return the last non-null value."""
        return (F.min_by if self.reverse else F.max_by)(
            value, F.when(value.isNotNull(), self.position)
        )


@dataclass(frozen=True)
class Measure:
    """A window function, decomposed so that it can be computed per slice."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the function over the ordered rows of one slice."""
    summary: Callable[[_Direction], Column]
    """Aggregates a whole slice into one summary value."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice from the ordered summaries of its group."""
    merge: Callable[[Column, Column], Column]
    """Combines the partial result within the slice with the carry."""
    finish: Callable[[Column], Column] = lambda value: value
    reverse: bool = False

    def backward(self) -> "Measure":
        """Return the same measure evaluated in reverse order."""
        return replace(self, reverse=not self.reverse)


def running_sum(value: ColumnOrName) -> Measure:
    """Return the cumulative sum including the current row; null until the first non-null value."""
    return _running_measure(F.sum, add_present, column(value), _CUMULATIVE_FRAME)


def running_count(condition: Column | None = None) -> Measure:
    """Return the cumulative row count, optionally counting only rows that satisfy ``condition``."""
    increment = F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    return running_sum(increment)


def running_max(value: ColumnOrName, include_row: bool = True) -> Measure:
    """Return the cumulative maximum."""
    return _running_measure(
        F.max,
        F.greatest,
        column(value),
        _CUMULATIVE_FRAME if include_row else _PRECEDING_FRAME,
    )


def last_non_null(value: ColumnOrName) -> Measure:
    """Return the last non-null value up to and including the current row (forward fill)."""
    value = column(value)
    return Measure(
        within=lambda window: F.last(value, True).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=lambda direction: direction.last(value),
        carry=lambda summary, window: F.last(summary, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=F.coalesce,
    )


def lag_value(value: ColumnOrName) -> Measure:
    """Return the previous row's value; null for the group's first row."""
    return _offset_measure(F.lag, _Direction.last, value)


def lead_value(value: ColumnOrName) -> Measure:
    """Return the next row's value; null for the group's last row."""
    return _offset_measure(F.lead, _Direction.first, value)


def group_sum(value: ColumnOrName) -> Measure:
    """Return the sum over the whole group. ``value`` must not be null."""
    value = column(value)
    return Measure(
        within=lambda window: F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda _: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        )
        - summary,
        merge=add_present,
    )


def _running_measure(
    aggregate: Callable, merge: Callable, value: Column, frame: tuple[int, int]
) -> Measure:
    return Measure(
        within=lambda window: aggregate(value).over(window.rowsBetween(*frame)),
        summary=lambda _: aggregate(value),
        carry=lambda summary, window: aggregate(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=merge,
    )


def _offset_measure(
    shift: Callable, get_boundary_value: Callable, value: ColumnOrName
) -> Measure:
    # Wrap the value in a struct to distinguish a null in the adjacent row from no adjacent row in this slice.
    wrapped = make_struct(value=value)
    return Measure(
        within=lambda window: shift(wrapped).over(window),
        summary=lambda direction: get_boundary_value(direction, wrapped),
        carry=lambda summary, window: shift(summary).over(window),
        merge=F.coalesce,
        finish=lambda struct: struct["value"],
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A ``PARTITION BY by ORDER BY order`` window, with the boundaries at which its skewed groups are split.

    The order is ascending with nulls first; negate a numeric column to sort descending. Tied rows always land in
    the same slice, so ``order`` should end with a tiebreaker.
    """

    by: Sequence[str]
    order: Sequence[ColumnOrName]
    cuts: Cuts | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
    ) -> "SlicedWindow":
        """Choose slice boundaries from a sample of ``df``.

        The window is correct for any table with these columns, so fit it on the cheapest one with a similar
        distribution. An empty ``by`` orders the whole table.
        """
        if by and is_small(df):
            return cls(by, order)
        sample_df = sample_for_bucketing(
            df.select(_range_key(by, order).alias("point"))
        )
        group = F.col("point.group")
        rank = F.row_number().over(Window.partitionBy(group).orderBy("point"))
        boundaries_df = sample_df.select("point", rank.alias("rank")).filter(
            F.col("rank") % SAMPLES_PER_BUCKET == 0
        )
        return cls(by, order, Cuts.collect(boundaries_df, F.collect_list("point")))

    @property
    def is_cut(self) -> bool:
        return bool(self.cuts)

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice after :meth:`assign`."""
        return [*self.by, SLICE] if self.is_cut else list(self.by)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column if any group is split. Successive scans of the result share one shuffle."""
        if not self.is_cut or SLICE in df.columns:
            return df
        range_key = _range_key(self.by, self.order).cast(self.cuts.data_type)
        return self.cuts.locate(df, range_key, SLICE)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`assign` and deduplicate. Rows with equal group and sort keys must be exact duplicates.

        Duplicates are adjacent in the sort that a scan already needs, which avoids the extra shuffle of
        ``df.distinct()``. Rows are deduplicated up front only if the sample showed more duplicates of one row
        than a slice should hold.
        """
        if self.is_cut and self.cuts.has_repeats:
            return self.assign(df.distinct())
        window = Window.partitionBy(*self.slice_keys).orderBy(*map(column, self.order))
        is_first = F.rank().over(window) == F.row_number().over(window)
        return (
            self.assign(df)
            .withColumn("_is_first", is_first)
            .filter("_is_first")
            .drop("_is_first")
        )

    def scan(self, df: DataFrame, **measures: Measure) -> DataFrame:
        """Add one column per measure. Skewed groups are read twice, so ``df`` must be deterministic."""
        sliced_df = self.assign(df)
        partial_cols = {name: f"_own_{name}" for name in measures}
        partial_exprs = {
            partial_cols[name]: m.within(_build_window(self.slice_keys, self.order, m))
            for name, m in measures.items()
        }
        scanned_df = sliced_df.select("*", *alias_columns(partial_exprs))
        values = {name: F.col(partial_cols[name]) for name in measures}
        if self.is_cut:
            same_slice = all_of(
                column(key).eqNullSafe(column(f"_of_{key}")) for key in self.slice_keys
            )
            scanned_df = scanned_df.join(
                F.broadcast(self._carries(sliced_df, measures)), same_slice, "left"
            )
            values = {
                name: m.merge(values[name], F.col(f"_carry_{name}"))
                for name, m in measures.items()
            }
        results = {name: m.finish(values[name]) for name, m in measures.items()}
        return scanned_df.select(*map(column, df.columns), *alias_columns(results))

    def _carries(self, sliced_df: DataFrame, measures: dict[str, Measure]) -> DataFrame:
        """Return the carry values: one row per slice of a skewed group, so at most two per boundary."""
        skewed_groups = {json.loads(boundary)["group"] for boundary in self.cuts.texts}
        position = sort_key(self.order)
        summaries_df = (
            sliced_df.filter(key_hash(self.by).isin(skewed_groups))
            .groupBy(*self.slice_keys)
            .agg(
                *(
                    m.summary(_Direction(position, m.reverse)).alias(name)
                    for name, m in measures.items()
                )
            )
        )
        carries = {
            f"_carry_{name}": m.carry(column(name), _build_window(self.by, [SLICE], m))
            for name, m in measures.items()
        }
        return summaries_df.select(
            *alias_columns({f"_of_{key}": key for key in self.slice_keys}),
            *alias_columns(carries),
        )


def _range_key(by: Sequence[str], order: Sequence[ColumnOrName]) -> Column:
    return make_struct(group=key_hash(by), position=sort_key(order))


def _build_window(
    by: Sequence[str], order: Sequence[ColumnOrName], measure: Measure
) -> WindowSpec:
    direction = F.desc if measure.reverse else F.asc
    return Window.partitionBy(*by).orderBy(
        *(direction(column(value)) for value in order)
    )
