"""Helpers for aliasing columns and building structs, sort keys and predicates."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a top-level column name, treating dots and backticks literally."""
    if isinstance(value, Column):
        return value
    return F.col("`" + value.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column(value).alias(name) for name, value in columns.items()]


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given fields."""
    return F.struct(*alias_columns(fields))


def sort_key(columns: Sequence[ColumnOrName]) -> Column:
    """Build a composite sort key from ``columns``: ascending, nulls first, NaN last."""
    return make_struct(**{f"key{index}": value for index, value in enumerate(columns)})


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all columns are non-null."""
    return all_of(column(value).isNotNull() for value in columns)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in an optimizer barrier so it is evaluated once per row. Use at most once per ``select``.

    Predicate pushdown inlines the expression of every column a filter references, which repeats expensive work
    such as parsing or searching. Spark does not inline through a generator, even one that yields a single row.
    """
    return F.explode_outer(F.array(value))
