"""Discover undeclared database constraints: functional dependencies and foreign keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, compress

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import column, all_not_null, make_struct
from tablewright.functions.numbers import zero_if_null, integer_divide, safe_divide
from tablewright.operators.joins import lookup_join
from tablewright.operators.sets import single_row_df, union_all
from tablewright.operators.skew import is_small, prepare_for_reuse, limit_task_size
from tablewright.workspace import materialize_with_metrics

_WORD_BITS = 63
# At or below this cardinality, values repeat within every task regardless of how the rows are partitioned.
_LOW_CARDINALITY_LIMIT = 1000


def find_functional_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find exact and approximate functional dependencies between column pairs. Null is treated as a regular value.

    Returns, per ``determinant`` and ``dependent``: ``group_count``, ``conflicting_groups``, ``rows_to_remove`` for
    the dependency to hold, and ``is_dependency``.

    A value that occurs once cannot cause a conflict, and a value pair that occurs once is never more frequent
    than another (the "stripped partitions" of TANE, Huhtala et al., 1999). Singletons are therefore pruned,
    so a near-unique column adds almost no work.
    Large tables are evaluated eagerly, with the task count scaled to the input size.
    """
    with limit_task_size(df):
        return prepare_for_reuse(_count_conflicts(df, columns))


def _count_conflicts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    positions = range(len(columns))
    # Cast to string so all columns share one counts table. The prefix distinguishes non-null values from null.
    encoded = [
        F.coalesce(F.concat(F.lit("="), column(name).cast("string")), F.lit(""))
        for name in columns
    ]
    cells = df.select(*encoded).toDF(*(f"cell{position}" for position in positions))
    stats = _Census.take(cells)

    def count_excess_rows(dependent: int) -> Column:
        max_pair_count = F.max(
            F.when(F.col("dependent") == dependent, F.col("together"))
        )
        return F.max("rows") - F.coalesce(max_pair_count, F.lit(1))

    group_sizes = stats.repeated.withColumnRenamed("position", "determinant")
    groups = (
        _count_repeated_pairs(
            stats.with_equal_values_together(stats.without_unique_values(cells))
        )
        .unionByName(group_sizes, allowMissingColumns=True)
        .groupBy("determinant", "value")
        .agg(F.array(*map(count_excess_rows, positions)).alias("excesses"))
        .select("determinant", F.posexplode("excesses").alias("dependent", "excess"))
    )
    all_positions = F.explode(F.lit(list(positions)))
    all_pairs = (
        single_row_df(df.sparkSession)
        .withColumn("determinant", all_positions)
        .withColumn("dependent", all_positions)
    )
    return (
        groups.unionByName(all_pairs, allowMissingColumns=True)
        .filter(F.col("determinant") != F.col("dependent"))
        .groupBy("determinant", "dependent")
        .agg(
            F.count_if(F.col("excess") > 0).alias("conflicts"),
            F.sum("excess").alias("excess"),
        )
        .select(
            *(
                F.get(F.lit(list(columns)), F.col(side)).alias(side)
                for side in ("determinant", "dependent")
            ),
            F.get(F.lit(stats.distinct_counts), F.col("determinant"))
            .cast("long")
            .alias("group_count"),
            F.col("conflicts").alias("conflicting_groups"),
            zero_if_null("excess").alias("rows_to_remove"),
            (F.col("conflicts") == 0).alias("is_dependency"),
        )
    )


@dataclass(frozen=True)
class _Census:
    """Per-column value frequency and cardinality statistics."""

    repeated: DataFrame
    """The ``position``, ``value`` and ``rows`` of every value that occurs more than once."""
    distinct_counts: list[int]
    key_like: list[bool]
    """Per column, whether most rows have a unique value."""

    @classmethod
    def take(cls, cells: DataFrame) -> "_Census":
        def sum_per_column(value: Column) -> list[Column]:
            return [
                zero_if_null(F.sum(F.when(F.col("position") == i, value)))
                for i in range(len(cells.columns))
            ]

        unpivoted = cells.select(F.posexplode(F.array("*")).alias("position", "value"))
        counts = unpivoted.groupBy("position", "value").count()
        # Collapse each column's singleton values into one row with a null value.
        grouped = counts.groupBy(
            "position", F.when(F.col("count") > 1, F.col("value")).alias("value")
        )
        singleton_margin = F.when(F.isnull("value"), F.col("rows")).otherwise(
            -F.col("rows")
        )
        materialized, metrics = materialize_with_metrics(
            grouped.agg(F.count("*").alias("values"), F.sum("count").alias("rows")),
            distinct=F.array(*sum_per_column(F.col("values"))),
            key_like=F.array(
                *(margin > 0 for margin in sum_per_column(singleton_margin))
            ),
        )
        return cls(
            materialized.dropna().drop("values"),
            list(metrics["distinct"]),
            list(metrics["key_like"]),
        )

    def without_unique_values(self, cells: DataFrame) -> DataFrame:
        """Replace singleton values with null in key-like columns, which have enough of them to justify a join."""
        pruned = cells
        for position, name in compress(enumerate(cells.columns), self.key_like):
            lookup = self.repeated.filter(F.col("position") == position).select(
                F.col("value").alias(name), "value"
            )
            pruned = (
                lookup_join(pruned, lookup, [name], sample_from=cells)
                .withColumn(name, F.col("value"))
                .drop("value")
            )
        return pruned

    def with_equal_values_together(self, cells: DataFrame) -> DataFrame:
        """Repartition by the highest-cardinality column that isn't key-like, since it has the most distinct pairs.

        This colocates each of its value pairs in a single task. Spark splits skewed partitions.
        """
        columns = zip(self.distinct_counts, cells.columns, self.key_like)
        count, name = max(
            ((count, name) for count, name, key_like in columns if not key_like),
            default=(0, None),
        )
        return (
            cells
            if count <= _LOW_CARDINALITY_LIMIT or is_small(cells)
            else cells.hint("rebalance", name)
        )


def _count_repeated_pairs(cells: DataFrame) -> DataFrame:
    """Count co-occurrences (``together``) of each determinant ``value`` and dependent value, omitting singletons."""
    pairs = [
        make_struct(first=F.lit(i), second=F.lit(j), left=left, right=right)
        for (i, left), (j, right) in combinations(enumerate(cells.columns), 2)
    ]
    counts = (
        cells.select(F.inline(F.array(*pairs)))
        .dropna()
        .groupBy("first", "second", "left", "right")
        .count()
    )
    both_directions = F.array(
        make_struct(
            determinant="first", dependent="second", value="left", together="count"
        ),
        make_struct(
            determinant="second", dependent="first", value="right", together="count"
        ),
    )
    return counts.filter(F.col("count") > 1).select(F.inline(both_directions))


def find_inclusion_dependencies(
    tables: Mapping[str, DataFrame], children: Sequence[str], parents: Sequence[str]
) -> DataFrame:
    """Measure the containment of each child ``table.column``'s distinct values in each parent column.

    To avoid one join per pair, every value gets a bitmask of the columns it occurs in. This takes one scan
    per table and one shuffle, and the metrics for all pairs are then derived from the mask counts.
    """
    names = list(dict.fromkeys([*children, *parents]))
    cells_by_table: dict[str, list[Column]] = {}
    for position, name in enumerate(names):
        table, column_name = name.split(".", 1)
        word, bit = divmod(position, _WORD_BITS)
        cell = make_struct(
            value=column_name, word=F.lit(word), bit=F.lit(1 << bit).cast("long")
        )
        cells_by_table.setdefault(table, []).append(cell)
    unpivoted = union_all(
        tables[table].select(F.inline(F.array(*cells)))
        for table, cells in cells_by_table.items()
    )
    words = [
        F.bit_or(F.when(F.col("word") == i, F.col("bit")))
        for i in range(-(-len(names) // _WORD_BITS))
    ]
    masks = (
        unpivoted.dropna()
        .groupBy("value")
        .agg(F.array(*words).alias("mask"))
        .groupBy("mask")
        .count()
    )

    def explode_mask(columns: Sequence[str]) -> Column:
        """Explode to the ``columns`` set in the mask (all of them if the mask is null), plus a null wildcard."""
        positions = F.lit([names.index(name) for name in columns])
        present = F.filter(
            positions, lambda i: F.isnull("mask") | (_get_bit("mask", i) == 1)
        )
        return F.explode(
            F.array_append(
                F.transform(present, lambda i: F.get(F.lit(names), i)), F.lit(None)
            )
        )

    def distinct_count(side: str, other_side: str) -> Column:
        return F.max(F.when(F.isnull(other_side), F.col("shared_values"))).over(
            Window.partitionBy(side)
        )

    sides = ("child_column", "parent_column")
    return (
        masks.unionByName(
            single_row_df(masks.sparkSession).select(F.lit(0).alias("count")),
            allowMissingColumns=True,
        )
        .withColumn("child_column", explode_mask(children))
        .withColumn("parent_column", explode_mask(parents))
        .groupBy(*sides)
        .agg(F.sum("count").alias("shared_values"))
        .withColumns(
            {
                "child_values": distinct_count(*sides),
                "parent_values": distinct_count(*reversed(sides)),
            }
        )
        .filter(all_not_null(*sides))
        .select(*sides, "child_values", "parent_values", "shared_values")
        .withColumn("containment", safe_divide("shared_values", "child_values"))
        .withColumn("coverage", safe_divide("shared_values", "parent_values"))
    )


def _get_bit(mask: str, position: Column) -> Column:
    return F.bit_get(
        F.get(mask, integer_divide(position, _WORD_BITS).cast("int")),
        position % _WORD_BITS,
    )
