"""Locating each row among sorted values, by a binary search that runs in generated code."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tablewright.functions.columns import ColumnOrName, column, evaluate_once
from tablewright.functions.json_values import to_json_with_nulls
from tablewright.sources.formats import TIMESTAMP_FORMAT_OPTIONS


def binary_search(
    df: DataFrame, name: str, size: int, passes: Callable[[Column, int], Column]
) -> DataFrame:
    """Add ``name``: how many of at most ``size`` sorted values each row has passed.

    ``passes(found, step)`` says whether a row that has passed ``found`` values also passes ``step`` more. It must
    not be true beyond the last value.
    """
    found = F.col(name)
    df = df.withColumn(name, F.lit(0))
    for power in reversed(range(size.bit_length())):
        df = df.withColumn(
            name,
            F.when(passes(found, 1 << power), found + (1 << power)).otherwise(found),
        )
    return df.withColumn(name, evaluate_once(found))


@dataclass(frozen=True)
class Cuts:
    """A short sorted list of values that divides a range into cells.

    The values are held as JSON texts, which keeps Python's types and time zone out of the way. They enter a plan
    as literals, so every task and every retry sees the same cuts.
    """

    texts: tuple[str, ...]
    data_type: DataType

    @classmethod
    def collect(cls, df: DataFrame, aggregate: Column) -> "Cuts":
        """The cuts that an aggregate over ``df`` yields as an array of bounded length."""
        found = df.agg(F.sort_array(aggregate).alias("cuts"))
        (bracketed,) = found.select(
            F.transform("cuts", lambda cut: to_json_with_nulls(F.array(cut)))
        ).first()
        data_type = found.schema["cuts"].dataType.toNullable().elementType
        return cls(tuple(text[1:-1] for text in bracketed or ()), data_type)

    @classmethod
    def at_quantiles(cls, df: DataFrame, value: ColumnOrName, cells: int) -> "Cuts":
        """The cuts between so many ``cells`` with about equally many rows. A frequent value is listed repeatedly."""
        steps = F.from_json(
            F.lit(json.dumps([step / cells for step in range(1, cells)])),
            "array<double>",
        )
        return cls.collect(df, F.percentile_approx(column(value), steps))

    def __len__(self) -> int:
        return len(self.texts)

    @property
    def has_repeats(self) -> bool:
        return len(set(self.texts)) < len(self)

    def distinct(self) -> "Cuts":
        return Cuts(tuple(dict.fromkeys(self.texts)), self.data_type)

    def locate(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add ``name``: the cell of ``value``, which is the number of cuts at or below it."""

        def passes(found: Column, step: int) -> Column:
            # A step lists only the cuts that it can land on, so that the plan holds each cut once.
            reachable = f"[{','.join(self.texts[step - 1 :: 2 * step])}]"
            cuts = F.from_json(
                F.lit(reachable), ArrayType(self.data_type), TIMESTAMP_FORMAT_OPTIONS
            )
            return F.get(cuts, F.shiftright(found, step.bit_length())) <= F.col(
                "_probe"
            )

        return binary_search(
            df.withColumn("_probe", value), name, len(self), passes
        ).drop("_probe")
