"""Z-order clustering, so that filters on any of several columns can skip most of a table's files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import column
from tablewright.operators.search import Cuts

_BITS_PER_COLUMN = 10


def repartition_by_z_order(
    df: DataFrame, by: Sequence[str], tiebreak: str, num_partitions: int
) -> DataFrame:
    """Repartition into ``num_partitions`` similarly sized partitions, each with a narrow range of every ``by`` column.

    Up to six numeric or temporal columns are each split into quantile bins, with nulls in the first bin, and rows
    are sorted by the interleaved bits of their bin indexes. ``tiebreak`` splits a skewed Z-value across partitions.
    """
    if not 0 < len(by) * _BITS_PER_COLUMN < 64:
        raise ValueError("a table can be ordered by one to six columns")
    bin_cols = [f"_cell{index}" for index in range(len(by))]
    binned_df = df
    for name, bin_col in zip(by, bin_cols):
        binned_df = Cuts.at_quantiles(df, name, 1 << _BITS_PER_COLUMN).locate(
            binned_df, column(name), bin_col
        )
    bits = (
        F.bit_get(bin_col, F.lit(bit)).cast("long")
        for bit in range(_BITS_PER_COLUMN)
        for bin_col in bin_cols
    )
    binned_df = binned_df.withColumn(
        "_z", sum(F.shiftleft(bit, position) for position, bit in enumerate(bits))
    ).drop(*bin_cols)
    return (
        binned_df.repartitionByRange(num_partitions, "_z", column(tiebreak))
        .sortWithinPartitions("_z")
        .drop("_z")
    )
