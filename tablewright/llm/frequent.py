"""Hot key detection for hashes too frequent to shuffle to a single task. Affects performance only, not results."""

from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import Ragged
from tablewright.llm.frames import apply_text_udf

_SAMPLE_FRACTION = 1 / 64
_MIN_SAMPLE_COUNT = 8
_MAX_HASHES = 1 << 20


def broadcast_frequent_hashes(
    docs: DataFrame, text: str, hash_func: Callable[[Ragged], Ragged]
) -> Broadcast:
    """Broadcast the most frequent hashes in a sample of the texts, as a Series of estimated counts indexed by hash.

    The Series holds at most ``_MAX_HASHES`` hashes, each guaranteed to occur multiple times. It is identical across
    tasks and retries, so it is safe to use for partitioning.
    """

    def compute_hash_lists(texts: Ragged) -> pa.Array:
        return hash_func(texts).to_lists()

    hashes = F.explode(apply_text_udf(compute_hash_lists, "array<bigint>", text))
    sample = docs.sample(_SAMPLE_FRACTION, seed=1).select(hashes.alias("hash"))
    counts = sample.groupBy("hash").count().where(F.col("count") >= _MIN_SAMPLE_COUNT)
    top_hashes = counts.orderBy(F.desc("count"), "hash").limit(_MAX_HASHES).toArrow()
    estimated_counts = pd.Series(
        top_hashes["count"].to_numpy() / _SAMPLE_FRACTION,
        index=top_hashes["hash"].to_numpy(),
    )
    return docs.sparkSession.sparkContext.broadcast(estimated_counts)
