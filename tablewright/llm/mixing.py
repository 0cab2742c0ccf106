"""Weighted source mixing using hash-based sampling, without sorting documents.

Each document gets a deterministic sampling hash from its id. A source whose target exceeds its size is repeated for
as many full epochs as fit, and the remainder comes from the documents whose hash is below a threshold. The threshold
is found by building a histogram of sizes over the hash's leading bits, then refining only the bucket in which the
target is reached. Thresholds grow with the budget, so each mixture is a superset of those with smaller budgets.

    sizes = document_sizes(docs)
    mixed = Mixture.fit(sizes, weights, budgets=(0.1, 1.0)).sample(docs, budget=0.1)
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, column, make_struct
from tablewright.llm.frames import apply_text_udf, unpack_row_struct
from tablewright.llm.words import Words
from tablewright.operators.joins import lookup_join
from tablewright.workspace import materialize, materialize_with_metrics, release

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 12


def document_sizes(
    docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text"
) -> DataFrame:
    """Materialize a table of ``doc_id``, ``source`` and ``size`` (word count, 0 for null or empty text)."""
    word_count = apply_text_udf(
        lambda texts: pa.array(Words.of(texts).starts.sizes), "bigint", text
    )
    return materialize(
        docs.select(
            column(doc_id).alias("doc_id"),
            column(source).alias("source"),
            word_count.alias("size"),
        )
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for each source and budget.

    Null is treated as a regular source. Rows that share an id, including null, each count toward their source's size
    and are included or excluded together. Sources with zero size or no positive weight contribute no rows.
    """

    plan: DataFrame
    """One row per source ``key`` and ``budget``, with ``source_size``, ``target``, full ``epochs`` and ``threshold``."""
    budgets: tuple[float, ...]
    seed: int

    @classmethod
    def fit(
        cls,
        sizes: DataFrame,
        weights: DataFrame | Mapping[object, float],
        budgets: Sequence[float] = (1.0,),
        max_epochs: float = 3,
        seed: int = 0,
    ) -> "Mixture":
        """Compute sampling thresholds from ``sizes`` (``doc_id``, ``source``, ``size``), scanning it several times.

        ``weights`` maps sources to weights, or has the columns ``source`` and ``weight``. A budget is a multiple of
        the total size. Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
        to the other sources by weight. Each source's sampled size is within half a document of its target.
        """
        if isinstance(weights, Mapping):
            schema = f"source {sizes.schema['source'].dataType.simpleString()}, weight double"
            weights = sizes.sparkSession.createDataFrame(
                [(name, float(w)) for name, w in weights.items()], schema
            )
        budgets = tuple(dict.fromkeys(map(float, budgets)))
        hashed_docs = sizes.select(
            _null_safe_key("source"),
            _sample_hash("doc_id", seed),
            F.coalesce("size", F.lit(0)).alias("size"),
        )
        histogram = materialize(
            _histogram(hashed_docs, ["key"], _SAMPLE_HASH_BITS - _BUCKET_BITS)
        )
        sources, metrics = materialize_with_metrics(
            histogram.groupBy("key")
            .agg(F.sum("size").alias("source_size"))
            .join(
                weights.groupBy(_null_safe_key("source")).agg(
                    F.sum("weight").alias("weight")
                ),
                "key",
                "left",
            )
            .withColumn(
                "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
            ),
            total=F.sum("source_size"),
        )
        cap = F.col("source_size") * float(max_epochs)
        scales = [
            _solve_size_per_weight(sources, cap, budget * (metrics["total"] or 0))
            for budget in budgets
        ]
        targets = (
            make_struct(budget=F.lit(b), target=F.least(cap, F.col("weight") * x))
            for b, x in zip(budgets, scales)
        )
        rounded_target = F.round("target").cast("long")
        quotas = (
            sources.select("key", "source_size", F.inline(F.array(*targets)))
            .withColumn(
                "missing",
                F.coalesce(F.try_mod(rounded_target, "source_size"), F.lit(0)),
            )
            .withColumn(
                "epochs", F.expr("bigint(round(target)) div greatest(source_size, 1)")
            )
        )
        plan = materialize(
            quotas.join(
                _find_sampling_thresholds(hashed_docs, histogram, quotas),
                ["key", "budget"],
                "left",
            ).drop("missing")
        )
        release(histogram, sources)
        return cls(plan, budgets, seed)

    def annotate(
        self,
        docs: DataFrame,
        budget: float = 1.0,
        doc_id: str = "doc_id",
        source: str = "source",
    ) -> DataFrame:
        """Annotate each row with its source's ``source_size`` and ``target``, and the number of ``copies`` to sample."""
        if budget not in self.budgets:
            raise ValueError(f"the mixture was fitted for the budgets {self.budgets}")
        hashed_docs = docs.select(
            F.struct("*").alias("row"),
            _null_safe_key(source),
            _sample_hash(doc_id, self.seed),
        )
        joined = lookup_join(
            hashed_docs, self.plan.filter(F.col("budget") == budget), ["key"]
        )
        extra_copy = F.when(F.col("draw") < F.col("threshold"), 1).otherwise(0)
        new_cols = {
            "source_size": F.col("source_size"),
            "target": F.col("target"),
            "copies": F.col("epochs") + extra_copy,
        }
        return unpack_row_struct(
            joined,
            {name: F.coalesce(value, F.lit(0)) for name, value in new_cols.items()},
        )

    def sample(
        self,
        docs: DataFrame,
        budget: float = 1.0,
        doc_id: str = "doc_id",
        source: str = "source",
    ) -> DataFrame:
        """Return the sampled mixture, emitting each row of ``docs`` unchanged once per planned copy."""
        nested = docs.select(
            F.struct("*").alias("row"),
            column(doc_id).alias("doc_id"),
            column(source).alias("source"),
        )
        copies = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
        return (
            self.annotate(nested, budget)
            .select("row", F.explode(copies))
            .select("row.*")
        )


def _null_safe_key(source: ColumnOrName) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return make_struct(source=source).alias("key")


def _sample_hash(doc_id: ColumnOrName, seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), column(doc_id)), 64 - _SAMPLE_HASH_BITS
    ).alias("draw")


def _histogram(
    hashed_docs: DataFrame, group_cols: list[str], shift_bits: int
) -> DataFrame:
    return hashed_docs.groupBy(
        *group_cols, F.shiftright("draw", shift_bits).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("least"),
        F.max("draw").alias("greatest"),
    )


def _solve_size_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the size per unit of weight at which the capped targets sum to ``budget``, or all reach their caps."""
    scale = 0.0
    while True:
        is_capped = cap <= F.col("weight") * scale
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_scale = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return scale
        scale = next_scale


def _find_sampling_thresholds(
    hashed_docs: DataFrame, histogram: DataFrame, quotas: DataFrame
) -> DataFrame:
    """For each source and budget, find the hash ``threshold`` whose sampled size is closest to ``missing``."""
    quota_cols = ["key", "budget", "missing"]
    buckets = histogram.join(
        quotas.filter(F.col("missing") > 0).select(*quota_cols), "key"
    )
    window = Window.partitionBy("key", "budget").orderBy("bucket")
    for shift_bits in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        remaining = buckets.withColumn(
            "missing", F.col("missing") - F.sum("size").over(window) + F.col("size")
        )
        boundary, metrics = materialize_with_metrics(
            remaining.filter("missing >= 0 AND missing < size"),
            divisible=F.count_if(F.col("least") < F.col("greatest")),
        )
        if not metrics["divisible"]:
            break
        bucketed = hashed_docs.withColumn("bucket", F.shiftright("draw", shift_bits))
        boundary_docs = bucketed.join(
            boundary.select(*quota_cols, "bucket"), ["key", "bucket"]
        )
        buckets = _histogram(boundary_docs, quota_cols, shift_bits - _BUCKET_BITS)
    include_boundary = 2 * F.col("missing") >= F.col("size")
    return boundary.select(
        "key",
        "budget",
        (F.col("least") + include_boundary.cast("long")).alias("threshold"),
    )
