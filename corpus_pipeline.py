"""From raw documents to token ids: filter, deduplicate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``. Its output is materialized as Parquet on shared storage and read back as
the next stage's ``docs``, so losing an executor recomputes at most part of one stage. Every stage except the last
preserves its input columns, and every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import make_struct
from tablewright.llm.byte_bpe import Tokenizer
from tablewright.llm.corpus import load_documents
from tablewright.llm.jobs import cyclic_weights
from tablewright.llm.mixing import Mixture, document_sizes
from tablewright.llm.prefix_join import drop_near_duplicates
from tablewright.llm.repeats import remove_repeats
from tablewright.llm.weak_rules import LabelModel, with_text_metrics
from tablewright.session import build_session
from tablewright.workspace import materialize, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the weighted quality rules. Null and empty texts are dropped; duplicate rows get the same label."""
    metrics_df = with_text_metrics(docs.select("text", F.struct("*").alias("row")))
    return LabelModel.fit(metrics_df).judge(metrics_df).filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and keep the lowest id in each near-duplicate group. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and drop documents that become empty.

    All copies are removed, including those in duplicate rows. Texts without repeats, including nulls, are unchanged.
    """
    packed_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    is_modified = F.col("n_removed") > 0
    kept_text = F.col("kept_text")
    fields = {name: F.col("row")[name] for name in docs.columns}
    fields["text"] = F.when(is_modified, kept_text).otherwise(F.col("text"))
    fields["n_chars"] = F.when(is_modified, F.length(kept_text)).otherwise(
        fields["n_chars"]
    )
    # Drop emptied documents with a generator; a filter would make Spark evaluate the removal twice per text.
    return remove_repeats(packed_df).select(
        F.inline(
            F.when(~is_modified | (kept_text != ""), F.array(make_struct(**fields)))
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample so each source's share of words matches its weight. Null counts as a source."""
    sizes_df = document_sizes(docs)
    mixture = Mixture.fit(sizes_df, cyclic_weights(sizes_df))
    release(sizes_df)
    return mixture.sample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed token ``ids`` (empty for null text) and flag whether decoding round-trips."""
    encoded_df = Tokenizer.load(spark).encode(docs, with_decoded=True)
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "ids", round_trips.alias("round_trips")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
