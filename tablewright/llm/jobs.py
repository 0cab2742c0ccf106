"""Predefined jobs that apply the corpus operators to the tables in a directory.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. For output columns that can be expressed in plain SQL,
``sql/<job>.sql`` provides a DuckDB reference query that the tests compare the job against.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.byte_bpe import Tokenizer
from tablewright.llm.corpus import load, load_documents
from tablewright.llm.fingerprints import MinHasher
from tablewright.llm.mixing import Mixture, document_sizes
from tablewright.llm.ordinal_classifier import OrdinalClassifier
from tablewright.llm.packing import Packer
from tablewright.llm.prefix_join import near_duplicate_components
from tablewright.llm.repeats import remove_repeats
from tablewright.llm.url_trust import (
    ALLOW,
    BLOCK,
    extract_host_links,
    classify_urls,
    create_rule_table,
)
from tablewright.llm.weak_rules import TEXT_METRICS, LabelModel, with_text_metrics
from tablewright.operators.ordered import SlicedWindow, running_count
from tablewright.workspace import materialize, new_shared_path

URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)
JUNK, TOXIC, CLEAN = 0, 1, 2


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labels (junk, well-formed but toxic, clean) and flag likely clean documents as kept."""
    docs = load_documents(spark, data_dir)
    quality, toxic = F.col("quality"), F.col("toxic")
    grade = (
        F.when(quality == 0, JUNK)
        .when(toxic == 1, TOXIC)
        .when((quality == 1) & (toxic == 0), CLEAN)
    )
    model = OrdinalClassifier.fit(
        docs, load(spark, data_dir, "labels").withColumn("grade", grade)
    )
    return model.grade(docs, min_grade=CLEAN).select(
        "doc_id", "expected_grade", "tail_probability", "kept"
    )


def judge_pages(
    spark: SparkSession, data_dir: str, more_links: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the URL rules, falling back to the host link graph.

    ``more_links`` supplies ``source`` and ``target`` host pairs in addition to those extracted from the pages.
    """
    pages = load(spark, data_dir, "pages")
    links = (
        extract_host_links(pages)
        if more_links is None
        else extract_host_links(pages).unionByName(more_links)
    )
    return classify_urls(
        pages.select("page_id", "url"), create_rule_table(spark, URL_RULES), links
    ).drop("url")


def pack_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tokenize the documents, pack them into 2,048-token sequences and write them to the new directory ``output``."""
    return Packer(Tokenizer.load(spark)).write(
        load_documents(spark, data_dir), output or new_shared_path(spark, "packed")
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and flag high-quality documents using rules weighted by their estimated accuracy."""
    metrics = materialize(
        with_text_metrics(load_documents(spark, data_dir)).select(
            "doc_id", *TEXT_METRICS
        )
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    predictions = LabelModel.fit(metrics).judge(metrics)
    return predictions.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mixture weighted by :func:`cyclic_weights`."""
    sizes = document_sizes(load_documents(spark, data_dir))
    annotated = Mixture.fit(sizes, cyclic_weights(sizes)).annotate(sizes)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return annotated.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the repeating weights 1, 2, 3 to the sources in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    window = SlicedWindow.fit(sources, [], [F.col("source").isNull(), "source"])
    return window.scan(sources, place=running_count()).select(
        "source", ((F.col("place") - 1) % 3 + 1).alias("weight")
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-byte MinHash fingerprint for each document."""
    return (
        MinHasher()
        .add_fingerprints(load_documents(spark, data_dir))
        .select("doc_id", "fingerprint")
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte substrings and summarize the removed and retained text per document."""
    return remove_repeats(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.array_size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return near_duplicate_components(load_documents(spark, data_dir))


def tokenize_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through the tokenizer and return digests of the token ids and decoded text."""
    encoded = Tokenizer.load(spark).encode(
        load_documents(spark, data_dir), with_decoded=True
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def get_reference_sql(job: str) -> str:
    """Return the DuckDB reference query for the job's output columns that can be expressed in SQL."""
    return (files(__package__) / "sql" / f"{job}.sql").read_text(encoding="utf-8")
