"""Tests for the built-in corpus jobs and the pipeline on sample, empty and edge-case tables."""

import hashlib
import random
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm import jobs
from tablewright.llm.corpus import SCHEMAS, load
from tablewright.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    apply_random_edits,
    generate_prose,
    add_conflicting_columns,
    write_corpus,
)
from tests.llm.test_repeats import brute_force_repeated_spans, strip_spans
from tests.support import assert_rows_equal, create_df, collect_tuples


@pytest.mark.parametrize(
    "job", ["judge_pages", "judge_quality", "mix_sources", "group_near_duplicates"]
)
def test_jobs_match_reference_sql(spark, sample_dir, job):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.sql(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
    expected = connection.sql(jobs.get_reference_sql(job))
    assert_rows_equal(
        getattr(jobs, job)(spark, sample_dir).select(expected.columns),
        expected.fetchall(),
    )


def test_repeated_passage_removal_matches_brute_force(spark, tiny_dir):
    ids, texts = zip(
        *collect_tuples(
            load(spark, tiny_dir, "documents").select(
                "doc_id", F.col("text").cast("binary")
            )
        )
    )
    expected = [
        (
            doc_id,
            len(text),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(strip_spans(text, spans)).hexdigest(),
        )
        for doc_id, text, spans in zip(
            ids, texts, brute_force_repeated_spans(texts, 200)
        )
    ]
    assert_rows_equal(jobs.cut_repeated_passages(spark, tiny_dir), expected)


def test_quality_rules_agree_with_unseen_labels(spark, sample_dir):
    labeled_df = jobs.judge_quality(spark, sample_dir).join(
        load(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        collect_tuples(
            labeled_df.filter("NOT base_failed")
            .groupBy("quality")
            .agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert keep_rates[0] < 0.03 and keep_rates[1] > 0.99


def test_grades_agree_with_held_out_labels(spark, large_dir, tmp_path):
    labels = load(spark, large_dir, "labels")
    labels.filter("doc_id % 4 != 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(Path(large_dir, "documents.parquet"))
    graded_df = jobs.grade_documents(spark, str(tmp_path)).join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    keep_rates_df = graded_df.groupBy(F.expr("quality * (2 - toxic)")).agg(
        F.avg(F.col("kept").cast("int"))
    )
    keep_rates = dict(collect_tuples(keep_rates_df))
    assert (
        keep_rates[jobs.JUNK] < 0.1
        and keep_rates[jobs.TOXIC] < 0.1
        and keep_rates[jobs.CLEAN] > 0.97
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.grade_documents,
        jobs.judge_pages,
        jobs.pack_documents,
        jobs.judge_quality,
        jobs.fingerprint_documents,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_produce_empty_results(spark, tmp_path, job):
    assert collect_tuples(job(spark, write_corpus(tmp_path))) == []


def test_pipeline_applies_every_stage(spark, tokenizer, tmp_path):
    rng = random.Random(1)
    clean_texts = [f"{generate_prose(rng, 120)} {index}" for index in range(8)]
    passage = generate_prose(rng, 60)
    # The low-quality text is prose that is deliberately corrupted for this test.
    junk_texts = [generate_prose(rng, 100).replace(" ", "### "), None]
    texts = [
        *clean_texts[:6],
        f"{clean_texts[6]} {passage}",
        f"{clean_texts[7]} {passage}",
        apply_random_edits(rng, clean_texts[0], 2),
        *junk_texts,
    ]
    rows = [
        (index, text, "en", "scarce" if index in (0, 7) else "ample", 0)
        for index, text in enumerate(texts)
    ]
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, documents=rows))
    actual = collect_tuples(
        tokenizer.decode(result).select("doc_id", "decoded", "round_trips")
    )
    assert all(
        text == clean_texts[doc_id].encode() and round_trips
        for doc_id, text, round_trips in actual
    )
    assert sorted(doc_id for doc_id, _, _ in actual if doc_id in (0, 7)) in (
        [0, 0, 7, 7, 7],
        [0, 0, 0, 7, 7],
    )
    assert len(actual) == 8


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    rng = random.Random(2)
    clean_row = (1000, generate_prose(rng, 30_000), None, None, None)
    rows = [
        (index or None, text, None, "a", None)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [clean_row]
    docs = add_conflicting_columns(
        create_df(spark, rows, SCHEMAS["documents"]),
        "kept",
        "n_words",
        "n_removed",
        "copies",
        "ids",
    )
    result = materialize(stage(spark, docs, ""))
    if name == "byte_bpe":
        assert collect_tuples(result.select("round_trips")) == [(True,)] * len(rows)
    else:
        assert result.dtypes == docs.dtypes
        assert clean_row in collect_tuples(result.select(docs.columns[:5]))
        assert_passthrough_columns_unchanged(result)
