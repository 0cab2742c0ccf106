"""Small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.corpus import SCHEMAS
from tests.support import create_arrow_table, create_df

PASSTHROUGH_COLUMNS = (
    "row",
    "key",
    "draw",
    "origin",
    "_origin",
    "_record",
    "_salt",
    "_other_id",
    "odd.`name",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a\x00b \x00 \x00\x00",
    "Ärger ärger no-break em\x1cfield\x85next",
    "漢字だけの文。句読点、それだけ。" * 30,
    "🙂🙃" * 90,
    "it's  we'll\n\n they've <|endoftext|> 12345 ...  ",
    "x" * 700,
    "ab " * 300,
]


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = reference_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate random sentences from pseudowords and common stop words."""

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "with"])
        stem = "".join(
            rng.choices(
                ["ba", "ne", "ri", "to", "lu", "sha", "ve", "mo", "ki"],
                k=rng.randint(2, 4),
            )
        )
        return stem + rng.choices(["", ",", ".", ".\n"], [80, 6, 10, 4])[0]

    return " ".join(generate_word() for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(1000)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Create a multi-partition DataFrame of documents. IDs default to each text's index."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return create_df(spark, rows, "doc_id bigint, text string").repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add ``names`` and the passthrough columns to ``df``, each with its own name as a literal value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*names, *PASSTHROUGH_COLUMNS)}
    )


def assert_passthrough_columns_unchanged(df: DataFrame) -> None:
    table = df.toArrow()
    assert len(set(map(str.lower, table.column_names))) == table.num_columns
    assert all(set(table[name].to_pylist()) == {name} for name in PASSTHROUGH_COLUMNS)


def write_corpus(output_dir: Path, **rows_by_table: list) -> str:
    for table, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(table, []), schema),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)
