import pytest
from pyspark.sql import SparkSession

from tablewright.llm.byte_bpe import Tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark: SparkSession) -> Tokenizer:
    return Tokenizer.load(spark)
