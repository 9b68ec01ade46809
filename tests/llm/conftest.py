"""Small corpus fixtures for the corpus operator tests."""

import pytest

from plumbline.llm import jobs
from plumbline.llm.encoding import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture
def one_row_many_times(spark):
    """800 identical rows with a null ID in 8 partitions. Disables AQE coalescing during the test."""
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    df = spark.range(800, numPartitions=8)
    yield df.selectExpr("bigint(NULL) AS doc_id", "'the same text' AS text")
    spark.conf.unset(coalesce_conf_key)


@pytest.fixture(scope="session")
def word_tokenizer():
    return tokenizer_path(jobs.STORAGE_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer():
    return tokenizer_path(jobs.PACKING_TOKENIZER)
