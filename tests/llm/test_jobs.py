"""End-to-end tests of the jobs and the pipeline on the sample tables."""

import zlib
from functools import partial
from itertools import accumulate

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

import corpus_pipeline
from plumbline.llm import jobs
from plumbline.llm.embedding_dedup import COSINE_GROUPS_SQL
from plumbline.llm.jaccard_join import JACCARD_GROUPS_SQL
from plumbline.llm.mixing import SOURCE_TARGETS_SQL
from plumbline.llm.tables import materialise_and_clean_shuffle
from plumbline.session import run_concurrently
from plumbline.sources.tables import read_with_file_schema
from tests.llm.corpora import encode_text, with_conflicting_columns, words_of
from tests.support import assert_same_rows, to_pandas

JOBS = [
    jobs.embedding_groups,
    jobs.stored_tokens,
    jobs.text_probabilities,
    jobs.source_mix,
    jobs.text_groups,
    jobs.toxicity_scores,
    jobs.packed_pieces,
    jobs.predicted_languages,
    jobs.quality_verdicts,
]


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    def run_job(job):
        return job(spark, sample_dir).toArrow()

    return dict(
        zip(JOBS, run_concurrently(spark, *[partial(run_job, job) for job in JOBS]))
    )


@pytest.fixture(scope="module")
def docs(sample_dir):
    documents, labels = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return documents.merge(labels, how="left").sort_values("doc_id")


@pytest.fixture(scope="module")
def result_of(results, docs):
    return lambda job: docs.merge(results[job].to_pandas())


def run_reference_sql(sql, **tables):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def get_fold_mask(df, fold, num_folds):
    return [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in df.doc_id
    ]


def test_duplicate_groups_match_brute_force_sql(results, docs, sample_dir):
    vectors = pd.read_parquet(f"{sample_dir}/embeddings.parquet")
    assert_same_rows(
        results[jobs.embedding_groups],
        run_reference_sql(COSINE_GROUPS_SQL, embeddings=vectors),
    )
    assert_same_rows(
        results[jobs.text_groups], run_reference_sql(JACCARD_GROUPS_SQL, documents=docs)
    )


def test_stored_tokens(result_of, docs, word_tokenizer):
    result = result_of(jobs.stored_tokens)
    token_ids = [[*encode_text(word_tokenizer, text), 2] for text in docs.text]
    assert list(result.ids_crc32) == list(map(checksum, token_ids))
    assert list(result.start + result.n_tokens) == list(accumulate(map(len, token_ids)))


def test_packed_pieces(result_of, docs, byte_tokenizer):
    result = result_of(jobs.packed_pieces)
    token_ids = {
        row.doc_id: [*encode_text(byte_tokenizer, row.text), 0]
        for row in docs.itertuples()
    }
    for row in result.itertuples():
        assert row.ids_crc32 == checksum(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
    assert result.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids[doc_id]) for doc_id in token_ids
    }
    sequence_lengths = result.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 1024 and sequence_lengths.mean() > 0.99 * 1024


def test_held_out_text_compresses_but_less_than_training_text(result_of, docs):
    result = result_of(jobs.text_probabilities)
    assert list(result.held_out) == get_fold_mask(docs, 2, 7)
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    totals = result.groupby("held_out")[["bits", "n_symbols"]].sum()
    train_bits_per_symbol, held_out_bits_per_symbol = totals.bits / totals.n_symbols
    assert train_bits_per_symbol < held_out_bits_per_symbol < 3


def test_source_mix(result_of, docs):
    result = result_of(jobs.source_mix)
    expected = (
        run_reference_sql(SOURCE_TARGETS_SQL, documents=docs)
        .to_pandas()
        .set_index("source")
    )
    assert list(result["size"]) == [len(words_of(text)) for text in docs.text]
    for column in ("source_size", "target"):
        assert list(result[column]) == approx(list(expected[column][result.source]))
    assert (result.taken == result["size"] * result.copies).all()
    assert ((result.copies - result.target / result.source_size).abs() < 1).all()
    assert result.taken.sum() == approx(result["size"].sum(), rel=0.1)


def test_detects_toxicity_on_held_out_rows(result_of, docs):
    result = result_of(jobs.toxicity_scores)
    assert list(result.held_out) == get_fold_mask(docs, 0, 5)
    positive_rates = result[result.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.05 and positive_rates[1] > 0.6


def test_identifies_languages_on_held_out_rows(result_of, docs):
    result = result_of(jobs.predicted_languages)
    assert list(result.held_out) == get_fold_mask(docs, 2, 4)
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.97


def test_classifies_quality_on_held_out_rows(result_of):
    result = result_of(jobs.quality_verdicts)
    assert result.kept[result.held_out & (result.quality == 1)].mean() > 0.95
    assert result.kept[result.quality == 0].mean() < 0.5


def test_each_stage_processes_previous_stage_output(spark, sample_dir, docs, odd_docs):
    stage_dfs = [
        with_conflicting_columns(read_with_file_schema(spark, sample_dir, "documents"))
    ]
    edge_case_df = odd_docs.withColumn("doc_id", odd_docs.doc_id % 1000 + 10**6)
    stage_dfs[0] = stage_dfs[0].unionByName(edge_case_df, allowMissingColumns=True)
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialise_and_clean_shuffle(stage(spark, stage_dfs[-1], sample_dir))
        )
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    _, non_toxic, identified, deduplicated, mixed, packed = map(to_pandas, stage_dfs)

    retention_rates = docs.doc_id.isin(non_toxic.doc_id).groupby(docs.toxic).mean()
    assert retention_rates[0] > 0.99 and retention_rates[1] < 0.3
    assert len(identified) > 0.97 * len(non_toxic)
    assert all(any(char.isalpha() for char in text) for text in identified.text)
    groups = run_reference_sql(
        JACCARD_GROUPS_SQL, documents=identified[identified.doc_id < 10**5]
    ).to_pandas()
    assert sorted(deduplicated.doc_id[deduplicated.doc_id < 10**5]) == sorted(
        groups.doc_id[groups.kept]
    )
    assert set(mixed.doc_id) < set(deduplicated.doc_id)
    assert sorted(packed.doc_id[packed.start == 0]) == sorted(mixed.doc_id)


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_with_file_schema(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
