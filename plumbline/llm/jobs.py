"""End-to-end jobs over the `documents`, `labels` and `embeddings` tables in a data directory.

Each job takes a Spark session and that directory. Jobs that train a model exclude one fold of the
documents from training and flag it as `held_out`, so results can be evaluated on unseen text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, monotonically_increasing_id

from plumbline.llm import mixing, packing, quality, token_files
from plumbline.llm.embedding_dedup import find_embedding_duplicates
from plumbline.llm.encoding import tokenizer_path
from plumbline.llm.jaccard_join import near_duplicates
from plumbline.llm.language_id import LanguageModel, read_vocabulary
from plumbline.llm.lm_scoring import score_documents
from plumbline.llm.sampling import in_fold
from plumbline.llm.tables import materialise_and_clean_shuffle
from plumbline.llm.toxicity import ToxicityModel
from plumbline.sources.tables import read_with_file_schema
from plumbline.sources.workspace import new_folder

# Vocabulary files used by the jobs, and each tokenizer's end-of-document token id.
STORAGE_TOKENIZER = "word_bpe_49k.json"
STORAGE_END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

SOURCE_WEIGHTS = (1, 2, 3)
MAX_PADDING_GAP = 8


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and duplicate group at cosine similarity >= 0.9."""
    return find_embedding_duplicates(
        read_with_file_schema(spark, data_dir, "embeddings")
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back with a checksum per document."""
    token_dir = out_dir or new_folder(spark, "tokens")
    tokenizer_file = tokenizer_path(STORAGE_TOKENIZER)
    token_files.write_tokens(
        _documents(spark, data_dir), token_dir, tokenizer_file, STORAGE_END_ID
    )
    tokenized_docs = token_files.read_tokens(spark, token_dir)
    return tokenized_docs.withColumn("ids_crc32", crc32("ids")).drop("ids")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and word unigram models of the corpus."""
    docs = _documents(spark, data_dir).select(
        "doc_id", "text", in_fold(2, 7).alias("held_out")
    )
    return score_documents(docs, docs.filter("NOT held_out")).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document when source weights cycle through 1, 2, 3."""
    docs = _documents(spark, data_dir)
    mix_plan = mixing.with_copy_counts(docs, mix_targets(docs)).select(
        monotonically_increasing_id().alias("row_no"),
        "doc_id",
        mixing.word_count().alias("size"),
        "source_size",
        "target",
        "copies",
    )
    mix_plan = materialise_and_clean_shuffle(mix_plan)
    sampled_word_counts = (
        mixing.replicate_rows(mix_plan)
        .groupBy("row_no")
        .agg(F.sum("size").alias("taken"))
    )
    plan_with_counts = mix_plan.join(sampled_word_counts, "row_no", "left").fillna(
        {"taken": 0}
    )
    return plan_with_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 75% Jaccard similarity of five-word shingles."""
    return near_duplicates(_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier and return each document's probability of being toxic."""
    docs = _documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = ToxicityModel.fit(
        docs, read_with_file_schema(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(_documents(spark, data_dir)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy_no",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone, with a confidence score."""
    docs = _documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity against text labelled high quality, and flag documents within threshold."""
    docs = _documents(spark, data_dir)
    held_out = in_fold(0, 5)
    trusted_labels = read_with_file_schema(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~held_out
    )
    scored_docs = quality.with_quality(
        docs, quality.fit_trusted_model(docs, trusted_labels)
    )
    return scored_docs.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang",
        "n_tokens",
        "perplexity",
        "threshold",
        "kept",
    )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model on `docs` using the multilingual vocabulary."""
    return LanguageModel.fit(docs, read_vocabulary(tokenizer_path(LANGUAGE_VOCABULARY)))


def mix_targets(docs: DataFrame) -> DataFrame:
    """Compute per-source targets that preserve the corpus size, with upsampling capped at 3x."""
    return mixing.source_targets(docs, mixing.cycled_weights(SOURCE_WEIGHTS))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack plain documents into sequences, with loss on all tokens and splits allowed anywhere."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER)
    return packing.pack_examples(
        docs, tokenizer_file, PACKING_END_ID, max_gap=MAX_PADDING_GAP
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_file_schema(spark, data_dir, "documents")
