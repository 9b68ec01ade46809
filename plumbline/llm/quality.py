"""A quality classifier that rejects text with high perplexity under a model of trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plumbline.llm.kneser_ney import KneserNeyModel, count_windows
from plumbline.llm.tables import materialise_and_clean_shuffle, with_lookup_columns
from plumbline.llm.text import text_or_empty
from plumbline.llm.weights import Corpus
from plumbline.operators.joins import lookup_join
from plumbline.operators.ordering import running_totals
from plumbline.sources.workspace import scratch_area


def fit_trusted_model(
    docs: DataFrame, trusted_ids: DataFrame, order: int = 3
) -> KneserNeyModel:
    """Fit a Kneser-Ney model on the full text of all trusted documents. Null ids are skipped.

    Texts are deduplicated first so that duplicates do not distort the counts.
    """
    with scratch_area(docs.sparkSession) as scratch_dir:
        # Delete the materialised texts once they are counted, to free space for the model.
        with scratch_area(docs.sparkSession) as text_dir:
            counts = count_windows(
                _select_trusted_texts(docs, trusted_ids, text_dir), order, scratch_dir
            )
        return KneserNeyModel.estimate(counts, scratch_dir)


def with_quality(
    docs: DataFrame, model: KneserNeyModel, quantile: float = 0.9
) -> DataFrame:
    """Add or replace the `n_tokens`, `perplexity`, `threshold` and `kept` columns.

    Each language's threshold is the exact `quantile` of perplexity, without interpolation, over all
    its non-blank rows, including duplicates. A null language forms its own group. Rows at or below
    the threshold are marked as kept. Null or blank texts are scored but never kept.
    """
    corpus = Corpus(docs)
    scored = corpus.with_measures(model.measure(corpus))
    has_words = col("n_tokens") > 1
    counts = materialise_and_clean_shuffle(
        scored.filter(has_words).groupBy("lang", "perplexity").count()
    )
    thresholds = (
        running_totals(counts, ["lang"], "perplexity", ["count"])
        .filter(col("count_upto") / col("count_total") >= quantile)
        .groupBy("lang")
        .agg(F.min("perplexity").alias("threshold"))
    )
    passes_filter = has_words & (col("perplexity") <= col("threshold"))
    return with_lookup_columns(scored, thresholds, "lang").withColumn(
        "kept", passes_filter
    )


def _select_trusted_texts(
    docs: DataFrame, trusted_ids: DataFrame, scratch_dir: str
) -> DataFrame:
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    ids = trusted_ids.select("doc_id").dropna().distinct()
    with scratch_area(docs.sparkSession) as join_dir:
        trusted_texts = lookup_join(texts, ids, ["doc_id"], area=join_dir).select(
            "text"
        )
        return materialise_and_clean_shuffle(
            materialise_and_clean_shuffle(trusted_texts, join_dir).distinct(),
            scratch_dir,
        )
