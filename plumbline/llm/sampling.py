"""Hash-based sampling of training rows, deterministic across reruns and task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from plumbline.llm.tables import materialise_and_clean_shuffle
from plumbline.llm.text import text_or_empty
from plumbline.operators.joins import lookup_join


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`. False for null ids."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def sample_by_lowest_hash(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Return the `size` rows with the lowest 64-bit `hash_col`. Scans the input twice.

    Hashes well above the expected cutoff are filtered out first to keep the top-k task small.
    """
    fraction = min((2 * size + 100) / max(df.count(), 1), 1)
    return (
        df.filter(hash_col <= (fraction - 0.5) * 2.0**64).orderBy(hash_col).limit(size)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_ids: int, scratch_dir: str
) -> DataFrame:
    """Materialise distinct (text, label) rows for up to `max_ids` ids in `labels` (doc_id, label).

    Null ids and null labels are skipped. If an id or a text has multiple labels, the maximum is
    used.
    """
    valid_labels = labels.filter("label IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = sample_by_lowest_hash(
        materialise_and_clean_shuffle(labels_by_id, scratch_dir),
        xxhash64("doc_id"),
        max_ids,
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample = lookup_join(texts, sampled_labels, ["doc_id"], area=scratch_dir)
    return materialise_and_clean_shuffle(
        sample.groupBy("text").agg(F.max("label").alias("label")), scratch_dir
    )
