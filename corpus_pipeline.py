"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every
stage except the last preserves its input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from plumbline.llm import jobs
from plumbline.llm.jaccard_join import drop_near_duplicates
from plumbline.llm.mixing import mix
from plumbline.llm.tables import materialise_and_clean_shuffle
from plumbline.llm.toxicity import ToxicityModel
from plumbline.sources.tables import read_with_file_schema


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on `labels`. Null text counts as empty."""
    return ToxicityModel.fit(
        docs, read_with_file_schema(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language clearly.

    The model is trained on the `lang` column. Rows with a null `lang` are classified as usual.
    """
    return jobs.fit_language_model(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates, repeated rows and rows with a null id.

    One row with the smallest id is kept from each duplicate group.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of the words."""
    return mix(docs, jobs.mix_targets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and return its chunks with ids and positions."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each stage's output as Parquet."""
    docs = read_with_file_schema(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
