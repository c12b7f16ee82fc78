"""From raw documents to token ids: quality rules, line and document deduplication, mixing, encoding.

Each stage is a function of (spark, documents, tables_dir).  Its result is
written as Parquet and read again as the documents of the next stage, so a
stage that fails can be run again from the last table written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.byte_bpe import encode_documents
from tallyspark.llm.near_duplicates import keep_one_of_each
from tallyspark.llm.quality_rules import keep_good_documents
from tallyspark.llm.repeated_lines import remove_repeated_lines
from tallyspark.llm.tables import read_table
from tallyspark.llm.token_mixing import MAX_EPOCHS, TARGET_SHARE, WEIGHTS, count_words, form_language_source, mix
from tallyspark.session import materialize


def quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and the rules learned from the table of labels."""
    return keep_good_documents(documents, read_table(spark, tables_dir, "labels"))


def lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that occur earlier; those that have no words left are dropped."""
    left = remove_repeated_lines(documents).where(count_words() > 0)
    return left.withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(documents)


def mixture(
    spark: SparkSession, documents: DataFrame, tables_dir: str, share: float = TARGET_SHARE, epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Documents chosen so that forms, languages and sources have their target weights.

    The mix has `share` times the words of the documents it is made of.  To
    reach its weight, a small group may come up to `epochs` times.
    """
    chosen = mix(documents, form_language_source(), WEIGHTS, target_share=share, max_epochs=epochs)
    return chosen.select("row.*")


def tokens(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the token ids of their texts."""
    return encode_documents(documents)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return documents
