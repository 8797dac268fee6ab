"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` is the input table directory. All stages but the last preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from rollbook.llm import bpe, decontamination, line_dedup, quality, simhash
from rollbook.llm.tokenizing import vocabulary_path
from rollbook.sources.tables import read_table
from rollbook.storage.scratch import stores_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or those learned from the `labels` table."""
    rules = quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, rules)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents, keeping each in one document."""
    return line_dedup.drop_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the `benchmark` table."""
    return decontamination.drop_leaking_documents(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens`, `ids` and the decoded `text`."""
    vocabulary = bpe.Vocabulary.from_ranks(vocabulary_path(bpe.MULTILINGUAL_RANKS))
    return bpe.encode_documents(docs, vocabulary, decoded=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table.

    Each stage's output is materialized as Parquet in the shared checkpoint directory and released
    as soon as the next stage's output is written.
    """

    @stores_result
    def run_stages(stages: list) -> DataFrame:
        *upstream, (_, stage) = stages
        docs = (
            run_stages(upstream) if upstream else read_table(spark, sf_dir, "documents")
        )
        return stage(spark, docs, sf_dir)

    return run_stages(STAGES)
