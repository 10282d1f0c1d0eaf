"""From raw documents to token shards: quality, near duplicates, benchmark passages, source mix, tokens.

Every stage takes the documents its predecessor kept and returns documents with the same
columns; the last one writes token shards and returns where each document went.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from popsift.llm import benchmark_filter, quality_grade, shingle_join, source_mix, training_order
from popsift.llm.documents import read_documents
from popsift.session import fresh_path


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that the quality model rejects."""
    return quality_grade.select_good(docs, read_documents(spark, base_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return shingle_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return benchmark_filter.without_benchmark(docs, read_documents(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Takes words of each source up to its target."""
    return source_mix.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Writes token shards in training order."""
    return training_order.write_token_shards(docs, fresh_path(spark, "token-shards"), training_order.default_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the document table; each result is written as Parquet and read again."""
    docs = read_documents(spark, base_dir)
    folder = fresh_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
