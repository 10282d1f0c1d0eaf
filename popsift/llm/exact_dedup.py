"""Exact deduplication by a tree merge of sorted digest runs.

Every document is reduced to the SHA-256 of its text without white space. Documents
are dealt into ``fan_in ** levels`` runs. In each round, runs that differ in one
digit of their number exchange slices of the digest range and merge them, so a run
holds each digest once, with the best document so far and the number of copies. After
the last round a digest is in exactly one run, and that run's document is the one that
stays. A group of copies therefore never meets in one task: at every level at most
``fan_in`` entries per digest are merged, whatever the group's size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popsift.llm.documents import BLANKS, read_documents
from popsift.session import cut_lineage


def _merge(runs: DataFrame) -> DataFrame:
    """One entry per run and digest: the longest text, then the smallest id, and all copies counted.

    The digest is a full SHA-256, and entries only merge when their texts' lengths without
    white space agree as well.
    """
    return (runs.groupBy("run", "digest", "n_solid")
            .agg(F.max("best").alias("best"), F.sum("copies").alias("copies")))


def exact_duplicates(docs: DataFrame, fan_in: int = 8, levels: int | None = None) -> DataFrame:
    """Every document with the one of its group of equal texts that stays.

    Texts are equal when they agree after white space is deleted; a null text counts as
    empty. The row with the most characters stays, then the smallest ``doc_id`` (a null id
    comes last); of rows that repeat both, one stays. Other columns are ignored. Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``; an empty table gives no rows.
    ``levels`` defaults to as many rounds as the session's shuffle partitions call for.
    """
    spark = docs.sparkSession
    if levels is None:
        levels = max(1, math.ceil(math.log(int(spark.conf.get("spark.sql.shuffle.partitions")), fan_in)))
    text = F.coalesce(F.col("text"), F.lit(""))
    solid = F.regexp_replace(text, BLANKS + "+", "")
    rows = cut_lineage(
        docs.select("doc_id", F.length(text).alias("n_chars"), solid.alias("solid"))
        .select("doc_id", "n_chars", F.length("solid").alias("n_solid"), F.unhex(F.sha2("solid", 256)).alias("digest"),
                F.monotonically_increasing_id().alias("row")))
    rows = rows.withColumn("run", F.pmod(F.xxhash64("row"), F.lit(fan_in ** levels)))

    best = F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"), (-F.col("row")).alias("minus_row"))
    own = _merge(rows.select("run", "digest", "n_solid", best.alias("best"), F.lit(1).cast("long").alias("copies")))
    merged = own
    for level in range(levels):
        place = fan_in ** level
        run_digit = F.floor(F.col("run") / place) % fan_in
        digest_digit = F.floor(F.pmod(F.xxhash64("digest"), F.lit(fan_in ** levels)) / place) % fan_in
        merged = _merge(merged.withColumn("run", F.col("run") + (digest_digit - run_digit) * place))

    # The answers go back to the first runs, so that a large group's copies stay spread over them.
    answers = own.select("run", "digest", "n_solid").join(merged.drop("run"), ["digest", "n_solid"])
    return (rows.join(answers, ["run", "digest", "n_solid"])
            .select("doc_id", (-F.col("best.minus_id")).alias("keep_id"), F.col("copies").alias("group_size"),
                    (F.col("best.minus_row") == -F.col("row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def documents_without_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates over the whole document table."""
    return exact_duplicates(read_documents(spark, base_dir))
