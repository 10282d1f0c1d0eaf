"""Finding benchmark passages in documents by shared word runs, with SimHash fingerprints as a filter.

A document window as long as an item can only be similar to it if they share a run of five
words, so windows are cut where a document has a run of the item; this join proposes all pairs. Each window gets a
64-bit SimHash fingerprint. An index over the eight bytes of the items' fingerprints, with all
values within two bits of each byte, keeps every proposed window whose fingerprint is within 23 bits of
the item's: among eight bytes that differ in at most 23 bits, one differs in at most two.
Their similarity is then computed exactly from all word runs, weighted by how often they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popsift.llm.documents import read_documents, small_side
from popsift.session import cut_lineage

RUN = 5  # words
RADIUS = 23
LANES = 0x0001000100010001


def _with_runs(texts: DataFrame, *kept: str | Column) -> DataFrame:
    """Adds ``runs``: a hash of every five consecutive words, in lower case and without punctuation.

    The words of a shorter text are its only run.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    places = F.when(F.size("words") >= RUN, F.sequence(F.lit(0), F.size("words") - RUN))
    return (texts.select(*kept, words.alias("words"))
            .withColumn("runs", F.coalesce(F.transform(places, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(RUN)])),
                                           F.when(F.size("words") > 0, F.array(F.xxhash64(F.size("words"), "words")))))
            .drop("words"))


def simhash(runs: Column) -> Column:
    """64-bit SimHash of an array of hashes: each bit is the majority among them.

    Bit counts are kept four to a number, 16 bits each, which suffices for 65,535 hashes.
    """
    zeros = F.array(*[F.lit(0).cast("long")] * 16)
    shifts = F.array(*[F.lit(k) for k in range(16)])
    counts = F.aggregate(runs, zeros, lambda sums, run: F.zip_with(
        sums, shifts, lambda n, k: n + F.call_function("shiftrightunsigned", run, k).bitwiseAND(F.lit(LANES))))
    # Bits k, k + 16, k + 32 and k + 48 are counted in number k.
    lanes = F.array(*[F.lit(k) for k in range(4)])
    return F.aggregate(F.zip_with(counts, shifts, lambda n, k: F.aggregate(
        lanes, F.lit(0).cast("long"), lambda bits, lane: bits.bitwiseOR(F.call_function(
            "shiftleft", (F.call_function("shiftrightunsigned", n, lane * 16).bitwiseAND(F.lit(0xFFFF)) * 2 > F.size(runs)).cast("long"),
            lane * 16 + k)))), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def _byte(fingerprint: Column, place: Column) -> Column:
    return F.call_function("shiftrightunsigned", fingerprint, place * 8).bitwiseAND(F.lit(0xFF)).cast("int")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Windows of documents that are at least ``least`` similar to a benchmark item.

    Returns ``doc_id, text_key`` (a hash of the text), ``item_id, first_word, similarity``: the most
    similar window for each document text and item. Similarity is the weighted Jaccard similarity of
    five-word runs. An item of fewer than five words matches only documents of the same words. Texts without words match nothing.
    A document shorter than an item is compared as a whole.
    """
    items = cut_lineage(_with_runs(benchmark, "item_id").where(F.col("runs").isNotNull())
                        .withColumns({"item_runs": F.size("runs"), "item_fingerprint": simhash(F.col("runs"))}))
    item_runs = items.select("item_id", "item_runs", F.posexplode("runs").alias("offset", "run"))
    first = F.greatest(F.lit(0), F.least(F.col("place") - F.col("offset"), F.size("runs") - F.col("item_runs")))
    windows = (_with_runs(docs, "doc_id", F.xxhash64("text").alias("text_key"))
               # The outer form spares a filter that would compute all runs twice; the join drops its nulls.
               .select("*", F.posexplode_outer("runs").alias("place", "run"))
               .join(small_side(item_runs), "run")
               .withColumn("first_word", first)
               .select("doc_id", "text_key", "item_id", "first_word",
                       F.slice("runs", F.col("first_word") + 1, F.col("item_runs")).alias("window"))
               .dropDuplicates(["doc_id", "text_key", "item_id", "first_word"])
               .withColumn("fingerprint", simhash(F.col("window"))))

    places = F.explode(F.sequence(F.lit(0), F.lit(7)))
    near = F.filter(F.sequence(F.lit(0), F.lit(255)), lambda v: F.bit_count(v.bitwiseXOR(F.col("own"))) <= RADIUS // 8)
    index = (items.select("item_id", "item_runs", "item_fingerprint")
             .select("*", places.alias("byte"))
             .withColumn("own", _byte(F.col("item_fingerprint"), F.col("byte")))
             .withColumn("value", F.explode(near)).drop("own"))
    key = ["doc_id", "text_key", "item_id", "first_word"]
    close = (windows.select("*", places.alias("byte")).withColumn("value", _byte(F.col("fingerprint"), F.col("byte")))
             .join(small_side(index), ["item_id", "byte", "value"])
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
             .dropDuplicates(key))

    weights = item_runs.groupBy("item_id", "run").agg(F.count("*").alias("item_times"))
    shared = (close.select(*key, "item_runs", F.size("window").alias("size"), F.explode("window").alias("run"))
              .groupBy(*key, "item_runs", "size", "run").agg(F.count("*").alias("times"))
              .join(small_side(weights), ["item_id", "run"])
              .groupBy(*key, "item_runs", "size").agg(F.sum(F.least("times", "item_times")).alias("shared")))
    similarity = F.col("shared") / (F.col("size") + F.col("item_runs") - F.col("shared"))
    return (shared.withColumn("similarity", similarity).where(F.col("similarity") >= least)
            .groupBy("doc_id", "text_key", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("minus_first"))).alias("best"))
            .select("doc_id", "text_key", "item_id", (-F.col("best.minus_first")).alias("first_word"), "best.similarity"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged. Equal texts share their fate, whatever their ids."""
    found = benchmark_passages(docs, benchmark).select(F.col("text_key").alias("found_key")).distinct()
    return (docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("key"))
            .join(found, F.col("key") == F.col("found_key"), "left_anti").select("doc.*"))


def leaked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the whole document table."""
    return (benchmark_passages(read_documents(spark, base_dir), read_documents(spark, base_dir, "benchmark"))
            .drop("text_key"))
