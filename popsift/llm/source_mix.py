"""Mixing text sources to target weights by packed blocks and pseudorandom index permutations.

The words of each source are packed into blocks of fixed length. Output shards of fixed
size draw how many blocks each source gives (a stratified multinomial draw, so that a
source's total stays within a few blocks of its target). A source's draws are numbered
through all shards, and a pseudorandom permutation maps each number to a block, one full
pass over the source after another. Blocks and draws are then joined by index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popsift.llm.documents import count_words, read_documents, words_of
from popsift.session import cut_lineage

WEIGHTS = (5, 2, 1)


def permuted(index: Column, size: Column, key: Column, rounds: int = 16) -> Column:
    """``index`` under a pseudorandom permutation of ``0 .. size-1`` chosen by ``key`` (swap-or-not shuffle)."""
    def swap(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, i), size) - x, size)
        return F.when(F.xxhash64(key, i, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """Target words of each source from ``source, source_size`` (one row per source).

    Sources in code-point order, null last, get the weights in turn. Together they are to
    give as many words as they hold. No target exceeds ``most`` times its source's size;
    the excess is shared among the others by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    limit = F.col("source_size") * float(most)
    # Sources reach their limit in the order of limit / weight. A source is at its limit when
    # the level that all sources from it on could share is above its own.
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (sizes.withColumn("weight", weight).withColumn("full_at", limit / F.col("weight"))
            .withColumn("level", level)
            .withColumn("open_level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .withColumn("target", F.when(F.col("level") > F.col("full_at"), limit)
                        .otherwise(F.least(limit, F.col("open_level") * F.col("weight"))))
            .select("source", "source_size", "target"))


def _packed(docs: DataFrame, parts: int) -> DataFrame:
    """Adds ``start``, the position of a document's first word among all words of its source.

    A source may hold most of the table, so positions are summed within parts of it first,
    then over the parts.
    """
    docs = docs.withColumn("part", F.pmod(F.col("content"), F.lit(parts)))
    key = ["source_key", "part"]
    offsets = (docs.groupBy(*key).agg(F.sum("size").alias("part_size"))
               .withColumn("offset", F.sum("part_size").over(Window.partitionBy("source_key").orderBy("part"))
                           - F.col("part_size")).drop("part_size"))
    within = F.sum("size").over(Window.partitionBy(*key).orderBy("content", "row")
                                  .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    return (docs.withColumn("within", within).join(offsets, key)
            .withColumn("start", F.col("offset") + F.col("within")).drop("part", "offset", "within"))


def mix_sources(docs: DataFrame, block_words: int = 64, shard_blocks: int = 8192, most: int = 3,
                weights: tuple[int, ...] = WEIGHTS, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Draws a mix from all documents; returns ``(documents, spans)``.

    ``documents`` has ``row`` (numbers the input rows), ``content`` (a hash of id, source and text), ``doc_id``, ``source``, ``size``
    (words; null text: 0), ``source_size``, ``target`` and ``start``. ``spans`` has, for each
    document and block that the mix takes, ``row``, ``from`` and ``until`` (word positions
    in the document) and ``times``, 1 to ``most``. Draws are functions of ``seed`` and the
    numbering, so reruns agree. Null and repeated ids are kept apart by ``row``; a null
    source is a source of its own. Without any words, nothing is taken.
    """
    # Packing goes by id and content, not by place in a file; rows that repeat both are interchangeable.
    rows = cut_lineage(
        docs.select("doc_id", "source", count_words(F.col("text")).alias("size"),
                    F.xxhash64("doc_id", "source", "text").alias("content"), F.monotonically_increasing_id().alias("row"),
                    F.xxhash64(F.coalesce(F.col("source"), F.lit("")), F.col("source").isNull()).alias("source_key")))

    sizes = rows.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(source_targets(sizes.drop("source_key"), weights, most)
                          .join(sizes.select(F.col("source").alias("s"), "source_key"), F.col("source").eqNullSafe(F.col("s")))
                          .drop("s"))
    parts = max(64, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    packed = _packed(rows, parts).join(targets.drop("source"), "source_key")

    # Share of the output by source as an interval of [0, 1); one draw from each of a shard's equal strata.
    total = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    shards = max(1, -(-int(total / block_words + 0.5) // shard_blocks))
    slots = max(1, round(total / block_words / shards))
    line = Window.orderBy("source_key")
    high = F.sum("target").over(line) / F.lit(max(total, 1.0)) * slots
    drawn = (targets.withColumn("high", high)
             .withColumn("low", F.coalesce(F.lag("high").over(line), F.lit(0.0)))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def below(edge: str) -> Column:
        stratum = F.floor(edge)
        chance = F.pmod(F.xxhash64(F.lit(seed), F.col("shard"), stratum), F.lit(1 << 30)) / float(1 << 30)
        return stratum + F.when(chance < F.col(edge) - stratum, 1).otherwise(0)

    blocks = F.ceil(F.col("source_size") / block_words)
    numbered = Window.partitionBy("source_key").orderBy("shard")
    draws = (drawn.withColumn("given", below("high") - below("low")).where("given > 0")
             .withColumn("first", F.sum("given").over(numbered) - F.col("given"))
             .withColumn("blocks", blocks)
             .repartition(parts, "source_key", "shard")
             .withColumn("number", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("given") - 1)))
             .where(F.col("number") < F.col("blocks") * most)  # the last draws of a source at its limit
             .withColumn("lap", F.floor(F.col("number") / F.col("blocks")))
             .withColumn("block", permuted(F.col("number") % F.col("blocks"), F.col("blocks"),
                                           F.xxhash64(F.lit(seed), F.col("source_key"), F.col("lap"))))
             .groupBy("source_key", "block").agg(F.count("*").alias("times")))

    pieces = (packed.where("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words),
                                                        F.floor((F.col("start") + F.col("size") - 1) / block_words))))
              .select("source_key", "block", "row",
                      (F.greatest(F.col("block") * block_words, F.col("start")) - F.col("start")).alias("from"),
                      (F.least((F.col("block") + 1) * block_words, F.col("start") + F.col("size")) - F.col("start")).alias("until")))
    return packed.drop("source_key"), pieces.join(draws.hint("merge"), ["source_key", "block"]).drop("source_key", "block")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The texts of the mix, with the columns of ``docs``; ``options`` are those of ``mix_sources``.

    A document gives a row for each time that some of its words are taken: its text as it is where that
    is all of it, else the taken words joined by spaces. ``n_chars``, if there, is set anew.
    """
    rows, spans = mix_sources(docs, **options)
    taken = (spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("from", "until", "times"))).alias("spans"))
             .join(rows.select("row", "content", "size"), "row"))
    # The columns travel as one, so that their names can't clash.
    texts = (docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "source", "text").alias("content"))
             .dropDuplicates(["content"]))
    again = (texts.join(taken.hint("merge"), "content")
             .withColumn("time", F.explode(F.sequence(F.lit(1), F.array_max("spans.times"))))
             .withColumn("part", F.filter("spans", lambda s: s["times"] >= F.col("time"))))
    whole = F.aggregate("part", F.lit(0).cast("long"), lambda n, s: n + s["until"] - s["from"]) == F.col("size")
    some = F.array_join(F.flatten(F.transform("part", lambda s: F.slice(
        "words", (s["from"] + 1).cast("int"), (s["until"] - s["from"]).cast("int")))), " ")
    again = (again.withColumn("words", F.when(~whole, words_of(F.col("doc.text"))))
             .withColumn("taken_text", F.when(whole, F.col("doc.text")).otherwise(some)))
    anew = {"text": F.col("taken_text"), "n_chars": F.length("taken_text")}
    return again.select(*[anew.get(f.name, F.col(f"doc.`{f.name}`")).cast(f.dataType).alias(f.name) for f in docs.schema])


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix of the whole document table takes."""
    rows, spans = mix_sources(read_documents(spark, base_dir))
    taken = spans.groupBy("row").agg(F.sum((F.col("until") - F.col("from")) * F.col("times")).alias("taken"))
    return (rows.join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
