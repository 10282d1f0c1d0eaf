"""Near-duplicate documents by a Jaccard join on five-word shingles with vertical partitioning.

All shingles have one global order, from rare to common. The order is cut into fragments;
the overlap of two documents is counted in every fragment separately and summed per pair.

Before that, documents drop out that cannot have a partner: a document at least 80 %
similar to another shares at least 80 % of its shingles with other documents. Equal sets are
joined as one. Sets with the same smallest shingle hash are first compared with one of them
only, which connects large groups of near copies without making their pairs. The join
proper then looks for further links between what is not connected yet: two similar sets
must share one of their rarest shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from popsift.llm.arrow_text import mixed, small_batches, split_words, window_hashes
from popsift.llm.blocks import count_keys, into_blocks, shortened, spread_totals
from popsift.llm.documents import read_documents
from popsift.operators.components import connected_components
from popsift.session import cut_lineage

SHINGLE = 5
PERCENT = 80
FRAGMENTS = 8
LEADER_ROUNDS = 4


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and the number of the text of each.

    A text of one to four words has one shingle, its whole word sequence; a blank one has none.
    """
    words = split_words(texts, lower=True)
    hashes, text_of = words.hashes(), words.text_of()
    found, of = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if len(hashes) >= SHINGLE:
        whole = text_of[:-SHINGLE + 1] == text_of[SHINGLE - 1:]
        found, of = window_hashes(hashes, SHINGLE)[whole], text_of[:-SHINGLE + 1][whole]
    sizes = np.diff(words.first)
    for size in range(1, SHINGLE):
        short = np.flatnonzero(sizes == size)
        if len(short):
            joined = sum(mixed(hashes[words.first[short] + k] + np.uint64(k + 1)) for k in range(size))
            found, of = np.concatenate([found, mixed(joined)]), np.concatenate([of, short])
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[new], of[new]


def _sets_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """``shingle_sets`` over all rows of a table."""
    found, of, before = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for batch in small_batches(table.to_batches()):
        hashes, text_of = shingle_sets(batch["text"])
        found.append(hashes)
        of.append(text_of + before)
        before += batch.num_rows
    return np.concatenate(found), np.concatenate(of)


def _candidate_sets(docs: DataFrame) -> DataFrame:
    """Every document with ``n_shingles``, and with its ``shingles`` from rare to common if it can have a partner.

    A shingle is a number whose order is the global one: the logarithm of the number of
    documents that have it, then its hash. ``set_key`` is the same for equal sets.
    """
    blocks = into_blocks(docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key")), "doc_key")

    def sift(table: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, of = _sets_of(table)
        n = table.num_rows
        sizes = np.bincount(of, minlength=n)
        documents = spread_totals(shortened(hashes), answers)
        shared = np.bincount(of, documents > 1, minlength=n)
        able = (sizes > 0) & (100 * shared >= PERCENT * sizes)
        set_key = np.zeros(n, np.uint64)
        np.add.at(set_key, of, mixed(hashes))
        kept = able[of]
        hashes, of, rarity = hashes[kept], of[kept], np.log2(documents[kept]).astype(np.uint64)
        ordered = (rarity << np.uint64(57) | hashes >> np.uint64(7)).astype(np.int64)
        order = np.lexsort((ordered, of))
        ends = np.concatenate([[0], np.cumsum(np.where(able, sizes, 0))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, pa.array(ordered[order]), mask=pa.array(~able)) if n else pa.array([], pa.list_(pa.int64()))
        return pa.table({"doc_id": table["doc_id"], "doc_key": table["doc_key"], "n_shingles": sizes.astype(np.int64), "set_key": mixed(set_key).view(np.int64), "shingles": lists})

    counts = count_keys(blocks, lambda table: (shortened(_sets_of(table)[0]), None))
    return cut_lineage(blocks.docs.groupBy("block").cogroup(counts.groupBy("block"))
                       .applyInArrow(sift, "doc_id long, doc_key long, n_shingles long, set_key long, shingles array<long>"))


def _linked(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of sets whose similarity suffices: overlaps are counted by fragment and summed."""
    left, right = (fragments.select(F.col("set_key").alias(side), "fragment", F.col("size").alias(f"size_{side}"),
                                    F.col("part").alias(f"part_{side}")) for side in ("a", "b"))
    overlap = F.size(F.array_intersect("part_a", "part_b"))
    return (pairs.join(left, "a").join(right, ["b", "fragment"])
            .groupBy("a", "b", "size_a", "size_b").agg(F.sum(overlap).alias("shared"))
            .where(F.col("shared") * 100 >= PERCENT * (F.col("size_a") + F.col("size_b") - F.col("shared")))
            .select("a", "b"))


def _near_sizes(a: Column, b: Column) -> Column:
    return (a * 100 >= b * PERCENT) & (b * 100 >= a * PERCENT)


def _between(low: int, high: int) -> Column:
    return F.filter("shingles", lambda s: (s >= low) & (s < high))


def _least_hash(seed: int) -> Column:
    return F.array_min(F.transform("shingles", lambda s: F.xxhash64(s, F.lit(seed))))


def _links_between_sets(sets: DataFrame) -> DataFrame:
    """Links that connect all similar sets; ``sets`` has ``set_key, size, shingles``, each set once."""
    cuts = (sets.select(F.explode("shingles").alias("s"))
            .agg(F.percentile_approx("s", [k / FRAGMENTS for k in range(1, FRAGMENTS)], 1000)).first()[0]) or []
    edges = [-(1 << 63), *sorted(set(cuts)), (1 << 63) - 1]
    pieces = F.array(*[_between(low, high) for low, high in zip(edges, edges[1:])])
    fragments = (sets.select("set_key", "size", F.posexplode(pieces).alias("fragment", "part")).where(F.size("part") > 0))

    # The set with the fewest shingles of its own leads: copies that were changed apart are each nearest to their original.
    own = F.size(F.filter("shingles", lambda s: s < 1 << 57))
    keyed = sets.select("set_key", "size", own.alias("own"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("round"), _least_hash(k).alias("least")) for k in range(LEADER_ROUNDS)])).alias("mark"))
    leaders = keyed.groupBy("mark").agg(F.min(F.struct("own", "set_key", "size")).alias("leader"))
    pairs = (keyed.join(leaders, "mark").where((F.col("set_key") != F.col("leader.set_key")) & _near_sizes(F.col("size"), F.col("leader.size")))
             .select(F.col("set_key").alias("a"), F.col("leader.set_key").alias("b")).distinct())
    links = cut_lineage(_linked(pairs, fragments))

    # Of two similar sets, the smaller one shares at least 8/9 of its shingles (an overlap of 4/9 of both
    # sizes), the larger one at least 80 %. The first shared shingle comes before the rest, so it lies in
    # the rarest ninth of the smaller set and in the rarest fifth of the larger one.
    known = connected_components(links)
    least_shared = F.ceil(F.col("size") * (2 * PERCENT) / (100 + PERCENT))
    postings = cut_lineage(
        sets.select("set_key", "size", F.posexplode(F.slice("shingles", 1, F.col("size") - F.ceil(F.col("size") * PERCENT / 100).cast("int") + 1))
                    .alias("place", "shingle"))
        .withColumn("as_smaller", F.col("place") <= F.col("size") - least_shared)
        .join(known, F.col("set_key") == F.col("node"), "left")
        .select("shingle", "set_key", "size", "place", "as_smaller", F.coalesce("component", "set_key").alias("component")))
    # Within a shingle's largest component nothing is left to link, so that is never joined with itself.
    main = (postings.groupBy("shingle", "component").agg(F.count("*").alias("n"))
            .groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("components"))
            .where("components > 1").select("shingle", F.col("main.component").alias("main")))
    postings = cut_lineage(postings.join(main, "shingle").withColumn("in_main", F.col("component") == F.col("main")).drop("main"))
    smaller = postings.where("as_smaller")
    larger = postings.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("set_key", "size", "place", "component", "in_main")])
    most_shared = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b"))  # with all before it apart
    apart = ((F.col("component") != F.col("component_b")) & (F.col("size") <= F.col("size_b")) & _near_sizes(F.col("size"), F.col("size_b"))
             & (most_shared * (100 + PERCENT) >= PERCENT * (F.col("size") + F.col("size_b"))))
    found = (smaller.where("not in_main").join(larger, "shingle").where(apart)
             .unionByName(smaller.where("in_main").join(larger.where("not in_main_b"), "shingle").where(apart)))
    more = found.select(F.greatest("set_key", "set_key_b").alias("a"), F.least("set_key", "set_key_b").alias("b")).distinct()
    return links.unionByName(_linked(more, fragments))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents connected by a similarity of at least 80 % on five-word shingles.

    Words are cut at white space and A-Z is lower-cased. Returns a row per document: ``doc_id``,
    ``n_shingles``, ``component_id``, the smallest ``doc_id`` of its group (its own without a
    partner), ``component``, the group's number, and ``doc_key``, a hash of id and text. Documents
    without words are linked with nothing. A null id is smallest of none but its own group.
    """
    rows = _candidate_sets(docs)
    able = rows.where(F.col("shingles").isNotNull())
    sets = cut_lineage(able.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("shingles").alias("shingles"))
                       .withColumn("size", F.size("shingles")))
    components = connected_components(_links_between_sets(sets.drop("doc_id")))
    named = (sets.select("set_key", "doc_id").join(components, F.col("set_key") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "set_key")).select("set_key", "doc_id", "component"))
    names = (named.join(named.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component")
             .select("set_key", "component", "component_id"))
    result = ["doc_id", "n_shingles", "component_id", "component", "doc_key"]
    alone = rows.where(F.col("shingles").isNull()).withColumns({"component_id": F.col("doc_id"), "component": F.col("doc_key")})
    return able.join(names, "set_key").select(*result).unionByName(alone.select(*result))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, unchanged. Of repeated rows one stays."""
    keys = near_duplicates(docs).groupBy("component", "doc_key", "doc_id").agg(F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "doc_key", "rows")).alias("first")
    kept = cut_lineage(keys.groupBy("component").agg(first).select("first.doc_key", "first.rows"))
    found = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("key")).join(kept, F.col("key") == F.col("doc_key"))
    return (found.where("rows = 1").select("doc.*")
            .unionByName(found.where("rows > 1").dropDuplicates(["key"]).select("doc.*")))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole document table."""
    return near_duplicates(read_documents(spark, base_dir)).select("doc_id", "n_shingles", "component_id")
