"""Removal of passages that repeat across or within documents: window hashes find them, FM-indexes of shards place them.

A corpus-wide count of window hashes tells which windows occur more than once, and so decides what repeats. Their passages are sent
to shards by the smallest word-group hash in a window, so equal windows meet in one shard. Equal
passages arrive as one. Each shard builds an FM-index of its passages and runs all
windows through it by backward search; the range of suffixes that a window matches leads to its earliest
occurrence. Equal hashes always share a range, so the search orders repeats but finds no further ones. Words of later occurrences are removed.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popsift.llm.arrow_text import mixed, small_batches, split_words, window_hashes
from popsift.llm.blocks import count_keys, into_blocks, shortened, spread_totals
from popsift.llm.documents import read_documents
from popsift.llm.fm_index import FMIndex

WINDOW = 20  # words
GROUP = 4  # words whose hash routes a window


def _words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, and the first word of each text with the end of the last."""
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for batch in small_batches(table.to_batches()):
        words = split_words(batch["text"])
        hashes.append(words.hashes())
        sizes.append(np.diff(words.first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(sizes))


def _windows(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Starts of all windows that lie in one text."""
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return np.flatnonzero(text_of[:-WINDOW + 1] == text_of[WINDOW - 1:]) if len(hashes) >= WINDOW else np.zeros(0, np.int64)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for every start, as many as its size, in one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _passages(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Runs of windows that occur more than once and share a route, with the words they cover."""
    hashes, first = _words(table)
    starts = _windows(hashes, first)
    starts = starts[spread_totals(shortened(window_hashes(hashes, WINDOW)[starts]), answers) > 1]
    groups = window_hashes(hashes, GROUP)
    route = np.full(len(starts), 0xFFFFFFFFFFFFFFFF, np.uint64)
    for k in range(WINDOW - GROUP + 1 if len(starts) else 0):
        np.minimum(route, groups[starts + k], out=route)
    text_of = np.searchsorted(first, starts, side="right") - 1
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (route[1:] != route[:-1]) | (text_of[1:] != text_of[:-1])
    run = np.flatnonzero(new)
    sizes = np.diff(np.append(run, len(starts))) + WINDOW - 1
    begin, text_of = starts[run], text_of[run]
    covered = hashes[_ranges(begin, sizes)]
    ends = np.cumsum(sizes)
    spread = mixed(covered + _ranges(np.zeros(len(run), np.int64), sizes).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    piece = np.add.reduceat(spread, ends - sizes) if len(run) else covered
    offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(run), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(covered.astype(np.uint32).tobytes())])
    return pa.table({"block": pa.array(np.full(len(run), table["block"][0].as_py() if table.num_rows else 0), pa.int32()),
                     "doc_id": table["doc_id"].take(pa.array(text_of)), "doc_key": table["doc_key"].take(pa.array(text_of)),
                     "start": begin - first[text_of], "size": sizes, "route": route[run].view(np.int64), "piece": piece.view(np.int64), "words": words})


def _later_windows(table: pa.Table) -> pa.Table:
    """For each passage of a shard a bit per window: whether the window also starts earlier."""
    table = table.sort_by([("no_id", "ascending"), ("doc_id", "ascending"), ("doc_key", "ascending"), ("start", "ascending")])
    words = [np.frombuffer(w, np.uint32) for w in table["words"].to_pylist()]
    sizes = np.array([len(w) for w in words])
    spaced = np.concatenate([part for w in words for part in (w, np.zeros(1, np.uint32))]).astype(np.uint64)
    begin = np.cumsum(sizes + 1) - sizes - 1
    symbols = (mixed(spaced) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    symbols[begin + sizes] = 0
    counts = sizes - WINDOW + 1
    at = _ranges(begin, counts)
    low, _ = FMIndex(symbols).search(at, symbols, WINDOW)
    # Symbols are short, so different windows may match; their words tell them apart.
    exact = window_hashes(spaced, WINDOW)[at]
    key, start = table["doc_key"].to_numpy(), table["start"].to_numpy()
    document = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
    place = np.repeat(document, counts) << 32 | _ranges(start, counts)
    order = np.lexsort((place, exact, low))
    same = np.concatenate([[False], (low[order][1:] == low[order][:-1]) & (exact[order][1:] == exact[order][:-1])])
    earliest = place[order][np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    later = np.zeros(len(at), bool)
    later[order] = earliest < place[order]
    ends = np.cumsum(counts)
    bits = [np.packbits(later[e - c:e]).tobytes() for c, e in zip(counts, ends)]
    return pa.table({"route": table["route"], "piece": table["piece"], "first_key": table["doc_key"], "first_start": table["start"],
                     "later": pa.array(bits, pa.binary())})


def _without(table: pa.Table, found: pa.Table) -> pa.Table:
    """The texts of a block without the words of windows that also start earlier."""
    hashes, first = _words(table)
    keys, row, of_key = np.unique(table["doc_key"].to_numpy(), return_index=True, return_inverse=True)
    begin = first[row[np.searchsorted(keys, found["doc_key"].to_numpy())]] + found["start"].to_numpy() if found.num_rows else np.zeros(0, np.int64)
    size = found["size"].to_numpy()
    change = np.zeros(len(hashes) + 1, np.int64)
    own = found["own"].to_numpy()
    np.add.at(change, begin[~own], 1)
    np.add.at(change, begin[~own] + size[~own], -1)
    for b, n, bits in zip(begin[own], size[own] - WINDOW + 1, found["later"].filter(found["own"]).to_pylist()):
        at = b + np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), count=n))
        np.add.at(change, at, 1)
        np.add.at(change, at + WINDOW, -1)
    kept = np.cumsum(change)[:-1] == 0
    texts = []
    for r, text in enumerate(table["text"].to_pylist()):
        r = row[of_key[r]]  # rows that repeat id and text share their result
        texts.append(b" ".join(compress((text or "").encode().split(), kept[first[r]:first[r + 1]])))
    removed = np.concatenate([[0], np.cumsum(~kept)])
    return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(first), "n_removed": (removed[first[1:]] - removed[first[:-1]])[row[of_key]],
                     "kept_text": pa.array([t.decode() for t in texts], pa.string())})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Texts without the words of 20-word windows that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one. Words are cut at
    white space and compared as they are. Rows that repeat both id and text count as one document; a null id
    comes last. Returns ``doc_id, n_words, n_removed, kept_text`` for every row, kept words
    joined by one space; a null text has no words.
    """
    blocks = into_blocks(docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key")), "doc_key", range_bytes=32 << 20)

    def window_keys(table: pa.Table) -> tuple[np.ndarray, None]:
        hashes, first = _words(table)
        return shortened(window_hashes(hashes, WINDOW)[_windows(hashes, first)]), None

    passages = (blocks.docs.groupBy("block").cogroup(count_keys(blocks, window_keys).groupBy("block")).applyInArrow(
        _passages, "block int, doc_id long, doc_key long, start long, size long, route long, piece long, words binary"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "doc_key", "start")).alias("first")
    later = (passages.groupBy("route", "piece").agg(first, F.first("words").alias("words"))
             .select("route", "piece", "words", "first.*", F.pmod("route", F.lit(4 * blocks.ranges)).alias("shard"))
             .groupBy("shard").applyInArrow(_later_windows, "route long, piece long, first_key long, first_start long, later binary"))
    found = (passages.drop("words", "doc_id").join(later, ["route", "piece"])
             .withColumn("own", (F.col("doc_key") == F.col("first_key")) & (F.col("start") == F.col("first_start")))
             .select("block", "doc_key", "start", "size", "own", F.when(F.col("own"), F.col("later")).alias("later")))
    return (blocks.docs.groupBy("block").cogroup(found.groupBy("block"))
            .applyInArrow(_without, "doc_id long, n_words long, n_removed long, kept_text string"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, removed words and digest of the kept text of every document."""
    return (remove_repeated_passages(read_documents(spark, base_dir))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))
