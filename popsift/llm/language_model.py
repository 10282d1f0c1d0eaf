"""Scoring texts with a bigram language model smoothed by deleted interpolation.

The chance of a word is a mix of its maximum-likelihood estimates after the word before it,
alone, and uniform. The weights of the mix depend on how often the word before occurs, in buckets
that double in size. They are learned by expectation-maximisation on held-out
counts: each block of documents in turn is scored with the counts of all other blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popsift.llm.arrow_text import mixed, small_batches, split_words
from popsift.llm.blocks import KEY_BITS, count_keys, into_blocks, key_counts, pack, totals_of, unpack
from popsift.llm.documents import fold, read_documents
from popsift.session import cut_lineage

END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
LEVELS = 4  # steps per doubling in which held-out counts are summed up
BUCKETS = 65  # one for 0 and one for each doubling of a 64-bit count
SPAN = BUCKETS * LEVELS


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end token after each, hashes of each word with the one before, and texts' lengths."""
    tokens, before, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in small_batches(table.to_batches()):
        words = split_words(batch["text"], lower=True)
        own = np.insert(words.hashes(), words.first[1:], END)
        size = np.diff(words.first) + 1
        previous = np.concatenate([own[-1:], own[:-1]])
        previous[np.cumsum(size) - size] = START
        tokens.append(own)
        before.append(mixed(own * np.uint64(0x9E3779B97F4A7C15) + previous))
        sizes.append(size)
    return np.concatenate(tokens), np.concatenate(before), np.concatenate(sizes)


def _level(counts: np.ndarray) -> np.ndarray:
    """0 for 0, else 1 and up on a logarithmic scale."""
    return np.where(counts > 0, np.rint(np.log2(np.maximum(counts, 1)) * LEVELS) + 1, 0).astype(np.int64)


def _bucket(context: np.ndarray) -> np.ndarray:
    """Context-frequency bucket: 0 for an unseen context, then one for each doubling."""
    return np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)


def _contexts(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count of the word before each word; a text's start is as frequent as its end token."""
    context = np.concatenate([words[-1:], words[:-1]])
    context[np.cumsum(sizes) - sizes] = words[np.cumsum(sizes) - 1]
    return context


def learn_weights(cells: np.ndarray, times: np.ndarray, n_words: int, n_distinct: int, rounds: int = 50) -> np.ndarray:
    """Mixture weights of each bucket (rows: bigram, word, uniform) by expectation-maximisation.

    ``cells`` are held-out positions by bucket, level of the bigram estimate and level of the word's count.
    """
    bucket, pair, word = cells // SPAN ** 2, cells // SPAN % SPAN, cells % SPAN
    chance = np.stack([np.where(pair > 0, 2.0 ** (-(pair - 1) / LEVELS), 0),
                       np.where(word > 0, 2.0 ** ((word - 1) / LEVELS), 0) / max(n_words, 1),
                       np.full(len(cells), 1 / (n_distinct + 1))])
    weights = np.full((3, BUCKETS), 1 / 3)
    weights[:, 0] = 0, 0.5, 0.5  # nothing follows an unseen word
    for _ in range(rounds):
        part = weights[:, bucket] * chance
        part *= times / part.sum(axis=0)
        # Half a position each keeps unknown words possible in every bucket.
        summed = np.stack([np.bincount(bucket, p, BUCKETS) for p in part]) + 0.5 * (weights > 0)
        weights = summed / summed.sum(axis=0)
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id, text, counted``), learned where ``counted`` is true.

    Words are cut at white space, A-Z is lower-cased, and every text ends with an end token. A null text
    is empty. Returns ``doc_id, counted, n_tokens, n_known, train_tokens, base_score, score``; ``base_score`` is
    that of single words with 0.1 added to each count. All texts count and are scored, in full.
    """
    blocks = into_blocks(docs.select("doc_id", "text", "counted"), "doc_id", "text", range_bytes=16 << 20)

    def counted_tokens(table: pa.Table, sizes: np.ndarray) -> np.ndarray:
        return np.repeat(table["counted"].to_numpy(), sizes)

    def word_hashes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        tokens, _, sizes = _tokens(table)
        return tokens, counted_tokens(table, sizes)

    def pair_hashes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _, pairs, sizes = _tokens(table)
        return pairs, counted_tokens(table, sizes)

    def measure(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, pairs, sizes = _tokens(table)
        counted = counted_tokens(table, sizes)
        total, others = [], []
        kinds = answers["kind"].to_numpy()
        for kind, hashes in enumerate((tokens, pairs)):
            keys, own = key_counts(hashes, counted)
            place = np.searchsorted(keys, hashes >> np.uint64(64 - KEY_BITS))
            totals = totals_of(answers.filter(pa.array(kinds == kind)))
            total.append(totals[place])
            others.append((totals - own)[place])
        word, pair = (o[counted] for o in others)
        context = _contexts(others[0], sizes)[counted]
        ratio = np.where(pair > 0, np.rint(np.log2(np.maximum(context, 1) / np.maximum(pair, 1)) * LEVELS).clip(0) + 1, 0).astype(np.int64)
        cells, times = np.unique((_bucket(context) * SPAN + ratio) * SPAN + _level(word), return_counts=True)
        return pa.table({
            "doc_ids": [table["doc_id"].to_pylist()], "counted": [table["counted"].to_pylist()], "sizes": [sizes],
            "words": pa.array([pack(total[0])], pa.binary()), "pairs": pa.array([pack(total[1])], pa.binary()),
            "cells": [cells], "times": [times], "trained": [int(counted.sum())],
            "fresh": [int(answers["fresh"].to_numpy()[kinds == 0].sum())]})

    answers = (count_keys(blocks, word_hashes).withColumn("kind", F.lit(0))
               .unionByName(count_keys(blocks, pair_hashes).withColumn("kind", F.lit(1))))
    measured = cut_lineage(blocks.docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        measure, "doc_ids array<long>, counted array<boolean>, sizes array<long>, words binary, pairs binary, "
                 "cells array<long>, times array<long>, trained long, fresh long"))
    n_words, n_distinct = measured.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.coalesce(F.sum("fresh"), F.lit(0))).first()
    # The number of cells is bounded by the levels, not by the corpus.
    held_out = (measured.select(F.explode(F.arrays_zip("cells", "times")).alias("c")).groupBy("c.cells")
                .agg(F.sum("c.times").alias("times")).toPandas())
    weights = learn_weights(held_out["cells"].to_numpy(np.int64), held_out["times"].to_numpy(np.float64), n_words, n_distinct)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = batch["sizes"][row].values.to_numpy()
                first = np.cumsum(sizes) - sizes
                word, pair = (unpack(batch[c][row].as_py(), int(sizes.sum())) for c in ("words", "pairs"))
                context = _contexts(word, sizes)
                mix = weights[:, _bucket(context)]
                chance = mix[0] * pair / np.maximum(context, 1) + mix[1] * word / max(n_words, 1) + mix[2] / (n_distinct + 1)
                base = np.log10((word + 0.1) / (n_words + 0.1 * (n_distinct + 1)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_ids"][row].values, "counted": batch["counted"][row].values, "n_tokens": sizes,
                    "n_known": np.add.reduceat((word > 0).astype(np.int64), first), "train_tokens": np.full(len(sizes), n_words),
                    "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(np.log10(chance), first)})

    return measured.select("doc_ids", "counted", "sizes", "words", "pairs").mapInArrow(
        score, "doc_id long, counted boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents by a model learned from nine of ten folds."""
    docs = read_documents(spark, base_dir).withColumn("counted", fold(F.col("doc_id"), 10) != 0)
    return score_documents(docs).withColumn("counted", ~F.col("counted")).withColumnRenamed("counted", "held_out")
