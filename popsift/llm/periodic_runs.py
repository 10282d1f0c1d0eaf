"""Finding passages that repeat themselves: maximal periodic runs of words, and texts without the repeats.

A run is a stretch of words that repeats with a fixed period, four times or more. Every run holds
a Lyndon word of the length of its period (a word smaller than all its own suffixes, in one of two opposite
orders), and that is the longest Lyndon word at its place. So each place proposes two periods, and each
proposal is extended as far as the period holds, to the right by the longest common extension of two suffixes, to
the left by that of the reversed text. Extensions are lowest common ancestors in suffix trees, looked up
in constant time on an Euler tour.

Trees are only built for stretches that can hold a run: those where every window of a few words
occurs again nearby. All stretches of a batch share one tree, with a mark of its own kind between any two.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popsift.llm.arrow_text import mixed, small_batches, split_words, window_hashes

SHORTEST = 6  # words of a run at least
REPEATS = 4  # periods of a run at least
WINDOW = SHORTEST - 1
RUN = "struct<start: long, length: long, period: long>"


class SuffixTree:
    """Suffix tree of a sequence of numbers whose last one occurs nowhere else, built from left to right (Ukkonen)."""

    def __init__(self, symbols: list[int]) -> None:
        self.symbols = symbols
        n = len(symbols)
        start, stop, link, children = [0], [0], [0], [{}]
        leaf = [-1]  # number of the suffix that ends in a node
        node = edge = length = added = 0
        for i, symbol in enumerate(symbols):
            waiting = 0  # inner node made last, still without a suffix link
            while added <= i:
                if not length:
                    edge = i
                first = symbols[edge]
                child = children[node].get(first)
                if child is None:
                    children[node][first] = len(start)
                    if waiting:
                        link[waiting] = node
                        waiting = 0
                else:
                    span = stop[child] - start[child]
                    if length >= span and leaf[child] < 0:
                        edge += span
                        length -= span
                        node = child
                        continue
                    at = start[child] + length
                    if symbols[at] == symbol:
                        length += 1
                        if waiting:
                            link[waiting] = node
                        break
                    split = len(start)
                    start.append(start[child])
                    stop.append(at)
                    link.append(0)
                    leaf.append(-1)
                    children.append({symbols[at]: child, symbol: split + 1})
                    start[child] = at
                    children[node][first] = split
                    if waiting:
                        link[waiting] = split
                    waiting = split
                start.append(i)
                stop.append(n)
                link.append(0)
                leaf.append(added)
                children.append(None)
                added += 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = added
        self._tour(start, stop, leaf, children)

    def _tour(self, start: list[int], stop: list[int], leaf: list[int], children: list[dict | None]) -> None:
        """Walks the tree in order of the suffixes and keeps the depth of every leaf and of each return to an inner node."""
        depths, order = [], []
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if node < 0:  # back in an inner node, between two children
                depths.append(depth)
            elif children[node] is None:
                order.append(leaf[node])
                depths.append(len(self.symbols) - leaf[node])
            else:
                depth += stop[node] - start[node]
                below = children[node]
                for k, symbol in enumerate(sorted(below, reverse=True)):
                    if k:
                        stack.append((-1, depth))
                    stack.append((below[symbol], depth))
        self.order = order
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.least = [np.array(depths, np.int32)]  # least depth over 1, 2, 4, ... steps of the tour
        while 2 << (len(self.least) - 1) <= len(depths):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` (two different places each) have in common."""
        # Leaves stand at the even steps of the tour.
        low, high = 2 * np.minimum(self.rank[a], self.rank[b]), 2 * np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
        found = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k) + 1])
        return found


def _next_beyond(ranks: list[int]) -> tuple[list[int], list[int]]:
    """For each place the next one with a smaller rank and the next one with a larger rank (0: none)."""
    smaller, larger = [0] * len(ranks), [0] * len(ranks)
    falling, rising = [], []
    for i, rank in enumerate(ranks):
        while falling and ranks[falling[-1]] > rank:
            smaller[falling.pop()] = i
        falling.append(i)
        while rising and ranks[rising[-1]] < rank:
            larger[rising.pop()] = i
        rising.append(i)
    return smaller, larger


def find_runs(stretches: list[np.ndarray], repeats: int = REPEATS, shortest: int = SHORTEST) -> np.ndarray:
    """Rows (stretch, start, length, period) of all maximal runs, in this order.

    Each stretch is an array of numbers from 0 that stand for its words.
    """
    if not stretches:
        return np.zeros((0, 4), np.int64)
    # A mark before, between and behind the stretches; marks are smaller than words and all different.
    marks = len(stretches) + 1
    symbols = np.concatenate([[0], *[part for k, s in enumerate(stretches) for part in (s + marks, [k + 1])]]).astype(np.int64)
    first = np.cumsum([1, *[len(s) + 1 for s in stretches]])
    ahead, back = SuffixTree(symbols.tolist()), SuffixTree(symbols[::-1].tolist())

    places = np.flatnonzero(symbols >= marks)
    starts, periods = [], []
    for beyond in _next_beyond(ahead.rank.tolist()):
        period = np.array(beyond)[places] - places
        # The period must end within the stretch.
        inside = (period > 0) & (np.searchsorted(first, places, "right") == np.searchsorted(first, places + period, "right"))
        inside &= symbols[np.where(inside, places + period, 0)] >= marks
        starts.append(places[inside])
        periods.append(period[inside])
    at, period = np.concatenate(starts), np.concatenate(periods)
    end = len(symbols) - 1
    right = ahead.common(at, at + period)
    left = back.common(end - (at - 1), end - (at + period - 1))
    length = left + period + right
    kept = length >= np.maximum(shortest, repeats * period)
    at, length, period, left = at[kept], length[kept], period[kept], left[kept]
    stretch = np.searchsorted(first, at, "right") - 1
    return np.unique(np.stack([stretch, at - left - first[stretch], length, period], axis=1), axis=0)


def _joined(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each group of consecutive marked places."""
    edges = np.diff(marked.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def candidate_stretches(hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (in words) of the stretches that can hold a run; no run lies outside or reaches beyond one.

    In a run every window of five words occurs again within one period, and the period is at most a
    quarter of the run.
    """
    windows = window_hashes(hashes, WINDOW)
    if not len(windows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    whole = text_of[:len(windows)] == text_of[WINDOW - 1:]
    windows = mixed(windows ^ mixed(text_of[:len(windows)].astype(np.uint64)))
    order = np.argsort(windows, kind="stable")
    gap = np.where(np.diff(windows[order]) == 0, np.diff(order), len(hashes))
    nearest = np.empty(len(windows), np.int64)
    nearest[order] = np.minimum(np.append(gap, len(hashes)), np.append(len(hashes), gap))
    marked = whole & (nearest < len(hashes))
    while True:
        start, end = _joined(marked)
        longest_period = np.zeros(len(marked), np.int64)
        longest_period[marked] = np.repeat((end - start + WINDOW - 1) // REPEATS, end - start)
        still = marked & (nearest <= longest_period)
        if still.sum() == marked.sum():
            return start, end + WINDOW - 1
        marked = still


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text without what they repeat.

    Words are separated by white space and compared exactly. A run is a stretch of six words or more in which words
    one period apart are the same, at least four periods long, and which no neighbouring word
    extends; ``period`` is its smallest. Words that any run holds behind its first period are dropped.

    Returns the columns of ``docs`` without ``text``, and ``runs`` (array of ``start, length, period`` in words, in
    order of start and period), ``n_words``, ``n_dropped`` and ``collapsed`` (the kept words, one space between them).
    A null or blank text has no runs and an empty ``collapsed``. Repeated rows give repeated results, an empty table gives no
    rows. Columns of ``docs`` with a name of a result give way to it. One text is held in memory as a
    whole; a tree takes about 1 KB for each word of the text that lies in a candidate stretch.
    """
    results = ("text", "runs", "n_words", "n_dropped", "collapsed")
    kept_columns = [c for c in docs.columns if c.lower() not in results]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [t.encode().split() if t else [] for t in batch["text"].to_pylist()]
            words = split_words(batch["text"])
            hashes = words.hashes()
            text_of = words.text_of()
            start, end = candidate_stretches(hashes, text_of)
            runs = find_runs([np.unique(hashes[s:e], return_inverse=True)[1] for s, e in zip(start, end)])
            runs_of: list[list[dict]] = [[] for _ in texts]
            dropped = np.zeros(len(hashes) + 1, np.int64)
            for stretch, at, length, period in runs.tolist():
                at += int(start[stretch])
                text = text_of[at]
                runs_of[text].append({"start": at - int(words.first[text]), "length": length, "period": period})
                dropped[at + period] += 1
                dropped[at + length] -= 1
            gone = np.cumsum(dropped)[:-1] > 0
            n_dropped = np.diff(np.append(0, np.cumsum(gone))[words.first])
            for text in np.flatnonzero(n_dropped):
                stay = ~gone[words.first[text]:words.first[text + 1]]
                texts[text] = [texts[text][k] for k in np.flatnonzero(stay)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept_columns),
                 pa.array(runs_of, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
                 pa.array(np.diff(words.first)), pa.array(n_dropped), pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())],
                names=[*kept_columns, *results[1:]])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in kept_columns)
    return docs.select(*kept_columns, "text").mapInArrow(
        search, f"{fields}runs array<{RUN}>, n_words long, n_dropped long, collapsed string")


def longest_repeated(runs: Column) -> Column:
    """The run with the most periods (exactly compared); of equal ones the first. Null without runs."""
    return F.reduce(runs, F.lit(None).cast(RUN),
                    lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run)
                    .otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per ``doc_id`` the number of runs, the one with the most periods, and checksums of all runs and of the kept text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.col("top")
    return (periodic_runs(docs.select("doc_id", "text"))
            .withColumn("top", longest_repeated(F.col("runs")))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), top["start"].alias("start"), top["length"].alias("length"),
                    top["period"].alias("period"), F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
                    "n_words", "n_dropped"))
