"""Grouping spelling variants: words one edit apart, found with bit-sliced position indexes.

Words that differ by one inserted, deleted or replaced character agree before and after the place
of the edit. So words are grouped by what lies outside an interval of positions, and each group is
indexed by bitsets: for every position and letter, the set of words with that letter there. A
word is compared with its whole group at once: the recurrence keeps the set of words that agree
so far, and the sets that agree but for one edit, which are looked up at shifted positions.

A group that is too large is cut in two by halving its interval, down to one position, where
the alphabet bounds it. A pair of words is found in one group only: the one whose interval holds
their first difference.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from popsift.llm.arrow_text import small_batches
from popsift.session import cut_lineage

LETTER_RUN = re.compile("[A-Za-zÀ-ÿ]+")
GROUP = ["low", "start", "end", "before", "after"]
MOST_COUNTED = 500_000  # distinct words a task counts before it passes them on
MOST_TOGETHER = 1_024  # words of small groups that share one index


def letter_runs(text: str) -> list[str]:
    """The runs of Latin letters of a text, with A-Z in lower case and other letters as they are."""
    return LETTER_RUN.findall(text.encode().lower().decode())


def count_words(docs: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """``word, n``: letter runs of at least ``shortest`` characters that occur ``fewest`` times or more in ``text``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= shortest]
            return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()),
                                               "n": pa.array([counts[w] for w in words], pa.int64())})

        for batch in small_batches(batches):
            counts.update(letter_runs(" ".join(pc.fill_null(batch["text"], "").to_pylist())))
            if len(counts) > MOST_COUNTED:
                yield passed_on()
                counts.clear()
        yield passed_on()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest))


def _with_outside(rows: DataFrame) -> DataFrame:
    """Adds what a word has before and after its interval. ``low`` is the length of the shorter word of a pair."""
    return rows.withColumns({
        "before": F.expr("substring(word, 1, start)"),
        "after": F.expr("right(word, low - end)"),
        "middle": F.expr("substring(word, start + 1, length(word) - start - (low - end))")})


def _halved(rows: DataFrame) -> DataFrame:
    """Two rows for each one, with the halves of its interval."""
    middle = F.floor((F.col("start") + F.col("end")) / 2).cast("int")
    halves = F.array(F.struct(F.col("start").alias("s"), middle.alias("e")), F.struct(middle.alias("s"), F.col("end").alias("e")))
    cut = rows.withColumn("half", F.explode(halves))
    return _with_outside(cut.withColumns({"start": F.col("half.s"), "end": F.col("half.e")}).drop("half"))


def word_groups(words: DataFrame, shortest: int, most: int) -> DataFrame:
    """Every word with the groups in which it may meet words one edit away; groups hold at most ``most`` words.

    Only groups whose interval is down to one position may be larger; there the alphabet bounds them.
    """
    length = F.length("word")
    lows = F.when(length > shortest, F.array(length, length - 1)).otherwise(F.array(length))
    rows = words.select("word", "n", F.explode(lows).alias("low")).withColumns({"start": F.lit(0), "end": F.col("low")})
    rows = _halved(rows)
    ready = None
    while True:
        sizes = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("size"), F.min(F.length("word")).alias("least"))
        crowded = cut_lineage(sizes.where((F.col("size") > most) & (F.col("end") - F.col("start") > 1)).select(*GROUP))
        if crowded.isEmpty():
            return rows if ready is None else ready.unionByName(rows)
        fitting = rows.join(crowded, GROUP, "left_anti")
        ready = fitting if ready is None else ready.unionByName(fitting)
        rows = cut_lineage(_halved(rows.join(crowded, GROUP, "left_semi")))


def _bitsets(letters: np.ndarray, kinds: int) -> np.ndarray:
    """For each letter the set of words that have it, as bits; letter 0 stands for none and has an empty set."""
    held = np.zeros((kinds, -(-len(letters) // 64) * 64), bool)
    held[letters, np.arange(len(letters))] = True
    held[0] = False
    return np.packbits(held, axis=1, bitorder="little").view(np.uint64)


def near_sets(group: np.ndarray, letters: np.ndarray, longer: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each word the set of words of its group that are one edit away, as a row of bits.

    ``letters`` holds the letters inside the interval: all places for a ``longer`` word, all but the final one
    (which is 0) for the others. Two longer words are never near here; they meet as the shorter words of another
    group. A first difference behind the interval counts only in a word's ``last`` interval.
    """
    size = letters.shape[1] - 1
    kinds = int(letters.max(initial=0)) + 1
    place = [_bitsets(letters[:, k], kinds) for k in range(size + 1)]
    is_long = _bitsets(longer.astype(np.int64), 2)[1]
    is_short = _bitsets((~longer).astype(np.int64), 2)[1]
    agree = _bitsets(group, int(group.max()) + 1)[group]
    near = np.zeros_like(agree)

    short, long = np.flatnonzero(~longer), np.flatnonzero(longer)
    same, replaced, inserted = agree[short], near[short], near[short]
    for k in range(size):
        letter = letters[short, k]
        here = place[k][letter]
        differs = same & ~here
        replaced = (replaced & here) | differs
        inserted = (inserted | differs) & place[k + 1][letter]
        same &= here
    inserted |= np.where(last[short, None], same, np.uint64(0))
    near[short] = (replaced & is_short) | (inserted & is_long)

    same, deleted = agree[long], near[long]
    for k in range(size):
        letter = letters[long, k]
        here = place[k][letter]
        deleted = (deleted & place[k - 1][letter] if k else deleted) | (same & ~here)
        same &= here
    deleted = deleted & place[size - 1][letters[long, size]] if size else deleted
    near[long] = (deleted | np.where(last[long, None], same, np.uint64(0))) & is_short
    return near


def _near_words(table: pa.Table) -> pa.Table:
    """``word, n_near`` and the most frequent near word (``best``) of every word, within whole groups of one interval size."""
    table = table.append_column("group", pc.rank(table["group_key"], tiebreaker="dense"))
    table = table.sort_by([("group", "ascending"), ("n", "descending"), ("word", "ascending")])
    group = table["group"].to_numpy()
    size = table["size"][0].as_py()
    points = np.frombuffer("".join(m.ljust(size + 1, "\0") for m in table["middle"].to_pylist()).encode("utf-32-le"), np.uint32)
    longer = table["longer"].to_numpy()
    last = table["last"].to_numpy()
    n_near, best = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)

    borders = np.append(np.flatnonzero(np.diff(group, prepend=0)), len(group))
    start = 0
    while start < len(group):  # as many whole groups as fit, or one larger group
        fits = borders[(borders > start) & (borders <= start + MOST_TOGETHER)]
        end = fits[-1] if len(fits) else borders[borders > start][0]
        part = slice(start, end)
        kinds, letters = np.unique(np.append(points[start * (size + 1):end * (size + 1)], 0), return_inverse=True)
        near = near_sets(group[part] - group[start] + 1, letters[:-1].reshape(-1, size + 1), longer[part], last[part])
        n_near[part] = np.bitwise_count(near).sum(axis=1)
        block = (near != 0).argmax(axis=1)  # words are in order of frequency, so the first bit is the best word
        bits = near[np.arange(len(near)), block]
        best[part] = start + block * 64 + np.bitwise_count((bits & -bits) - np.uint64(1)) * (bits != 0)
        start = end
    found = np.flatnonzero(n_near)
    best = best[found]
    return pa.table({"word": table["word"].take(found), "n_near": n_near[found],
                     "best": table["word"].take(best), "best_n": table["n"].take(best)})


def _followed(forms: DataFrame, largest: int) -> DataFrame:
    """``word, root``: the end of each chain of forms. A form is at least ten times as frequent, so chains are short."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(len(str(largest)).bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(onward, ["root"], "left").select("word", F.coalesce("further", "root").alias("root")))
    return roots


def spelling_variants(docs: DataFrame, shortest: int = 7, fewest: int = 2, most_in_group: int = 4_096) -> DataFrame:
    """The words of all texts, each with its usual spelling.

    Words are runs of Latin letters with A-Z in lower case, at least ``shortest`` characters long (2 or more), that
    occur at least ``fewest`` times. Two words are near if one edit (a character inserted, deleted or replaced)
    turns one into the other. A word's ``form`` is its most frequent near word (of equally frequent ones the first in
    code-point order) if that is at least ten times as frequent, else null. ``root`` is reached by following forms.

    Returns ``word, form, root, n, n_near, form_n``, one row per word. Null and empty texts have no
    words, repeated rows count each time, an empty table gives no rows, and columns other than ``text`` are ignored.
    """
    words = cut_lineage(count_words(docs, shortest, fewest))
    total, largest = words.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()
    grouped = word_groups(words, shortest, most_in_group).select(
        "word", "n", "middle", F.concat_ws("|", *GROUP).alias("group_key"), (F.length("word") > F.col("low")).alias("longer"),
        (F.col("end") == F.col("low")).alias("last"), (F.col("end") - F.col("start")).alias("size"))
    buckets = 1 + 4 * total // (4 * most_in_group)
    near = (grouped.groupBy("size", F.pmod(F.xxhash64("group_key"), F.lit(buckets)))
            .applyInArrow(_near_words, "word string, n_near long, best string, best_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("best_n")).alias("minus_n"), "best")).alias("best")))
    known = words.join(near, ["word"], "left")
    is_form = -F.col("best.minus_n") >= 10 * F.col("n")
    known = cut_lineage(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                     F.when(is_form, F.col("best.best")).alias("form"),
                                     F.when(is_form, -F.col("best.minus_n")).alias("form_n")))
    roots = _followed(known.where(F.col("form").isNotNull()), largest)
    return (known.join(roots, ["word"], "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
