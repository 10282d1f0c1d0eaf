"""Periodic runs against a search of all places and periods. All texts here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from popsift.llm.periodic_runs import SuffixTree, find_runs, periodic_runs, run_report


def _all_runs(words: list, repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """Every maximal run by its definition: for each period the stretches that keep it, without multiples of a smaller one."""
    found, seen = [], set()
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(2 * period, 1) and (start, end) not in seen:
                    seen.add((start, end))
                    if end - start >= max(shortest, repeats * period):
                        found.append((start, end - start, period))
                start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts() -> list[str | None]:
    rng = random.Random(11)
    texts: list[str | None] = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "a b " * 3, "a b " * 4, "\x85     x " * 5]
    for _ in range(300):
        words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 40))]
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randint(0, len(words)), rng.randint(1, 9)
            words[at:at] = (words[at:at + period] or ["z"]) * rng.randint(2, 7)
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    unit = [f"w{rng.randint(0, 500)}" for _ in range(700)]
    return [*texts, " ".join(unit * 5), " ".join(unit + ["end"] + unit), " ".join(str(k) for k in range(3000))]


def test_common_prefixes_of_suffixes():
    rng = random.Random(2)
    for _ in range(60):
        symbols = [rng.randint(1, 3) for _ in range(rng.randint(2, 30))] + [0]
        tree = SuffixTree(symbols)
        assert tree.order == sorted(range(len(symbols)), key=lambda k: symbols[k:])
        pairs = [(a, b) for a in range(len(symbols)) for b in range(len(symbols)) if a != b]
        expected = [next(k for k in range(99) if symbols[a + k] != symbols[b + k]) for a, b in pairs]
        assert tree.common(*np.array(pairs).T).tolist() == expected


def test_runs_of_two_periods():
    rng = random.Random(3)
    parts = [np.array([rng.randint(0, 1) for _ in range(rng.randint(1, 25))]) for _ in range(80)]
    expected = [(k, *run) for k, part in enumerate(parts) for run in _all_runs(part.tolist(), 2, 2)]
    assert sorted(map(tuple, find_runs(parts, 2, 2).tolist())) == sorted(expected)


def test_runs_and_kept_words_match_their_definition(spark):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "other") for k, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = _all_runs(words)
        assert [tuple(r) for r in got[k].runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got[k].collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        assert (got[k].n_words, got[k].n_dropped) == (len(words), len(dropped))


@pytest.mark.parametrize("text, top", [("x y", (None, None, None, None)), ("q " + "a b " * 4 + "c c c c c c c c", (9, 8, 1, 8000)),
                                       ("a b c " * 4 + "a z " + "d e f " * 4 + "d", (0, 13, 3, 4333))])
def test_report_names_the_run_with_most_periods(spark, text, top):
    row = run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.start, row.length, row.period, row.exponent_milli) == top


def test_no_documents(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
