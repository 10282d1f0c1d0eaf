"""Spelling variants against comparison of all pairs of words. All words here are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from popsift.llm.spelling_variants import letter_runs, spelling_variants, word_groups


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _expected(texts: list[str | None], shortest: int = 7, fewest: int = 2) -> set[tuple]:
    counts = Counter(w for t in texts for w in letter_runs(t or "") if len(w) >= shortest)
    counts = {w: n for w, n in counts.items() if n >= fewest}
    near = {w: sorted((-counts[v], v) for v in counts if _one_edit(w, v)) for w in counts}
    form = {w: near[w][0] for w in counts if near[w] and -near[w][0][0] >= 10 * counts[w]}

    def root(w: str) -> str:
        return root(form[w][1]) if w in form else w

    return {(w, form[w][1] if w in form else None, root(w), n, len(near[w]), -form[w][0] if w in form else None)
            for w, n in counts.items()}


def _texts() -> list[str | None]:
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " - 12", "Straße GROẞ élévation ÉLÉVATION aaaaaaaa aaaaaaa aaaaaaa aaaaaaaa aaaaaaaaa aaaaaaaaa"]
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(7, 10))) for _ in range(150)]
    words += [w[:k] + c + w[k + rng.randint(0, 1):] for w in words[:60] for k in (0, 3, len(w)) for c in "ab"]
    for k, w in enumerate(words):
        texts.append(" ".join([w] * rng.choice([1, 2, 3, 30, 400])) + (".," if k % 3 else ""))
    texts += ["x" * 3000 + " " + "x" * 2999 + "y"] * 2
    return texts


@pytest.mark.parametrize("most_in_group", [4_096, 8])
def test_variants_match_comparison_of_all_pairs(spark, most_in_group):
    texts = _texts()
    docs = spark.createDataFrame([(t, "other", 1) for t in texts], "text string, word string, n int").repartition(3)
    got = spelling_variants(docs, most_in_group=most_in_group)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == _expected(texts)
    assert any(r[1] and r[1] != r[2] for r in rows)  # a chain of two forms


def test_large_groups_are_split(spark):
    words = spark.createDataFrame([(f"common{a}{b}{c}", 2) for a in "abcdefgh" for b in "abcdefgh" for c in "abcdefgh"], "word string, n long")
    sizes = word_groups(words, 7, 20).groupBy("low", "start", "end", "before", "after").count().where("end - start > 1")
    assert sizes.agg({"count": "max"}).first()[0] <= 20


def test_no_documents(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
