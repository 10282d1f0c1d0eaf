"""Corpus operators against brute force and round trips on small texts. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from popsift.llm import (
    benchmark_filter,
    exact_dedup,
    language_id,
    language_model,
    license_scan,
    quality_grade,
    repeated_passages,
    shingle_join,
    source_mix,
    training_order,
)
from popsift.llm.fm_index import FMIndex

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, size int"


def _texts() -> list[str | None]:
    """Prose of invented words with copies, near copies, shared passages and odd cases."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abdeiklmnorstuü") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(30, 120))) for _ in range(60)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(45))
    texts += [texts[0], texts[0], texts[1].replace(" ", "\n"), texts[2].upper()]
    for k in range(12):
        words = texts[3].split()
        words[k * 2] = "changed"
        texts.append(" ".join(words))
    texts += [f"{texts[k][:60]} {passage} {texts[k + 1][:50]}" for k in range(5, 11)]
    texts += [None, "", " \t\n", "one", "one", "two words", "the " * 60, "x" * 5000, " ".join(vocabulary * 20)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", None, "other", i) for i, t in enumerate(_texts())]
    rows += [rows[4], (None, "a text without an id", "xx", "s1", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def _words(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def test_exact_duplicates_match_brute_force(docs, nothing):
    assert exact_dedup.exact_duplicates(nothing).count() == 0
    rows = exact_dedup.exact_duplicates(docs, fan_in=2, levels=3).collect()
    groups: dict[str, list] = {}
    for r in docs.collect():
        solid = re.sub(r"[\x20\x09-\x0D]", "", r.text or "")
        groups.setdefault(hashlib.sha256(solid.encode()).hexdigest(), []).append((-len(r.text or ""), r.doc_id is None, r.doc_id))
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.keep_id, r.group_size) == (min(groups[r.text_sha256])[2], len(groups[r.text_sha256]))
    assert sum(r.kept for r in rows) == len(groups)


def test_near_duplicates_match_brute_force(docs, nothing):
    assert shingle_join.near_duplicates(nothing).count() == 0
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        w = _words(r.text, lower=True)
        sets[r.doc_id] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = _by_id(shingle_join.near_duplicates(docs))
    assert {i: (len(s), group[i]) for i, s in sets.items()} == {i: (r.n_shingles, r.component_id) for i, r in got.items() if i is not None}
    kept = shingle_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(i for i in group if group[i] == i)


def test_repeated_passages_match_brute_force(docs, nothing):
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0
    seen, got = set(), _by_id(repeated_passages.remove_repeated_passages(docs))
    for doc_id, text in sorted({(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None}):
        words = _words(text)
        keep = [True] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                keep[k:k + 20] = [False] * 20
            seen.add(window)
        kept = b" ".join(w for w, k in zip(words, keep) if k).decode()
        assert (got[doc_id].n_words, got[doc_id].n_removed, got[doc_id].kept_text) == (len(words), keep.count(False), kept)


def test_index_finds_every_pattern():
    text = np.random.default_rng(1).integers(1, 4, 3000).astype(np.uint8)
    text[::97] = 0
    low, high = FMIndex(text).search(np.arange(200), text, 6)
    plain = text.tobytes()
    for k in range(200):
        assert high[k] - low[k] == sum(plain[i:i + 6] == plain[k:k + 6] for i in range(len(plain) - 5))


def test_language_model_counts(docs, nothing):
    from pyspark.sql import functions as F

    assert language_model.score_documents(nothing.withColumn("counted", F.lit(True))).count() == 0
    marked = docs.withColumn("counted", F.coalesce(F.col("doc_id") % 10 != 0, F.lit(True)))
    rows = language_model.score_documents(marked).collect()
    counts = Counter(w for r in marked.where("counted").collect() for w in [*_words(r.text, lower=True), None])
    total, distinct = sum(counts.values()), len(counts)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        tokens = [*_words(texts[r.doc_id], lower=True), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0


def test_language_model_predicts_held_out_documents_better_than_single_words(spark, medium_dir):
    held_out = language_model.document_scores(spark, medium_dir).where("held_out").collect()
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)


def test_interpolated_chances_sum_to_one():
    times = np.array([5.0, 7.0, 2.0])
    weights = language_model.learn_weights(np.array([0, language_model.SPAN ** 2 + 5 * language_model.SPAN + 3, 4]), times, 1000, 50)
    assert weights.sum(axis=0) == pytest.approx(1) and weights[0, 0] == 0


def test_mix_reaches_targets(docs, nothing):
    assert source_mix.mixed_documents(nothing).count() == 0
    rows, spans = source_mix.mix_sources(docs, block_words=8)
    sizes, size = {r.row: r for r in rows.collect()}, Counter()
    taken = Counter()
    for s in spans.collect():
        taken[s.row] += (s["until"] - s["from"]) * s.times
    for r in sizes.values():
        size[r.source] += r["size"]
        assert taken[r.row] <= 3 * r["size"]
    for source, words in size.items():
        target = next(r.target for r in sizes.values() if r.source == source)
        assert target <= 3 * words + 1e-6
        assert sum(taken[r.row] for r in sizes.values() if r.source == source) == pytest.approx(target, abs=60)
    mixed = source_mix.mixed_documents(docs, block_words=8)
    assert mixed.columns == docs.columns
    assert sum(len(_words(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_benchmark_passages_are_found_and_only_those(spark, docs, nothing):
    item = " ".join(f"question{k}" for k in range(30))
    benchmark = spark.createDataFrame([(0, item), (1, None), (2, "too short"), (3, "")], "item_id long, text string")
    leaks = spark.createDataFrame([(900, f"before it {item.upper()}, and after", None, None, None, None, None),
                                   (901, item.replace("question0 ", "question0 really "), None, None, None, None, None)], SCHEMA)
    assert {(r.doc_id, r.item_id) for r in benchmark_filter.benchmark_passages(docs.union(leaks), benchmark).collect()} == {(900, 0), (901, 0)}
    assert benchmark_filter.without_benchmark(docs.union(leaks), benchmark).count() == docs.count()
    assert benchmark_filter.benchmark_passages(nothing, benchmark).count() == 0


def test_short_benchmark_items_match_equal_documents(spark):
    benchmark = spark.createDataFrame([(0, "Who wrote Faust?"), (1, "?!"), (2, "Name a river.")], "item_id long, text string")
    texts = ["who wrote faust", "Who wrote it?", "Who wrote Faust? Goethe wrote it.", "wrote Faust", "...", "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r.doc_id, r.item_id, r.similarity) for r in benchmark_filter.benchmark_passages(table, benchmark).collect()] == [(0, 0, 1.0)]
    assert sorted(r.doc_id for r in benchmark_filter.without_benchmark(table, benchmark).collect()) == [1, 2, 3, 4, 5, 6]


def test_token_shards_round_trip(spark, docs, nothing, tmp_path):
    import base64

    import tiktoken

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert sorted(training_order.feistel_slots(np.arange(1000), 1000, 5)) == list(range(1000))
    source = str(tmp_path / "docs")
    docs.write.parquet(source)
    rows = training_order.write_token_shards(spark.read.parquet(source), f"file://{tmp_path}/shards", vocabulary, 64, 16).collect()
    with open(vocabulary, "rb") as lines:
        encoding = tiktoken.Encoding("t", pat_str=training_order.PIECES, special_tokens={},
                                     mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})
    texts = sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
    read = []
    for r in rows:
        tokens = np.fromfile(r.path.removeprefix("file:"), "<u2")
        assert len(tokens) % 64 == 0
        read.append((r.doc_id or -1, encoding.decode(tokens[r.first_token:r.first_token + r.n_tokens - 1].tolist())))
    assert sorted(read) == texts
    assert sorted(r.slot for r in rows) == list(range(len(texts)))
    assert training_order.write_token_shards(nothing, f"file://{tmp_path}/none", vocabulary).count() == 0


def test_licenses(spark, nothing):
    rows = [(1, "Some prose.\nReleased under the MIT License.\nMore."), (2, "He had a license to drive the red car home."), (3, None), (4, "")]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.differences) for r in found] == [(1, "MIT", [])]
    assert license_scan.find_licenses(nothing).count() == 0


MIT_TEXT = """MIT License

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
BSD_TEXT = """Copyright (c) 2020, A. Writer

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
APACHE_TEXT = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License."""
GPL_TEXT = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details."""


def test_licenses_across_lines_and_in_longer_sentences(spark):
    texts = {
        "MIT": [MIT_TEXT, " ".join(MIT_TEXT.split()), "This project is released under the MIT License.",
                "It is licensed under the MIT License - see the [LICENSE](LICENSE) file for details."],
        "BSD": [BSD_TEXT, " ".join(BSD_TEXT.split()), "All of the code here is released under the BSD License, as before."],
        "Apache": [APACHE_TEXT, " ".join(APACHE_TEXT.split()), "Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n"
                   "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION\n\n1. Definitions."],
        "GPL": [GPL_TEXT, " ".join(GPL_TEXT.split())],
        "LGPL": [GPL_TEXT.replace("GNU General", "GNU Lesser General")],
        "CC BY-NC": ["The photos in this work are licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License."],
        None: ["Released under the License.", "It is compatible with the GNU Lesser General Public License.",
               'subject to the terms of the Common License (the "License"). You may not use this file except in compliance with the License.'],
    }
    rows = [(name, text) for name, some in texts.items() for text in some]
    found = license_scan.find_licenses(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(rows) if name]
    assert all(r.text in rows[r.doc_id][1] for r in found)
    both = "The code is released under the MIT License and the text is licensed under CC BY-SA 4.0."
    found = license_scan.find_licenses(spark.createDataFrame([(1, both)], "doc_id long, text string")).collect()
    assert [r.license for r in found] == ["MIT", "CC BY-SA"]


def test_languages_on_held_out_documents(spark, medium_dir, docs, nothing):
    table = spark.read.parquet(f"{medium_dir}/documents.parquet").where("text is not null and lang is not null")
    rows = language_id.identify_languages(table.where("doc_id % 4 = 2"), table.where("doc_id % 4 != 2")).collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.98 * len(rows)
    odd = _by_id(language_id.identify_languages(docs, nothing))
    assert all(r.lang_pred == "und" and r.score == 0 for r in odd.values())


def test_every_letter_has_its_own_vector(spark):
    vectors = language_id.letter_vectors(np.array([0x4E00, 0x4E00 + 127, 0x4E00]), 512).astype(int)
    assert (vectors[0] == vectors[2]).all() and abs(vectors[0] @ vectors[1]) < 128
    # Two made-up languages whose letters lie 127 code points apart.
    texts = ["".join(chr(0x4E00 + (k * j) % 50) for j in range(80)) for k in range(1, 9)]
    rows = [(t, "low") for t in texts] + [("".join(chr(ord(c) + 127) for c in t), "high") for t in texts]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert all(r.lang == r.lang_pred for r in language_id.identify_languages(docs, docs).collect())


def test_quality_on_held_out_ratings(spark, medium_dir, docs, nothing):
    folder = medium_dir.replace("sf0.01", "sf0.1")
    table, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = quality_grade.learn_grades(table.where("doc_id % 4 != 2"), labels)
    rows = quality_grade.grade_documents(table.where("doc_id % 4 = 2"), model).join(labels, "doc_id").collect()
    good = [r.good_chance >= quality_grade.LEAST_CHANCE for r in rows if r.quality == 1 and r.toxic == 0]
    bad = [r.good_chance >= quality_grade.LEAST_CHANCE for r in rows if r.quality == 0 or r.toxic == 1]
    assert sum(good) > 0.97 * len(good) and sum(bad) < 0.3 * len(bad)
    assert quality_grade.learn_grades(docs, labels.where("false")) is None
    assert quality_grade.select_good(docs, labels.where("false")).count() == docs.count()
    assert quality_grade.grade_documents(nothing, None).count() == 0
