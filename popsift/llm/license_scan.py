"""Licence statements in texts, found by word alignment and conditional compression against templates.

The words around every licence term, across lines, are aligned with each template. Only differences
within the aligned stretch count, so a statement is found in a longer sentence, a wrapped header or a
whole licence text. Each stretch is compressed alone and with its template as a raw dictionary;
where stretches overlap, the template that saves most bytes names the licence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popsift.llm.documents import read_documents

CREATIVE_COMMONS = {
    "CC BY": "Attribution",
    "CC BY-NC": "Attribution-NonCommercial",
    "CC BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "CC BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "CC BY-ND": "Attribution-NoDerivatives",
    "CC BY-SA": "Attribution-ShareAlike",
}
GNU = {"AGPL": "GNU Affero General Public", "GPL": "GNU General Public", "LGPL": "GNU Lesser General Public"}
# Licences and how works usually declare them.
TEMPLATES = [
    ("Apache", "Licensed under the Apache License, Version 2.0."),
    ("Apache", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("Apache", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("GPL", "The GNU General Public License is a free, copyleft license for software and other kinds of works."),
    ("LGPL", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License."),
    *((name, f"Licensed under {name} 4.0.") for name in CREATIVE_COMMONS),
    *((name, f"This work is licensed under a Creative Commons {title} 4.0 International License.") for name, title in CREATIVE_COMMONS.items()),
    *((name, f"This work is licensed under the {title} License, version 3.") for name, title in GNU.items()),
    *((name, f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} License as published by the Free Software Foundation.")
      for name, title in GNU.items()),
    *((name, f"{start} the {title} License.") for name, title in {"Apache": "Apache", "BSD": "BSD", "MIT": "MIT", "MPL": "Mozilla Public", **GNU}.items()
      for start in ("Released under", "Distributed under the terms of")),
]
# Words that tell one licence from another: a stretch that lacks or adds one declares something else.
NAME_WORDS = frozenset(
    "apache bsd mit mozilla gnu lesser affero creative commons cc".split()
    + [name.split()[1].lower() for name in CREATIVE_COMMONS if name != "CC BY"] + [title.lower() for title in CREATIVE_COMMONS.values()])
SPEAKS_OF_LICENCES = r"(?i)licen[sc]e|hereby|redistribut"
WORD = re.compile(r"\w+(?:[-./']\w+)*")
# Costs of an alignment: whole differences first, then as many equal words as possible.
DIFFERENCE, OTHER_NAME = 1000, 10**9


def _words(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


def _is_number(word: str) -> bool:
    return word.replace(".", "").isdigit()


def _cost(word: str) -> int:
    return OTHER_NAME if word in NAME_WORDS else 1 if _is_number(word) else DIFFERENCE


def aligned_stretches(template: list[str], words: list[str], most: float) -> list[tuple[int, int, list[str]]]:
    """Stretches of ``words`` that differ from the template in at most ``most`` words, version numbers aside.

    Each is ``(start, end, differences)``: words only in the template have a ``-``, words only in the text
    a ``+``. Of overlapping stretches, the one with the fewest differences is given.
    """
    # Without "under", a text only mentions the licence.
    costs = [OTHER_NAME if w == "under" else _cost(w) for w in template]

    def with_missing(column: list[tuple], i: int) -> tuple:
        cost, start, changes = column[i]
        return cost + costs[i], start, (*changes, "-" + template[i])

    column = [(0, 0, ())]
    for i in range(len(template)):
        column.append(with_missing(column, i))
    found = []
    for j, word in enumerate(words):
        before, column, added = column, [(0, j + 1, ())], _cost(word)
        for i, expected in enumerate(template):
            cost, start, changes = before[i]
            if expected == word:
                column.append((cost - 1, start, changes))
                continue
            ways = [with_missing(column, i), (before[i + 1][0] + added, before[i + 1][1], (*before[i + 1][2], "+" + word))]
            if added == costs[i] == 1:
                ways.append((cost, start, (*changes, "-" + expected, "+" + word)))
            column.append(min(ways))
        cost, start, changes = column[-1]
        if cost < OTHER_NAME // 2 and sum(not _is_number(c[1:]) for c in changes) <= most:
            found.append((cost, start, j + 1, list(changes)))
    return _apart([(start, end, changes) for _, start, end, changes in sorted(found)])


def _apart(stretches: Iterable[tuple]) -> list[tuple]:
    """Those ``(start, end, ...)`` that overlap none before them."""
    kept: list[tuple] = []
    for s in stretches:
        if all(s[1] <= k[0] or k[1] <= s[0] for k in kept):
            kept.append(s)
    return kept


def _sentence_number(text: str, position: int) -> int:
    """How many lines and sentences end before ``position``."""
    return sum("\n" in gap[0] or text[gap.end()].isupper() for gap in re.finditer(r"\n+|(?<=[.!?])\s+(?=\S)", text[:position + 1]))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, most_changed: float = 0.25) -> DataFrame:
    """Licence statements of all texts: ``doc_id, sentence, text, license, saved, differences``.

    ``text`` is the statement, which may span lines, and ``sentence`` the number, from 0, of the line or sentence it
    begins in. ``saved`` is the share of its bytes that the template saves, and
    ``differences`` lists words that only one of the two has. Statements in which more than
    ``most_changed`` of the template's words differ, version numbers aside, are not reported. Of overlapping
    statements, the one whose template saves most bytes is reported; of those that save as much, the one with
    the fewest differences. Null and empty texts hold none.
    """
    patterns = [(name, text, _words(text)) for name, text in templates or TEMPLATES]
    reach = max(int(len(words) * (1 + most_changed)) + 1 for _, _, words in patterns)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        def packer(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
            known = dictionary and zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            return zstandard.ZstdCompressor(level=19, dict_data=known or None, write_content_size=False)

        alone, term = packer(), re.compile(SPEAKS_OF_LICENCES)
        known = [(name, words, Counter(w for w in words if not _is_number(w)), NAME_WORDS.intersection(words), packer(text.lower().encode()))
                 for name, text, words in patterns]

        def blocks(places: list[re.Match]) -> Iterator[tuple[int, int]]:
            """Ranges of words near licence terms; ranges that touch are one."""
            start = end = 0
            for k, place in enumerate(places):
                if term.search(place[0]):
                    if k - reach > end:
                        yield start, end
                        start = k - reach
                    end = k + reach + 1
            yield start, end

        def statements(text: str) -> Iterator[dict]:
            places = list(WORD.finditer(text))
            for first, last in blocks(places):
                words = [p[0].lower() for p in places[first:last]]
                there, found = Counter(words), []
                for name, template, counted, names, given in known:
                    most = most_changed * len(template)
                    if not names <= there.keys() or (counted - there).total() > most:
                        continue
                    for start, end, differences in aligned_stretches(template, words, most):
                        begin, stop = places[first + start].start(), places[first + end - 1].end()
                        stop += text[stop:stop + 1] in (".", ":")
                        data = " ".join(text[begin:stop].lower().split()).encode()
                        size = len(alone.compress(data))
                        saved = size - len(given.compress(data))
                        if saved > 0:
                            found.append((start, end, -saved, len(differences), {
                                "sentence": _sentence_number(text, begin), "text": text[begin:stop], "license": name,
                                "saved": round(saved / size, 2), "differences": differences}))
                yield from (s[-1] for s in sorted(_apart(sorted(found, key=lambda s: s[2:4])), key=lambda s: s[0]))

        for batch in batches:
            rows = [{"doc_id": doc_id.as_py()} | s for doc_id, text in zip(batch["doc_id"], batch["text"]) for s in statements(text.as_py())]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("sentence", pa.int32()), ("text", pa.string()), ("license", pa.string()),
                ("saved", pa.float64()), ("differences", pa.list_(pa.string()))]))

    return (docs.select("doc_id", "text").where(F.col("text").rlike(SPEAKS_OF_LICENCES))
            .mapInArrow(scan, "doc_id long, sentence int, text string, license string, saved double, differences array<string>"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence statements of the whole document table."""
    return find_licenses(read_documents(spark, base_dir))
