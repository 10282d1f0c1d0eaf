"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound into one
vector by multiplying the letters' vectors, each permuted by its place in the run. A
text's vector is the sum over its letter runs, a language's prototype the sum over all
its training texts. A text gets the language whose prototype has the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popsift.llm.arrow_text import mixed, small_batches
from popsift.llm.documents import fold, read_documents

UNKNOWN = "und"
POINT_BITS = 21  # of a code point; 0 stands for a gap between words
POINT = (1 << POINT_BITS) - 1


def letter_vectors(points: np.ndarray, size: int) -> np.ndarray:
    """The random vector of +1 and -1 of each code point, the same in every run."""
    seeds = (points.astype(np.uint64)[:, None] + np.uint64(1)) << np.uint64(32) | np.arange(-(-size // 64), dtype=np.uint64)
    return np.unpackbits(mixed(seeds).view(np.uint8), axis=1)[:, :size].astype(np.int8) * 2 - 1


class LetterRuns:
    """Three-letter runs of texts and their bound vectors."""

    def __init__(self) -> None:
        self.is_letter = np.array([chr(c).isalpha() for c in range(0x110000)])

    def codes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all runs, and for each the number of its text. Lower case; other characters are gaps."""
        # A zero character on both sides of every text keeps runs from reaching into the next one.
        lowered = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
        points = np.frombuffer("\0".join(["", *lowered, ""]).encode("utf-32-le", "replace"), np.uint32)
        text_of = np.repeat(np.arange(len(lowered)), [len(t) + 1 for t in lowered])
        letters = np.where(self.is_letter[points], points, 0).astype(np.int64)
        keep = letters[1:] > 0
        keep |= letters[:-1] > 0  # one gap after a word, none elsewhere
        letters, text_of = np.concatenate([[0], letters[1:][keep], [0]]), text_of[keep]
        code = (letters[:-2] << POINT_BITS | letters[1:-1]) << POINT_BITS | letters[2:]
        whole = letters[1:-1] > 0  # the middle one is a letter
        return code[whole], text_of[whole]


def run_vectors(codes: np.ndarray, size: int) -> np.ndarray:
    """The bound vector of each code: its letters' vectors, permuted by place and multiplied."""
    letters, number = np.unique(np.stack([codes >> 2 * POINT_BITS, codes >> POINT_BITS & POINT, codes & POINT]), return_inverse=True)
    vectors = letter_vectors(letters, size)
    first, second, third = number.reshape(3, -1)
    return np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]


def learn_prototypes(docs: DataFrame, size: int) -> tuple[list[str], np.ndarray]:
    """Languages and their prototype vectors from ``text`` and non-null ``lang`` of all rows.

    The runs of each language are counted first, so that a run's vector is made once for all its occurrences.
    """
    def count_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = LetterRuns()
        for batch in small_batches(batches):
            langs = batch["lang"].dictionary_encode()
            codes, text_of = runs.codes(batch["text"])
            of = langs.indices.to_numpy(zero_copy_only=False)[text_of]
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                code, n = np.unique(codes[of == k], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(code), pa.string()), "code": code, "n": n})

    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            of = langs.indices.to_numpy()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                vector = np.zeros(size)
                for part in np.array_split(np.flatnonzero(of == k), 1 + batch.num_rows // 4096):
                    vector += batch["n"].to_numpy()[part] @ run_vectors(batch["code"].to_numpy()[part], size).astype(np.float64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * size, pa.string()), "place": np.arange(size), "value": vector})

    counted = (docs.where(F.col("lang").isNotNull()).select("text", "lang")
               .mapInArrow(count_runs, "lang string, code long, n long")
               .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    summed = (counted.mapInArrow(bundle, "lang string, place long, value double")
              .groupBy("lang", "place").agg(F.sum("value").alias("value"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector"))
              .orderBy("lang").collect())
    return [r.lang for r in summed], np.array([[p.value for p in r.vector] for r in summed]).reshape(len(summed), size)


def identify_languages(docs: DataFrame, training: DataFrame, size: int = 512) -> DataFrame:
    """Predicts the language of every text of ``docs``; returns its other columns, ``lang_pred`` and ``score``.

    Prototypes are learned from ``text`` and ``lang`` of ``training``; only ``text`` is used
    for a prediction. ``score`` is the cosine with the chosen prototype, 0 to 1; of equal ones the
    language first in order of its name is chosen. A null text, or one
    without letters, is ``und`` with score 0, and so is every text when nothing was learned.
    """
    langs, prototypes = learn_prototypes(training, size)
    # What all languages share says nothing about which one a text is in.
    units = (prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)).astype(np.float32)
    kept = [name for name in docs.columns if name not in ("text", "lang_pred", "score")]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = LetterRuns()
        for batch in small_batches(batches, limit=1 << 18):
            n = batch.num_rows
            codes, text_of = runs.codes(batch["text"])
            distinct, number = np.unique(codes, return_inverse=True)
            vectors = np.zeros((n, size), np.float32)
            width = max(256, (1 << 24) // n)  # runs counted at once, so that many short texts stay small
            for start in range(0, len(distinct), width):
                part = distinct[start:start + width]
                inside = (number >= start) & (number < start + width)
                counts = np.bincount(text_of[inside] * len(part) + number[inside] - start, minlength=n * len(part))
                vectors += counts.reshape(n, -1).astype(np.float32) @ run_vectors(part, size).astype(np.float32)
            norms = np.linalg.norm(vectors, axis=1)
            known = (np.bincount(text_of, minlength=n) > 0) & bool(langs)
            cosines = vectors @ units.T / np.maximum(norms, 1e-9)[:, None] if langs else np.zeros((n, 1))
            best = cosines.argmax(axis=1)
            score = np.where(known, np.clip(cosines[np.arange(n), best], 0, 1), 0).astype(np.float64)
            names = [langs[b] if k else UNKNOWN for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(names, pa.string()), pa.array(score)],
                                             names=[*kept, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept)
    return docs.select(*kept, "text").mapInArrow(predict, f"{fields}, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds of the table."""
    docs = read_documents(spark, base_dir).withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    return identify_languages(docs.select("doc_id", "held_out", "text"), docs.where(~F.col("held_out")))
