"""Quality grading of texts by ordinal regression on graded ratings.

A cumulative-link model: one weight per hashed text feature, shared by all grades, and an
ordered threshold between neighbouring grades. For a text with score s, the chance of a
grade up to k is ``1 / (1 + exp(s - threshold_k))``. That gives every text an expected
grade and the chance of reaching the top grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popsift.llm.arrow_text import NO_LETTER, mixed, small_batches, split_words, text_bytes
from popsift.llm.documents import read_documents

GRADES = 3  # 0 toxic, 1 poorly written, 2 good
FEATURES = 1 << 18
STEPS = 16  # levels of a style measure
LEAST_CHANCE = 0.6  # of the top grade, for a document to stay


def _share(marked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of marked positions within each text."""
    sums = np.concatenate([[0], np.cumsum(marked)])
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of all texts, and for each the number of its text.

    Features are the words in lower case without punctuation, and the levels of a few style
    measures: shares of capitals, of symbols, and of words that repeat the one before.
    """
    data, bounds = text_bytes(texts)
    words = split_words(texts, lower=True, gaps=NO_LETTER)
    hashes, text_of = words.hashes(), words.text_of()
    repeats = np.zeros(len(hashes), bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
    capital = (data >= ord("A")) & (data <= ord("Z"))
    symbol = NO_LETTER[data] & ~np.isin(data, np.frombuffer(b" \n\t\r.,;:'\"-()?", np.uint8))
    styles = [_share(capital, bounds), _share(symbol, bounds), _share(repeats, words.first)]
    n = len(texts)
    found = [(hashes >> np.uint64(64 - 18)).astype(np.int64)]
    for k, share in enumerate(styles):
        level = np.ceil(np.sqrt(share) * STEPS).astype(np.uint64) + np.uint64(1000 * (k + 1))
        found.append((mixed(level) >> np.uint64(64 - 18)).astype(np.int64))
    pairs = np.unique(np.concatenate([text_of, *[np.arange(n)] * len(styles)]) * FEATURES + np.concatenate(found))
    return pairs % FEATURES, pairs // FEATURES


def fit(features: np.ndarray, text_of: np.ndarray, grades: np.ndarray, epochs: int = 20, batch: int = 256,
        rate: float = 0.1, decay: float = 1e-3, least_texts: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by stochastic gradient ascent with per-weight step sizes.

    Features of fewer than ``least_texts`` texts keep weight 0: they would only be learned by heart.
    """
    common = np.bincount(features, minlength=FEATURES)[features] >= least_texts
    features, text_of = features[common], text_of[common]
    below = (np.bincount(grades, minlength=GRADES).cumsum()[:-1] + 1) / (len(grades) + GRADES)
    thresholds = np.log(below / (1 - below))
    weights, seen, seen_thresholds = np.zeros(FEATURES), np.full(FEATURES, 1e-3), np.full(GRADES - 1, 1e-3)
    first = np.searchsorted(text_of, np.arange(len(grades) + 1))
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for rows in np.array_split(order.permutation(len(grades)), max(1, len(grades) // batch)):
            picked = np.concatenate([np.arange(first[r], first[r + 1]) for r in rows]) if len(rows) else rows
            of, used = np.repeat(np.arange(len(rows)), first[rows + 1] - first[rows]), features[picked]
            score = np.bincount(of, weights[used], len(rows))
            edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
            upper, lower = (1 / (1 + np.exp(np.clip(score - edges[grades[rows] + k], -40, 40))) for k in (1, 0))
            chance = np.maximum(upper - lower, 1e-9)
            gradient = np.bincount(used, (upper + lower - 1)[of], FEATURES) / max(1, len(rows))
            touched = np.unique(used)
            step = gradient[touched] - decay * weights[touched]
            seen[touched] += step ** 2
            weights[touched] += rate * step / np.sqrt(seen[touched])
            pull = np.bincount(grades[rows] + 1, upper * (1 - upper) / chance, GRADES + 1) - np.bincount(
                grades[rows], lower * (1 - lower) / chance, GRADES + 1)
            step = pull[1:-1] / max(1, len(rows))
            seen_thresholds += step ** 2
            thresholds = np.sort(thresholds + rate * step / np.sqrt(seen_thresholds))
    return weights, thresholds


def learn_grades(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> tuple[np.ndarray, np.ndarray] | None:
    """Fits the model on at most ``most_rows`` rated documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id``, ``quality`` (1 good) and ``toxic`` (1 toxic). Rows with a null
    in any of them are left out; of several ratings of one document the worst counts.
    Returns weights and thresholds, or None when no document is rated.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    rated = (labels.dropna(subset=["doc_id", "quality", "toxic"]).groupBy("doc_id").agg(F.min(grade).alias("grade"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            features, text_of = text_features(batch["text"])
            lists = np.searchsorted(text_of, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["grade"], pa.ListArray.from_arrays(lists, features.astype(np.int32))],
                                             names=["doc_id", "grade", "features"])

    def fit_all(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("doc_id")
        lists = rows["features"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        weights, thresholds = fit(lists.flatten().to_numpy().astype(np.int64), np.repeat(np.arange(len(sizes)), sizes),
                                  rows["grade"].to_numpy().astype(np.int64))
        return pa.table({"weights": [weights.astype(np.float32).tobytes()], "thresholds": [thresholds.tolist()]})

    # The rows are bounded, so one task fits them all.
    model = (docs.select("doc_id", "text").dropna(subset=["text"]).join(F.broadcast(rated), "doc_id")
             .dropDuplicates(["doc_id"])
             .mapInArrow(extract, "doc_id long, grade int, features array<int>")
             .groupBy().applyInArrow(fit_all, "weights binary, thresholds array<double>").first())
    return model and (np.frombuffer(model.weights, np.float32), np.array(model.thresholds))


def grade_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """Adds ``expected_grade`` (0 to 2) and ``good_chance`` to every row; other columns stay.

    Null and empty texts are graded by their style measures alone, all of which are 0. Without a model every
    text has the top grade. Columns of ``docs`` that bear the new names are replaced.
    """
    weights, thresholds = model or (np.zeros(FEATURES, np.float32), np.full(GRADES - 1, -np.inf))
    docs = docs.drop("expected_grade", "good_chance")
    names = docs.columns

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            features, text_of = text_features(batch["text"])
            score = np.bincount(text_of, weights[features], batch.num_rows)
            reach = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -40, 40)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reach.sum(axis=1)), pa.array(reach[:, -1])],
                                             names=[*names, "expected_grade", "good_chance"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{fields}, expected_grade double, good_chance double")


def select_good(docs: DataFrame, labels: DataFrame, least_chance: float = LEAST_CHANCE) -> DataFrame:
    """The documents whose chance of the top grade is at least ``least_chance``, unchanged."""
    names = [name if name == "text" else f"column_{k}" for k, name in enumerate(docs.columns)]  # none can clash
    graded = grade_documents(docs.toDF(*names), learn_grades(docs, labels))
    return graded.where(F.col("good_chance") >= least_chance).select(*names).toDF(*docs.columns)


def document_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of every document, with the decision to keep it."""
    docs = read_documents(spark, base_dir)
    model = learn_grades(docs, read_documents(spark, base_dir, "labels"))
    return (grade_documents(docs.select("doc_id", "text"), model)
            .select("doc_id", "expected_grade", "good_chance", (F.col("good_chance") >= LEAST_CHANCE).alias("kept")))
