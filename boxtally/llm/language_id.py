"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams.  The model learns from a
bounded sample, one text at a time, by follow-the-regularised-leader with L1 and
L2 penalties; a temperature fitted on texts it has not seen then calibrates its
probabilities.  Document frequencies come from all learnable texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxtally.llm.rows import map_last_column
from boxtally.sources.tables import read_table

UNKNOWN = "und"
SIZE = 1 << 14


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's hashed character 1- to 3-grams, a vector of SIZE; None for a text without letters.

    The text is lower-cased, and everything between two words becomes one space.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letters = letter_table()[points]
    if not letters.any():
        return None
    kept = letters.copy()
    kept[1:] |= letters[:-1]
    points = np.concatenate(([32], np.where(letters, points, 32)[kept], [32])).astype(np.uint32)
    hashed, grams = np.zeros(len(points), np.uint32), []
    for n in range(3):
        hashed = (hashed[:len(points) - n] + points[n:] + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        grams.append(hashed % np.uint32(SIZE))
    return np.bincount(np.concatenate(grams), minlength=SIZE)


@dataclass
class LanguageModel:
    """Bounded by SIZE and the number of languages."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> np.ndarray:
        values = counts * self.idf
        return values / (np.sqrt(values @ values) or 1.0)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return softmax(self.weights @ self.features(counts) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max())
    return odds / odds.sum()


def follow_the_leader(vectors: list[np.ndarray], classes: list[int], n_classes: int, epochs: int = 3, rate: float = 0.5,
                      l1: float = 0.01, l2: float = 0.1) -> np.ndarray:
    """Weights (classes x features) after FTRL-proximal steps over the vectors in their order."""
    sums, squares = np.zeros((SIZE, n_classes)), np.zeros((SIZE, n_classes))

    def leader(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    sparse = [(at, vector[at]) for vector in vectors for at in [np.flatnonzero(vector)]]
    for _ in range(epochs):
        for (at, values), label in zip(sparse, classes):
            z, n = sums[at], squares[at]
            weights = leader(z, n)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            grown = n + gradient ** 2
            sums[at] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * weights
            squares[at] = grown
    return leader(sums, squares).T.copy()


def fitted_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The temperature with the smallest log loss, on a grid from 0.05 to 5."""
    def loss(temperature):
        scaled = logits / temperature
        top = scaled.max(axis=1, keepdims=True)
        return np.mean(top[:, 0] + np.log(np.exp(scaled - top).sum(axis=1)) - scaled[np.arange(len(classes)), classes])

    return float(min(np.geomspace(0.05, 5, 60), key=loss))


def gram_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Number of texts that hold each gram, over all rows of a one-column frame, and the number of texts with a letter."""
    def count(batches):
        found, texts = np.zeros(SIZE, dtype=np.int64), 0
        for batch in batches:
            for value in batch.column(0):
                if (counts := gram_counts(value.as_py())) is not None:
                    found += counts > 0
                    texts += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1).astype(np.int64)),
                                          pa.array(np.append(found[used], texts))], names=["gram", "n"])

    rows = texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    found, total = np.zeros(SIZE), 0
    for gram, n in rows:
        if gram < 0:
            total = n
        else:
            found[gram] = n
    return found, total


def fit_languages(documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  per_language: int = 400) -> LanguageModel:
    """Learn from rows (key, text, lang) with a language.

    The weights are fitted on the driver from at most `per_language` texts of each
    language, drawn by a hash of the key; the frequencies use every row.
    """
    known = documents.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    found, total = gram_frequencies(known.select(text))
    draws = Window.partitionBy("lang").orderBy("draw", "key")
    drawn = known.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.xxhash64(F.lit(3), F.col(key)).alias("draw"))
    chosen = drawn.withColumn("turn", F.row_number().over(draws)).where(F.col("turn") <= per_language).select("key", "draw")

    def sparse(value):
        counts = gram_counts(value)
        at = np.flatnonzero(counts) if counts is not None else np.array([], dtype=int)
        return at.tolist(), counts[at].tolist() if len(at) else []

    # The chosen keys are bounded by per_language and the number of languages.
    sample = known.join(F.broadcast(chosen.distinct()), known[key] == F.col("key")).select("draw", known[lang], known[text])
    rows = map_last_column(sample, lambda: sparse, "at array<int>, counts array<long>").collect()
    rows = sorted((r for r in rows if r["at"]), key=lambda r: (r["draw"], r[lang], r["at"]))
    languages = sorted({r[lang] for r in rows})
    model = LanguageModel(languages, np.log((1 + total) / (1 + found)) + 0.1, np.zeros((len(languages), SIZE)))
    if len(languages) < 2:
        return model
    vectors, classes = [], [languages.index(r[lang]) for r in rows]
    for row in rows:
        counts = np.zeros(SIZE)
        counts[row["at"]] = row["counts"]
        vectors.append(model.features(counts).astype(np.float32))
    cut = max(1, len(rows) * 4 // 5)
    model.weights = follow_the_leader(vectors[:cut], classes[:cut], len(languages))
    if cut < len(rows):
        model.temperature = fitted_temperature(np.array([model.weights @ v for v in vectors[cut:]]), np.array(classes[cut:]))
    return model


def predict_languages(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text",
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Per document: key, carried columns, lang_pred and score (its calibrated probability).

    The whole text is read.  A null text, one without a letter, or a model that
    learned no language gives 'und' with score 0.  Repeated rows keep one result
    row each; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable:
        model = shared.value

        def predict(value):
            counts = gram_counts(value)
            if counts is None or not model.languages:
                return UNKNOWN, 0.0
            chances = model.probabilities(counts)
            best = int(chances.argmax())
            return model.languages[best], float(chances[best])

        return predict

    return map_last_column(documents.select(key, *carry, text), start, "lang_pred string, score double")


def key_bucket(key: str, buckets: int) -> Column:
    """The CRC-32 of the key written as text, modulo `buckets`: the same fold wherever the row is read."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % buckets


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    documents = read_table(spark, sf_dir, "documents").withColumn("held_out", key_bucket("doc_id", 4) == 2)
    return predict_languages(documents, fit_languages(documents.where(~F.col("held_out"))), carry=("held_out",))
