"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over terms that labelled texts link to toxicity or to its
absence: words, and beginnings of words, which catch compounds and inflections.
The examples lie in an inverted index cut into blocks; each block knows the largest
weight of every term in it, so blocks that can't hold one of the nearest examples
are skipped and the result is exact.  The neighbours vote by
closeness, and a logistic curve turns votes into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxtally.llm.language_id import key_bucket
from boxtally.llm.rows import map_last_column, written
from boxtally.sources.tables import read_table

WORDS = re.compile(r"[^\W_]+").findall
BLOCK = 64
BLOCKS_AT_ONCE = 4
NEIGHBOURS = 15
CACHED_QUERIES = 50_000
DRAW_BUCKETS = 64
CACHED_WORDS = 300_000


@dataclass
class ExampleIndex:
    """Labelled examples by term, in blocks of BLOCK; examples with equal vectors are one entry with summed labels.

    `postings` holds, per block and term, the weight of each of the block's entries.
    """

    idf: dict[str, float]
    postings: np.ndarray | None = None
    largest: np.ndarray | None = None
    entries: list[tuple[float, float, int, int]] = field(default_factory=list)  # toxic weight, weight, smallest key, examples
    plain_rate: float = 0.0
    curve: tuple[float, float] = (1.0, 0.0)

    def __post_init__(self):
        self.places = {term: at for at, term in enumerate(self.idf)}

    def __getstate__(self) -> dict:
        """Postings travel to the tasks without their zeros."""
        filled = np.flatnonzero(self.postings)
        return self.__dict__ | {"postings": (self.postings.shape, filled, self.postings.ravel()[filled])}

    def __setstate__(self, state: dict) -> None:
        shape, filled, weights = state["postings"]
        self.__dict__ |= state | {"postings": np.zeros(shape)}
        self.postings.ravel()[filled] = weights

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Places of the terms, and their TF-IDF weights scaled to length 1."""
        terms = sorted(counts)
        values = np.array([(1 + np.log(counts[t])) * self.idf[t] for t in terms])
        return np.array([self.places[t] for t in terms], dtype=int), values / max(np.sqrt(values @ values), 1e-300)

    def add(self, examples: list[tuple[int, float, float, dict[str, int]]]) -> None:
        """Index (key, toxic, weight, word counts); similar examples are put into one block."""
        alike = defaultdict(list)
        for key, toxic, weight, counts in examples:
            alike[tuple(sorted(counts.items()))].append((key, toxic, weight))
        plain = alike.pop((), [])
        whole = sum(w for *_, w in plain)
        self.plain_rate = sum(t * w for _, t, w in plain) / whole if whole else 0.0
        self.postings = np.zeros((-(-len(alike) // BLOCK), len(self.idf), BLOCK))
        for at, (counts, members) in enumerate(sorted(alike.items())):
            self.entries.append((sum(t * w for _, t, w in members), sum(w for *_, w in members), min(members)[0], len(members)))
            terms, values = self.vector(dict(counts))
            self.postings[at // BLOCK, terms, at % BLOCK] = values
        self.largest = self.postings.max(axis=2).T

    def nearest(self, query: tuple[np.ndarray, np.ndarray], k: int = NEIGHBOURS, without: int = -1) -> list[tuple[float, int]]:
        """The k entries with the largest cosine (similarity, entry), ties to the smaller entry.

        Blocks come in the order of the largest cosine they may hold, a few at a
        time, until none of the rest can change the result.
        """
        terms, values = query
        if not len(terms):
            return []
        bounds = values @ self.largest[terms]
        order = np.argsort(-bounds, kind="stable")
        scores, entries = np.empty(0), np.empty(0, dtype=int)
        for start in range(0, len(order), BLOCKS_AT_ONCE):
            blocks = order[start:start + BLOCKS_AT_ONCE]
            if bounds[blocks[0]] <= 0 or len(entries) == k and bounds[blocks[0]] < scores[-1] - 1e-12:
                break
            found = (values @ self.postings[blocks[:, None], terms]).ravel()
            at = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            hit = (found > 0) & (at != without)
            scores, entries = np.concatenate([scores, found[hit]]), np.concatenate([entries, at[hit]])
            best = np.lexsort((entries, -scores))[:k]
            scores, entries = scores[best], entries[best]
        return list(zip(scores.tolist(), entries.tolist()))

    def vote(self, near: list[tuple[float, int]]) -> float:
        """Toxic share among the neighbours, each weighing its squared similarity.

        Examples without any term vote too, with the weight of one equal text, so
        that a few distant neighbours alone prove little.
        """
        toxic, whole = self.plain_rate, 1.0
        for similarity, at in near:
            toxic += similarity ** 2 * self.entries[at][0] / self.entries[at][1]
            whole += similarity ** 2
        return toxic / whole

    def calibrate(self) -> None:
        """Fit the curve on the entries' votes, by Newton steps on the log loss; an entry of one example doesn't vote for itself."""
        votes, toxic, whole = [self.plain_rate], [self.plain_rate], [1.0]
        for at, entry in enumerate(self.entries):
            weights = self.postings[at // BLOCK, :, at % BLOCK]
            terms = np.flatnonzero(weights)
            votes.append(self.vote(self.nearest((terms, weights[terms]), without=at if entry[3] == 1 else -1)))
            toxic.append(self.entries[at][0])
            whole.append(self.entries[at][1])
        x, y, n = (np.array(v, dtype=float) for v in (votes, toxic, whole))
        design, beta = np.stack([x, np.ones_like(x)], axis=1), np.array([4.0, -2.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
            slope = design.T @ (y - n * p) - 0.01 * beta
            beta = beta + np.clip(np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope), -2, 2)
        self.curve = (max(float(beta[0]), 1e-3), float(beta[1]))

    def probability(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-(self.curve[0] * vote + self.curve[1]))))


def terms_of(word: str) -> list[str]:
    """The word and its beginnings of three to eight letters, marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in range(3, min(len(word), 9)))]


class KnownTerms(dict):
    """For each word, those of its terms that are in `terms`."""

    def __init__(self, terms):
        self.terms = frozenset(terms)

    def __missing__(self, word: str) -> tuple[str, ...]:
        found = tuple(t for t in terms_of(word) if t in self.terms)
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = found
        return found

    def counts(self, text: str | None) -> dict[str, int]:
        return Counter(t for found in map(self.__getitem__, WORDS(text.lower())) for t in found) if text else {}


def labelled_examples(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_class: int) -> DataFrame:
    """Up to `per_class` texts of each label, drawn by a hash of the key: key, toxic, weight (class size / drawn), text."""
    marked = labels.groupBy(F.col(key).alias("key")).agg(F.max(label).alias("toxic")).where("toxic IS NOT NULL")
    known = documents.select(F.col(key).alias("key")).distinct().join(marked, "key")
    sizes = known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n"))
    # The first of a label are among the first of its buckets, so no task ranks all keys of a label.
    order = F.xxhash64(F.lit(5), "key"), "key"
    first = known.withColumn("bucket", F.pmod(F.xxhash64(F.lit(6), "key"), F.lit(DRAW_BUCKETS)))
    for group in (["toxic", "bucket"], ["toxic"]):
        turn = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        first = first.withColumn("turn", turn).where(F.col("turn") <= per_class).drop("turn")
    drawn = first.join(sizes, "toxic").select("key", "toxic", F.greatest(F.lit(1.0), F.col("n") / per_class).alias("weight"))
    # Bounded by per_class and two labels.
    return documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(drawn), "key").select(
        "key", "toxic", "weight", "text")


def telling_terms(examples: DataFrame, limit: int, strength: float) -> list[str]:
    """The terms most associated with either label: chi-squared over the examples of at least `strength`, at most `limit`.

    A longer beginning that occurs in the same texts as a shorter one is left out.
    """
    n, toxic = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic or toxic == n:
        return []
    distinct = map_last_column(examples, lambda: lambda text: (
        sorted({t for w in set(WORDS((text or "").lower())) for t in terms_of(w)}),), "terms array<string>")
    counts = distinct.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t")).where("n >= 3")
    gap = F.col("t") * F.lit(float(n)) - F.col("n") * F.lit(float(toxic))
    chi = gap * gap / (F.col("n") * (F.lit(n + 1.0) - F.col("n"))) / F.lit(float(toxic) * (n - toxic)) * F.lit(float(n))
    rows = counts.withColumn("chi", chi).where(F.col("chi") >= strength).orderBy(F.desc("chi"), "term").limit(limit).collect()
    found = {r.term: (r.n, r.t) for r in rows}
    return [t for t, size in found.items() if found.get(t.removesuffix("-")[:-1] + "-" if t[-1] == "-" else t[:8] + "-") != size]


def term_frequencies(documents: DataFrame, text: str, terms: list[str]) -> tuple[dict[str, int], int]:
    """Over all documents: how many hold each of the terms, and how many there are."""
    def count(batches):
        known, found, total = KnownTerms(terms), Counter(), 0
        for batch in batches:
            for value in batch.column(0):
                found.update(known.counts(value.as_py()).keys())
                total += 1
        yield pa.RecordBatch.from_pydict({"term": ["", *found], "n": pa.array([total, *found.values()], pa.int64())})

    sums = documents.select(text).mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r.term: r.n for r in sums.collect()}
    return found, found.pop("", 0)


def fit_toxicity(documents: DataFrame, labels: DataFrame, corpus: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", per_class: int = 2000, max_terms: int = 1000, strength: float = 15.0) -> ExampleIndex:
    """Index the labelled examples among `documents`; term frequencies come from all of `corpus`.

    At most `per_class` examples of each label and `max_terms` terms are used, so
    the index is bounded and is shared with every task.
    """
    examples = written(labelled_examples(documents, labels, key, text, label, per_class), "toxicity-examples")
    terms = telling_terms(examples, max_terms, strength)
    found, total = term_frequencies(corpus, text, terms)
    index = ExampleIndex({w: float(np.log((1 + total) / (1 + found.get(w, 0))) + 0.1) for w in terms})
    counted = map_last_column(examples, lambda: lambda t, known=KnownTerms(terms): (dict(known.counts(t)),), "counts map<string,int>")
    index.add([(r.key, float(r.toxic), r.weight, r.counts) for r in counted.collect()])
    index.calibrate()
    return index


def score_toxicity(documents: DataFrame, index: ExampleIndex, key: str = "doc_id", text: str = "text",
                   carry: tuple[str, ...] = (), keep_text: bool = False) -> DataFrame:
    """Per document: key, carried columns, text if kept, score, predicted (1 from 0.5) and evidence.

    Evidence lists the nearest examples' keys with their similarity and share of
    toxic labels.  Null and empty texts, and texts without any telling term, get
    the score of examples without one, and no evidence.  Repeated rows keep one
    result row each; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def start():
        index, known, seen = shared.value, KnownTerms(shared.value.idf), {}

        def score(value):
            counts = known.counts(value)
            asked = tuple(sorted(counts.items()))
            if (result := seen.get(asked)) is None:
                query = index.vector(counts)
                near = index.nearest(query)
                chance = index.probability(index.vote(near))
                evidence = [{"example": index.entries[at][2], "similarity": s,
                             "toxic": index.entries[at][0] / index.entries[at][1]} for s, at in near[:3]]
                if len(seen) > CACHED_QUERIES:
                    seen.clear()
                result = seen[asked] = chance, int(chance >= 0.5), evidence
            return result

        return score

    return map_last_column(documents.select(key, *carry, text), start,
                           "score double, predicted int, evidence array<struct<example:bigint,similarity:double,toxic:double>>", keep_text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of them is held out from learning."""
    documents = read_table(spark, sf_dir, "documents").withColumn("held_out", key_bucket("doc_id", 5) == 0)
    index = fit_toxicity(documents.where(~F.col("held_out")), read_table(spark, sf_dir, "labels"), documents)
    return score_toxicity(documents, index, carry=("held_out",))
