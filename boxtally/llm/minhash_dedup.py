"""Near-duplicate documents by HyperMinHash sketches, confirmed on their full shingle sets.

A sketch has one register per bucket of shingle hashes: the leading zeros of the
bucket's smallest hash and a few bits after them.  Documents that agree in a band
of registers may be alike.  Such documents form groups; inside a group, blocks are
compared with each other: first by the sketches' estimate, corrected for registers
that agree by chance, then exactly.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxtally.llm.components import Forest, connected_components
from boxtally.llm.rows import map_last_column, written
from boxtally.sources.tables import read_table

BANDS, ROWS = 48, 8
REGISTERS = BANDS * ROWS
VALUE_BITS, KEPT_BITS = 40, 8
BLOCK = 256
CACHED_WORDS = 300_000
STEP = np.uint64(0x9E3779B97F4A7C15)
# For an empty bucket, the order in which it looks for a filled one to copy.
TURNS = np.random.default_rng(7).permuted(np.tile(np.arange(REGISTERS, dtype=np.uint16), (REGISTERS, 1)), axis=1)
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, width: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles, letters A-Z lower-cased; one for the whole text if it is shorter."""
    words = (text or "").encode().lower().split()  # bytes: only ASCII letters and white space count
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        joined = mixed(joined * STEP + hashes[i:len(words) - width + 1 + i])
    return np.unique(joined)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """REGISTERS numbers of 16 bits; an empty bucket copies the filled one that comes first in its order."""
    smallest = np.full(REGISTERS, 1 << VALUE_BITS, np.int64)
    bucket = (shingles >> np.uint64(VALUE_BITS)).astype(np.int64) % REGISTERS
    np.minimum.at(smallest, bucket, (shingles & np.uint64((1 << VALUE_BITS) - 1)).astype(np.int64))
    filled = np.flatnonzero(smallest < 1 << VALUE_BITS)
    length = np.frexp(smallest[filled].astype(float))[1]  # bits of the value
    tail = (smallest[filled] << (VALUE_BITS - length)) >> (VALUE_BITS - KEPT_BITS - 1) & ((1 << KEPT_BITS) - 1)
    codes = (VALUE_BITS - length) << KEPT_BITS | tail
    registers = np.zeros(REGISTERS, np.uint16)
    registers[filled] = codes
    empty = np.flatnonzero(smallest == 1 << VALUE_BITS)
    registers[empty] = codes[TURNS[np.ix_(empty, filled)].argmin(axis=1)]
    return registers


@lru_cache(maxsize=1024)
def chance_agreement(load_a: int, load_b: int) -> float:
    """Probability that two registers agree although their smallest hashes differ.

    A load is the base-2 logarithm, times 4, of the shingles in a bucket.
    """
    zeros = np.arange(VALUE_BITS - KEPT_BITS)[:, None]
    low = 2.0 ** -(zeros + 1) * (1 + np.arange(1 << KEPT_BITS) / (1 << KEPT_BITS))
    high = low + 2.0 ** -(zeros + 1 + KEPT_BITS)
    share = lambda load: (1 - low) ** (2 ** (load / 4)) - (1 - np.minimum(high, 1)) ** (2 ** (load / 4))
    return float((share(load_a) * share(load_b)).sum())


def estimates(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of one sketch with others, corrected for chance agreements."""
    load = lambda n: max(0, round(4 * np.log2(max(n / REGISTERS, 1))))
    chance = chance_agreement(load(size), load(float(np.median(sizes))))
    return ((others == one).mean(axis=1) - chance) / (1 - chance)


def linked_pairs(keys: list[int], sets: list[np.ndarray], left: int, percent: int) -> list[tuple[int, int]]:
    """Edges that connect all documents linked to each other in a block pair, each confirmed on the full sets.

    The first `left` documents are compared with the rest, or all with each other
    if there is no rest.  Pairs already connected need no further check.  The
    estimate may rule a pair out only from six standard errors below the limit.
    """
    sketches, sizes = np.array([sketch(s) for s in sets]), np.array([len(s) for s in sets])
    exact: dict[int, frozenset] = {}
    whole = lambda i: exact.get(i) or exact.setdefault(i, frozenset(sets[i].tolist()))
    forest, edges = Forest(), []
    for i in range(1 if left == len(keys) else left, len(keys)):
        others = np.arange(min(i, left))
        ratio = np.minimum(sizes[others], sizes[i]) * 100 >= percent * np.maximum(sizes[others], sizes[i])
        others = others[ratio]
        if not len(others):
            continue
        likely = estimates(sketches[i], sketches[others], int(sizes[i]), sizes[others])
        independent = np.minimum(REGISTERS, np.minimum(sizes[others], sizes[i])) / 2
        others = others[np.argsort(-likely, kind="stable")][: int((likely >= percent / 100 - 6 * np.sqrt(0.16 / independent)).sum())]
        for j in others.tolist():
            if forest.root(i) != forest.root(j):
                shared = len(whole(i) & whole(j))
                if 100 * shared >= percent * (int(sizes[i]) + int(sizes[j]) - shared):
                    forest.join(i, j)
                    edges.append((keys[i], keys[j]))
    return edges


def sketched(documents: DataFrame, width: int) -> DataFrame:
    """key, n_shingles, a fingerprint of the shingle set and the sketch (both null for an empty set)."""
    def start():
        known = WordHashes()

        def describe(text):
            shingles = shingle_hashes(text, width, known)
            if not len(shingles):
                return 0, None, None
            return len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), sketch(shingles).tobytes()

        return describe

    return map_last_column(documents, start, "n_shingles long, fingerprint binary, sketch binary")


def block_links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed edges (a, b) among members (family, block_a, block_b, block, key, text), a block pair at a time."""
    def run(batches):
        known = WordHashes()
        rows = ((tuple(c[i].as_py() for c in batch.columns)) for batch in batches for i in range(batch.num_rows))
        for (_, first, _), members in groupby(rows, key=lambda row: row[:3]):
            members = [(row[4], row[3] == first, shingle_hashes(row[5], width, known)) for row in members]
            edges = linked_pairs([m[0] for m in members], [m[2] for m in members], sum(m[1] for m in members), percent)
            if edges:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*edges)], names=["a", "b"])

    pair = ["family", "block_a", "block_b"]
    dealt = members.select(*pair, "block", "key", "text").repartition(*pair).sortWithinPartitions(*pair, "block", "key")
    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: key, n_shingles, component_id (smallest key it is linked to, directly or not) and kept.

    Documents are linked if their sets of `width`-word shingles have a Jaccard
    similarity of at least `percent` / 100.  One document of each component is kept:
    that with the smallest key.  Null texts and texts without words have no
    shingles and are linked with nothing.  Equal rows are linked and, sharing one
    key, kept alike; rows with a null key stand alone.  Keys are whole numbers;
    other columns are ignored.
    """
    source = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    known = written(sketched(source, width), "sketches")
    equal = known.where("key IS NOT NULL AND fingerprint IS NOT NULL").groupBy("fingerprint").agg(F.min("key").alias("leader"))
    equal = written(equal, "equal-sets")
    leaders = known.select("key", "fingerprint", "sketch").join(
        equal, (F.col("key") == F.col("leader")) & (known["fingerprint"] == equal["fingerprint"])).select("key", "sketch")
    bands = leaders.select("key", F.posexplode(F.array(*(
        F.xxhash64(F.substring("sketch", 2 * ROWS * i + 1, 2 * ROWS)) for i in range(BANDS)))).alias("band", "part"))
    bands = bands.select("key", F.xxhash64("band", "part").alias("band"))
    meeting = bands.groupBy("band").agg(F.min("key").alias("b"), F.max("key").alias("most")).where("b != most")
    families = connected_components(bands.join(meeting, "band").where("key != b").select(F.col("key").alias("a"), "b"))
    families = written(families, "families")
    # A family is cut into blocks of about BLOCK documents; every two of its blocks meet in one place.
    sizes = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = families.join(sizes, "component").select("node", "component", block.alias("block"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    # A family's texts are far more than its stored keys suggest to the planner.
    members = placed.hint("merge").join(source, F.col("node") == F.col("key")).select(
        F.col("component").alias("family"), F.least("block", "other").alias("block_a"),
        F.greatest("block", "other").alias("block_b"), "block", "key", "text")
    linked = connected_components(written(block_links(members, width, percent), "links"))
    named = equal.join(linked, F.col("leader") == F.col("node"), "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("component", "leader").alias("component"))
    result = known.join(named, (F.col("fingerprint") == F.col("of")) & F.col("key").isNotNull(), "left")
    return result.select(F.col("key").alias(key), "n_shingles", F.coalesce("component", "key").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-identical texts every document belongs to, by two-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), width=2)
