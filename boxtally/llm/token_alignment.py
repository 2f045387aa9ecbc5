"""How the tokens of two tokenizers correspond, text by text and over the whole corpus.

Equal texts are brought together first, so each distinct text is tokenised and
aligned once and counts as often as it occurs.  Tokens of both sides are byte ranges of
the same text; two tokens are linked where their ranges overlap.  Measures that need
counts of the whole corpus follow in a join, and go back to the documents by digest.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxtally.llm.rows import map_last_column, written
from boxtally.llm.token_counts import SPLIT, byte_letters
from boxtally.sources.tables import read_table

ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "links array<struct<a:int,b:int,n:int>>")


class TokenSide:
    """What the ids of one tokenizer stand for: their bytes, lengths, and names followed by either of two separators."""

    def __init__(self, tokens: dict[int, bytes], inner: str, last: str):
        ids = range(max(tokens) + 1)
        table = lambda values: np.array(values, dtype=object)
        self.bytes = table([tokens.get(i, b"") for i in ids])
        self.sizes = np.array([len(tokens.get(i, b"")) for i in ids])
        self.names = table([f"{i}{inner}" for i in ids] + [f"{i}{last}" for i in ids])

    def spells(self, ids: np.ndarray, whole: bytes) -> bool:
        return b"".join(self.bytes[ids].tolist()) == whole


class TokenAligner:
    """Aligns a byte-level BPE tokenizer (A) with a SentencePiece model (B)."""

    def __init__(self, vocabulary: str, model: bytes):
        spec = json.loads(vocabulary)
        special = {t["id"] for t in spec["added_tokens"]}
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        tokens = {i: bytes(map(value.__getitem__, t)) for t, i in spec["model"]["vocab"].items() if i not in special}
        # Ids follow the order of the merges, so they are the ranks that this encoder asks for.
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks={t: i for i, t in tokens.items()}, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.side_a = TokenSide(tokens, ",", "|")
        pieces = {i: self.b.id_to_piece(i) for i in range(self.b.get_piece_size())}
        self.side_b = TokenSide({i: bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                 for i, p in pieces.items()}, ",", ";")

    def align(self, text: str) -> tuple:
        """Token, group and link counts, digest of the groups, and each linked id pair with its number of links.

        Tokens that don't spell the text exactly can't be aligned: the text then has none.
        """
        whole, side_a, side_b = b" " + text.encode(), self.side_a, self.side_b
        a, b = np.array(self.a.encode_ordinary(" " + text)), np.array(self.b.encode(text))
        if not (side_a.spells(a, whole) and side_b.spells(b, whole)):
            return 0, 0, 0, 0, "", []
        a_ends, b_ends = side_a.sizes[a].cumsum(), side_b.sizes[b].cumsum()
        in_a, in_b = np.zeros(len(whole) + 1, dtype=bool), np.zeros(len(whole) + 1, dtype=bool)
        in_a[a_ends] = in_b[b_ends] = True
        a_last, b_last = in_b[a_ends], in_a[b_ends]
        # A group's A tokens stand before its B tokens: the place of each token among all.
        ends = np.concatenate([[-1], np.flatnonzero(b_last)])
        a_place = np.arange(len(a)) + ends[a_last.cumsum() - a_last] + 1
        names = np.empty(len(a) + len(b), dtype=object)
        is_b = np.ones(len(names), dtype=bool)
        is_b[a_place] = False
        names[a_place] = side_a.names[a + a_last * len(side_a.sizes)]
        names[is_b] = side_b.names[b + b_last * len(side_b.sizes)]
        # Between two neighbouring token ends of either side lies exactly one pair of overlapping tokens.
        cuts = np.flatnonzero(in_a | in_b)
        linked = a[np.searchsorted(a_ends, cuts)] << 32 | b[np.searchsorted(b_ends, cuts)]
        pairs, n = np.unique(linked, return_counts=True)
        return (len(a), len(b), int(a_last.sum()), len(cuts), hashlib.sha256("".join(names.tolist())[:-1].encode()).hexdigest(),
                list(zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist(), n.tolist())))


@lru_cache(maxsize=1)
def token_aligner(vocabulary: str, model: bytes) -> TokenAligner:
    return TokenAligner(vocabulary, model)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per linked id pair (a, b): count, the documents that hold it, and whether no other pair of its a has more."""
    counts = written(aligned.select("copies", F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(
        F.sum("copies").alias("count")), "token-pairs")
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    return written(counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best")), "token-pairs")


def align_tokens(documents: DataFrame, vocabulary: str, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    `vocabulary` and `model` are the paths of a byte-level BPE tokenizer's JSON file
    and of a SentencePiece model, read once by the driver.  Groups are the shortest
    stretches at whose ends tokens of both sides end.  n_best counts the links whose
    id pair is in at least as many documents as any other pair of the same A id;
    count_sum adds up the pairs' document counts over all links.  Null and empty texts,
    and texts that a tokenizer can't spell exactly, have zeros and an empty digest.
    Repeated rows keep one result row each; other columns are ignored.
    """
    files = Path(vocabulary).read_text(encoding="utf-8"), Path(model).read_bytes()
    named = documents.select(F.col(key).alias("key"), F.when(F.col(text) != "", F.col(text)).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    distinct = named.where("text IS NOT NULL").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    aligned = written(map_last_column(distinct.select(digest, "copies", "text"), lambda: token_aligner(*files).align, ALIGNED),
                      "aligned-texts")
    # Spark broadcasts the pairs only while their file is small; beyond that both sides are shuffled.
    scored = aligned.select("digest", F.explode("links").alias("l")).select("digest", "l.*").join(
        pair_counts(aligned), ["a", "b"]).groupBy("digest").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    measures = aligned.drop("links", "copies").join(scored, "digest", "left")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return named.select("key", digest).join(measures, "digest", "left").select(
        F.col("key").alias(key), *map(zero, ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")),
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def document_token_alignment(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """How two public tokenizers' tokens correspond in every document, to carry token-level data from one to the other."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"))
