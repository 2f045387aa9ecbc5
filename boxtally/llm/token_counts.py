"""Exact byte-level BPE token counts, without producing token ids.

Every piece of text starts as one symbol per UTF-8 byte.  A heap holds the
adjacent pairs that have a merge rank, a doubly linked list the symbols still
standing; the lowest-rank pair is merged until none is left.  The count is the
number of bytes minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from functools import lru_cache
from pathlib import Path

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxtally.llm.rows import map_last_column
from boxtally.sources.tables import read_table

# The split pattern of the byte-level pre-tokenizer, and its white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = "\t-\r \x85\xa0  -     　"
CACHED_CHUNKS = 600_000


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left when no adjacent pair has a merge rank; ties merge the leftmost pair first."""
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(ranks[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
    heapq.heapify(heap)
    left = end
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= end or (symbols[i], symbols[j]) != pair:
            continue
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        after[i] = k = after[j]
        left -= 1
        if k < end:
            before[k] = i
            if (right := (symbols[i], symbols[k])) in ranks:
                heapq.heappush(heap, (ranks[right], i, right))
        if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
            heapq.heappush(heap, (ranks[pair], h, pair))
    return left


class ChunkCounts(dict):
    """Token counts by chunk (a word with its leading space, or white space); computed once per chunk while it is cached."""

    def __init__(self, ranks: dict[tuple[str, str], int], letters: list[str]):
        self.ranks, self.letters = ranks, letters
        self.split = regex.compile(SPLIT.replace(r"\s", f"[{SPACE}]").replace(rf"[^[{SPACE}]", f"[^{SPACE}")
                                   .replace(r"\S", f"[^{SPACE}]")).findall

    def __missing__(self, chunk: str) -> int:
        pieces = self.split(chunk)
        if len(pieces) == 1:
            count = merged_length([self.letters[b] for b in chunk.encode()], self.ranks)
        else:
            count = sum(map(self.__getitem__, pieces))
        if len(chunk) < 64:
            self[chunk] = count
        return count


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary: itself where printable, else the next from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


@lru_cache(maxsize=2)
def token_counter(vocabulary: str):
    """Function of a text giving its token count, for the JSON text of a byte-level BPE tokenizer.

    Strings of added tokens inside a text count as one token each, as the
    tokenizer's own library has it by default.
    """
    spec = json.loads(vocabulary)
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
        raise ValueError("only byte-level BPE vocabularies without a normalizer are supported")
    merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
    counts = ChunkCounts({tuple(m): rank for rank, m in enumerate(merges)}, byte_letters())
    added = [t["content"] for t in spec["added_tokens"]]
    special = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
    chunks = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+").findall

    def count(text: str) -> int:
        if len(counts) > CACHED_CHUNKS:
            counts.clear()
        parts = special.split(text) if special else [text]
        return len(parts) - 1 + sum(sum(map(counts.__getitem__, chunks(part))) for part in parts)

    return count


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = 512, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Per document: key, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > limit).

    `vocabulary` is the path of the tokenizer's JSON file, read once by the
    driver.  A null text counts as empty: 0 bytes, 0 tokens.  Repeated rows keep
    one result row each; other columns are ignored.
    """
    model = Path(vocabulary).read_text(encoding="utf-8")
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = map_last_column(documents.select(F.col(key), F.octet_length(whole).cast("long").alias("n_bytes"),
                                               whole.alias("text")), lambda: one_column(token_counter(model)),
                              "n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def one_column(function):
    return lambda value: (function(value),)


def document_token_counts(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Token counts of every document, to size training batches and find texts over a 512-token window."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
