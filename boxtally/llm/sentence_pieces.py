"""SentencePiece BPE encoding through a table of last tokens, and decoding.

For every prefix of a word, BPE's result ends in one token.  That token is found
among the pieces that end there (matches of an Aho-Corasick automaton): it is the
one that BPE keeps apart from the last token of the prefix before it.  The ids
then follow backwards from the whole word.  Work is linear in the text.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from functools import lru_cache
from pathlib import Path

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxtally.llm.rows import map_last_column
from boxtally.sources.tables import read_table

SPACE = "▁"
CACHED_WORDS = 600_000
NEVER = float("inf")


class PieceCodec:
    """Encoder and decoder of one SentencePiece BPE model with byte fallback and the identity normalizer."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = range(sp.get_piece_size())
        self.begin, self.end, self.unknown = sp.bos_id(), sp.eos_id(), sp.unk_id()
        self.bytes = {int(sp.id_to_piece(i)[3:-1], 16): i for i in size if sp.is_byte(i)}
        normal = {sp.id_to_piece(i): i for i in size
                  if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))}
        if any(SPACE in p.lstrip(SPACE) for p in normal) or len(self.bytes) != 256:
            raise ValueError("only models with byte fallback whose pieces start at white space are supported")
        self.ids = normal
        self.rank = {p: -sp.get_score(i) for p, i in normal.items()}
        self.surface = {i: p.replace(SPACE, " ").encode() for p, i in normal.items()}
        self.surface |= {i: bytes([b]) for b, i in self.bytes.items()} | {self.unknown: " ⁇ ".encode()}
        # For each piece, the symbols at its left and right edge over time, each with the rank that ends it.
        self.left: dict[str, list[tuple[str, float]]] = {}
        self.right: dict[str, list[tuple[str, float]]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in sorted(normal, key=len):
            if len(piece) == 1 or self._learn(piece):
                self.left.setdefault(piece, [(piece, NEVER)])
                self.right.setdefault(piece, [(piece, NEVER)])
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.apart: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        # A line break without a piece of its own never merges, so it may part words too.
        line = "" if any("\n" in p for p in normal) else "\n"
        self.split = re.compile(f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+" + f"|{line}" * bool(line)).findall

    def _learn(self, piece: str) -> bool:
        """Merge the piece's characters as BPE does and keep its edges; False if BPE never makes this piece."""
        parts, rank, last = list(piece), self.rank, None
        while len(parts) > 1:
            best, at = min((rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == NEVER:
                return False
            last = parts[at], parts[at + 1]
            parts[at:at + 2] = [last[0] + last[1]]
        own = rank[piece]
        self.left[piece] = [(s, min(r, own)) for s, r in self.left[last[0]]] + [(piece, NEVER)]
        self.right[piece] = [(s, min(r, own)) for s, r in self.right[last[1]]] + [(piece, NEVER)]
        return True

    def _stay_apart(self, first: str, second: str) -> bool:
        """Whether BPE over both pieces' text never merges across their border.

        A merge across would join the symbols standing at the border at its rank.
        On equal ranks the pair further left goes first.
        """
        for a, ends_a in self.right[first]:
            for b, ends_b in self.left[second]:
                across = self.rank.get(a + b, NEVER)
                if across < ends_a and across <= ends_b and across < NEVER:
                    return False
        return True

    def _word(self, word: str) -> bytes:
        last: list[str | None] = [None] * (len(word) + 1)
        apart = self.apart
        for at, piece in self.automaton.iter(word):
            before = last[at + 1 - len(piece)]
            if before is not None:
                if (ok := apart.get((before, piece))) is None:
                    ok = apart[before, piece] = self._stay_apart(before, piece)
                if not ok:
                    continue
            last[at + 1] = piece
        ids, at = [], len(word)
        while at:
            if piece := last[at]:
                ids.append(self.ids[piece])
                at -= len(piece)
            else:  # no piece has this character: its bytes stand for it
                at -= 1
                ids += [self.bytes[b] for b in reversed(word[at].encode())]
        return array("I", reversed(ids)).tobytes()

    def encode(self, text: str) -> array:
        """The ids of a text, begin and end ids included."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if len(self.apart) > CACHED_WORDS:
            self.apart.clear()
        parts, words = [], self.words
        for word in self.split(SPACE + text.replace(" ", SPACE)) if text else ():
            if (ids := words.get(word)) is None:
                ids = self._word(word)
                if len(word) < 64:
                    words[word] = ids
            parts.append(ids)
        ids = array("I", [self.begin])
        ids.frombytes(b"".join(parts))
        ids.append(self.end)
        return ids

    def forget(self) -> None:
        """Free the remembered words and borders."""
        self.words.clear()
        self.apart.clear()

    def decode(self, ids) -> str:
        """The text of ids; begin, end and other control ids have none."""
        surface = self.surface
        out = b"".join([surface[i] for i in ids if i in surface])
        return out.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=2)
def piece_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_texts(documents: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key and ids array<int>, begin and end ids included.

    `model` is the path of the model file, read once by the driver.  A null text
    is encoded as an empty one (begin and end only).  Repeated rows keep one
    result row each; other columns are ignored.
    """
    proto = Path(model).read_bytes()

    def start():
        codec = piece_codec(proto)
        return lambda value: (codec.encode(value or ""),)

    return map_last_column(documents.select(key, text), start, "ids array<int>", finish=lambda: piece_codec(proto).forget())


def decode_ids(encoded: DataFrame, model: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Per row: key and the decoded text; null ids give an empty text."""
    proto = Path(model).read_bytes()

    def start():
        codec = piece_codec(proto)
        return lambda value: (codec.decode(value or ()),)

    return map_last_column(encoded.select(key, ids), start, "text string")


def round_trip(documents: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text in one pass: key, n_tokens, and SHA-256 of the ids and of the decoded text.

    Ids are hashed as little-endian unsigned 32-bit integers, the text as UTF-8.
    Nulls and repeated rows are treated as in `encode_texts`.
    """
    proto = Path(model).read_bytes()

    def start():
        codec = piece_codec(proto)

        def digest(value):
            ids = codec.encode(value or "")
            decoded = codec.decode(ids)
            return len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

        return digest

    return map_last_column(documents.select(key, text), start,
                           "n_tokens long, ids_sha256 string, decoded_sha256 string",
                           finish=lambda: piece_codec(proto).forget())


def document_piece_digests(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Token count and digests of every document's SentencePiece round trip, to prove a tokenised corpus unchanged."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return round_trip(read_table(spark, sf_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
