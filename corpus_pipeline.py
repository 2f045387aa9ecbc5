"""From raw documents to tokenised training text, one written stage after the other.

Each stage takes (spark, docs, sf_dir) and works on all rows that the one before
it kept.  All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxtally.llm.line_dedup import dedup_lines
from boxtally.llm.minhash_dedup import near_duplicates
from boxtally.llm.rows import written
from boxtally.llm.sentence_pieces import encode_texts
from boxtally.llm.source_mix import draw, mixture_plan, with_repeats, word_count
from boxtally.llm.toxicity import fit_toxicity, score_toxicity
from boxtally.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5, as learned from all labels."""
    index = fit_toxicity(docs, read_table(spark, sf_dir, "labels"), docs)
    # Each text goes to Python once, so the other columns are set apart from it.
    named = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")
    kept = score_toxicity(named, index, key="row", keep_text=True).where("predicted = 0")
    return kept.select("row.*", "text").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that an earlier document or line has; documents left without a word go."""
    left = dedup_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with a five-word-shingle similarity of 0.8 or more: that with the smallest doc_id."""
    gone = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them: repeated rows, or none."""
    seed = 17
    sized = docs.select("source", word_count("text").alias("size"), draw("doc_id", seed).alias("draw"))
    plan = mixture_plan(written(sized, "document-sizes"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", word_count("text").alias("size"),
                       draw("doc_id", seed).alias("draw"))
    return with_repeats(rows, plan).where("repeats > 0").select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and SentencePiece ids, begin and end included, for every row of the mix."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("minhash_dedup", keep_one_of_near_duplicates),
    ("source_mix", mix),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
