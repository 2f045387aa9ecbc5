"""Quality rules as a short-circuit cascade.

A document is kept if it passes every rule.  Which rule comes first changes only
the work: a sample gives each rule's cost and the share of documents it rejects,
and rules run in the order of rejection per cost, each only on what is left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxtally.llm.source_mix import WORD
from boxtally.sources.tables import read_table

SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """`fails` is true for documents to reject; `work` counts the characters or numbers it has to look at."""

    name: str
    fails: Column
    work: Column


def letters_in(pattern: str) -> Column:
    """Characters of the text that match none of the pattern's runs."""
    return F.char_length(F.regexp_replace("text", pattern, ""))


def rules() -> list[Rule]:
    """The cascade's rules over text and the measures of `measured`."""
    one, whole = F.lit(1.0), F.greatest(F.char_length("text"), F.lit(1)).cast("double")
    mean = F.col("word_chars") / F.col("n_words")
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * F.col("word_chars"), one),
        Rule("word_length", (mean < 2) | (mean > 20), one),
        Rule("repeated_lines", F.col("n_dup_lines") > 0.3 * F.col("n_lines"), one),
        Rule("few_letters", letters_in(r"[^\p{L}]+") < 0.5 * F.col("word_chars"), whole),
        Rule("shouting", letters_in(r"[^\p{Lu}]+") > 0.5 * F.col("word_chars"), whole),
        Rule("cut_lines", F.regexp_count("text", F.lit(r"(?:\.\.\.|…)\s*(?:\n|$)")) > 0.3 * F.col("n_lines"), whole),
    ]


def bound(value: Column, use) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def joined(hashes: Column, step: int) -> Column:
    """Hashes of runs twice as long: each one combined with the one `step` places on."""
    length = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, length), F.slice(hashes, step + 1, length), lambda a, b: F.xxhash64(a, b))


def window_hashes(words: Column) -> Column:
    """A hash of every run of eight words."""
    pairs = bound(F.transform(words, lambda w: F.xxhash64(w)), lambda h: joined(h, 1))
    return bound(bound(pairs, lambda h: joined(h, 2)), lambda h: joined(h, 4))


def covered_words(windows: Column) -> Column:
    """Number of words inside windows whose hash occurs at least twice."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    at = lambda s, k: F.get(s, k)["h"]
    repeated = bound(ordered, lambda s: F.filter(
        F.transform(s, lambda x, k: F.when((x["h"] == at(s, k - 1)) | (x["h"] == at(s, k + 1)), x["i"])),
        lambda i: i.isNotNull()))
    start = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(F.sort_array(repeated), start,
                       lambda s, i: F.struct((s["total"] + F.least(F.lit(WINDOW), i - s["last"])).alias("total"),
                                             i.alias("last")), lambda s: s["total"])


def measured(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Key, text and the measures that the rules read."""
    base = documents.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    base = base.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), 0)).withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    base = base.withColumn("windows", window_hashes(F.col("words")))
    return base.select(
        key, "text", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        letters_in(SYMBOLS).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), covered_words(F.col("windows")))
        .otherwise(0).cast("long").alias("n_repeat_words"))


def ordered_rules(sample: DataFrame, candidates: list[Rule]) -> list[Rule]:
    """The rules by rejection per cost on a measured sample, the best first; ties by name."""
    stats = sample.agg(*(F.avg(F.coalesce(r.fails, F.lit(False)).cast("int")).alias(f"{r.name}_rejects") for r in candidates),
                       *(F.avg(r.work).alias(f"{r.name}_cost") for r in candidates)).first()
    gain = lambda r: (stats[f"{r.name}_rejects"] or 0) / max(stats[f"{r.name}_cost"] or 1, 1)
    return sorted(candidates, key=lambda r: (-gain(r), r.name))


def quality_verdicts(documents: DataFrame, key: str = "doc_id", text: str = "text", sample_rate: float = 0.01) -> DataFrame:
    """Per document: key, the measures, base_failed, kept and rejected_by (the first failing rule, else null).

    base_failed: fewer than 20 words, or over 30 % of them in repeated eight-word
    windows.  Null and empty texts have no words and fail it.  Repeated rows keep
    one result row each; other columns are ignored.  The sample only orders the
    rules: every document's verdict is that of all rules.
    """
    order = ordered_rules(measured(documents.sample(sample_rate, 11), key, text), rules())
    measures = measured(documents, key, text)
    cascade = F.when(F.col("base_failed"), F.lit("base"))
    for rule in order:
        cascade = cascade.when(rule.fails, F.lit(rule.name))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measures.withColumn("base_failed", failed).withColumn("rejected_by", cascade).select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.col("rejected_by").isNull().alias("kept"), "rejected_by")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and the keep or reject verdict of every document."""
    return quality_verdicts(read_table(spark, sf_dir, "documents"))
