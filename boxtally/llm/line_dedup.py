"""Repeated lines removed: exact copies by hash, near duplicates through a deletion-neighbourhood join.

Copies go however short they are.  Two longer lines are near duplicates if their edit distance over words is at most one:
one word changed, added or missing.  Every line emits the hashes of its variants
with one word left out; lines that share a variant are joined, the distance is
verified on the words, and only the earliest line stays.  Scripts written without
spaces have no words to tell apart, so there each character counts as one.

Variants of all lines would outweigh the text.  A line is spared them if neither
its first nor its last half occurs in another line: one edit leaves one of the
two untouched, so such a line has no near duplicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxtally.llm.rows import written
from boxtally.sources.tables import read_table

# One changed word makes another line of a short one: near duplicates have so many words, or so many characters
# where the script has no spaces (about five words).
MIN_WORDS = 5
MIN_CHARS = 10
# Thai, Lao, Burmese, Khmer, kana and Chinese characters.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"


def words_of(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def parts_of(line: Column, words: Column) -> Column:
    """The words of the line, with every character of an unspaced script on its own."""
    # Such characters take three bytes or more, so most lines need no search for them.
    unspaced = (F.octet_length(line) >= F.char_length(line) + 2) & line.rlike(f"[{UNSPACED}]")
    return F.when(unspaced, F.regexp_extract_all(line, F.lit(rf"[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]+"), 0)).otherwise(words)


def anchors(words: Column, count: Column) -> Column:
    """Hashes of the first and last m words, m being the largest power of two up to half the line.

    Lines that differ in length by one word meet too: where m changes between the
    two lengths, the longer line also emits the anchors of the shorter one.
    """
    half = lambda n: F.pow(F.lit(2.0), F.floor(F.log2(n / 2.0) + 1e-9)).cast("int")
    ends = lambda m: (F.xxhash64(F.lit(0), m, F.slice(words, 1, m)), F.xxhash64(F.lit(1), m, F.slice(words, -m, m)))
    shorter = F.greatest(count - 1, F.lit(2))
    return F.when(half(count) == half(shorter), F.array(*ends(half(count)))).otherwise(
        F.array(*ends(half(count)), *ends(half(shorter))))


def line_keys(documents: DataFrame) -> DataFrame:
    """One row per line of (doc, text): doc, line (from 0), its hash (null without a word) and its anchors (null if too short for near duplicates).

    Blank lines are left in: filtering them here would split every line into words twice.
    """
    lines = documents.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    split = lines.withColumn("words", words_of(F.col("content"))).withColumn("parts", parts_of(F.col("content"), F.col("words")))
    counted = split.withColumn("n", F.size("parts"))
    long = (F.size("words") >= MIN_WORDS) | (F.col("n") >= MIN_CHARS)
    return counted.select("doc", "line", F.when(F.size("words") > 0, F.xxhash64("words")).alias("hash"),
                          F.when(long, anchors(F.col("parts"), F.col("n"))).alias("anchors"))


def without(words: Column, at: Column) -> Column:
    """The words without the one at index `at` (from 0); -1 leaves all."""
    return F.when(at < 0, words).otherwise(
        F.concat(F.slice(words, 1, F.greatest(at, F.lit(0))), F.slice(words, at + 2, F.size(words))))


def near_duplicates(candidates: DataFrame) -> DataFrame:
    """The (doc, line) of candidates (doc, line, words) that have an earlier near duplicate."""
    # Each word becomes eight bytes, so leaving one out is a cut at a known place, and only equal word sequences share a hash.
    codes, gap = F.col("codes"), F.col("gap")
    coded = candidates.select("doc", "line", F.size("words").alias("n"), F.unhex(F.array_join(
        F.transform("words", lambda word: F.lpad(F.hex(F.xxhash64(word)), 16, "0")), "")).alias("codes"))
    rest = F.when(gap < 0, codes).otherwise(
        F.concat(F.substring(codes, F.lit(1), 8 * gap), F.substring(codes, 8 * gap + 9, F.octet_length(codes))))
    hashed = coded.select("doc", "line", "codes", F.explode(F.sequence(F.lit(-1), F.col("n") - 1)).alias("gap")).select(
        "doc", "line", "gap", F.xxhash64(rest).alias("rest"))
    # A changed word leaves the same gap in both lines (slot = gap); an added one leaves a gap in the longer line only.
    slots = F.when(F.col("gap") < 0, F.array(F.lit(-1))).otherwise(F.array(F.lit(-1), F.col("gap")))
    variants = hashed.select("doc", "line", "gap", F.explode(slots).alias("slot"), "rest").select(
        "doc", "line", "gap", F.xxhash64("rest", "slot").alias("variant"),
        ((F.col("slot") < 0) & (F.col("gap") >= 0)).alias("longer"))
    order = F.struct("doc", "line", "gap")
    first = variants.groupBy("variant").agg(
        F.min(F.when(~F.col("longer"), order)).alias("same"), F.min(F.when(F.col("longer"), order)).alias("long"),
        F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Lines with a gap meet whole lines, and whole lines meet lines with a gap; two longer lines prove nothing.
    whole = (F.col("gap") < 0)
    found = F.when(F.col("longer"), F.col("same")).when(whole, F.least("same", "long")).otherwise(F.col("same"))
    # Both sides are many times larger than the stored lines from which the planner would guess their size.
    matches = variants.hint("merge").join(first, "variant").withColumn("first", found).where(
        F.col("first").isNotNull()).where(F.struct(F.col("first.doc"), F.col("first.line")) < F.struct("doc", "line")).groupBy("doc", "line").agg(
        F.min(F.struct("first", "gap")).alias("match")).select("doc", "line", "match.gap", "match.first")
    kept = candidates.select(F.col("doc").alias("first_doc"), F.col("line").alias("first_line"),
                             F.col("words").alias("first_words"))
    return matches.join(candidates, ["doc", "line"]).join(
        kept, (F.col("first.doc") == F.col("first_doc")) & (F.col("first.line") == F.col("first_line"))).where(
        without(F.col("words"), F.col("gap")) == without(F.col("first_words"), F.col("first.gap"))).select("doc", "line")


def repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document that loses lines: key and removed, the sorted numbers (from 0) of its lines to remove.

    A line goes if an equal or near-equal line stands earlier, by key and then by
    line number.  Blank lines stay.  Null and empty texts lose nothing.
    Rows with an equal key count as one document and lose the same lines; rows
    with a null key take no part.
    """
    keyed = documents.select(F.col(key).alias("doc"), F.col(text).alias("text")).where(F.col("doc").isNotNull())
    lines = written(line_keys(keyed), "line-keys").where("hash IS NOT NULL")
    firsts = lines.groupBy("hash").agg(F.min(F.struct("doc", "line")).alias("first"), F.count(F.lit(1)).alias("n"))
    again = lines.select("doc", "line", "hash").join(firsts.where("n > 1"), "hash").where(
        F.struct("doc", "line") > F.col("first")).select("doc", "line")
    spread = lines.select("hash", F.explode("anchors").alias("anchor"))
    shared = spread.groupBy("anchor").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low != high")
    meeting = lines.select("doc", "line", "hash", F.explode("anchors").alias("anchor")).join(
        shared, "anchor", "left_semi").groupBy("hash").agg(F.min(F.struct("doc", "line")).alias("first"))
    wanted = meeting.groupBy(F.col("first.doc").alias("doc")).agg(F.collect_list("first.line").alias("wanted"))
    candidates = written(
        keyed.join(wanted, "doc").select("doc", F.split("text", "\n").alias("lines"), F.explode("wanted").alias("line"))
        .select("doc", "line", F.get("lines", F.col("line")).alias("content"))
        .select("doc", "line", parts_of(F.col("content"), words_of(F.col("content"))).alias("words")), "near-lines")
    return again.union(near_duplicates(candidates)).groupBy(F.col("doc").alias(key)).agg(
        F.sort_array(F.collect_set("line")).alias("removed"))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the numbered lines; unchanged where removed is null."""
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    return F.when(removed.isNull(), text).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))


def dedup_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, all columns, with repeated lines removed from their texts as `repeated_lines` finds them."""
    removed = repeated_lines(documents, key, text).select(F.col(key).alias("line_key"), F.col("removed").alias("line_list"))
    joined = documents.join(removed, documents[key] == removed["line_key"], "left")
    return joined.select(*(without_lines(documents[c], removed["line_list"]).alias(c) if c == text else documents[c]
                           for c in documents.columns))


def document_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The lines to remove from every document that repeats lines of earlier ones."""
    found = repeated_lines(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.size("removed").alias("n_removed"), "removed")
