"""Conversations as training text, one example per assistant turn.

An example is all turns up to and including one reply, and only that reply is
trained on.  Every example of a conversation is a prefix of the same text, so the
text is stored once and an example is a pair of offsets in it.  Offsets count UTF-8
bytes, so that a reader cuts a span without decoding what stands before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>\n"
# What may follow the first character, '<' or '[', of the control strings of common chat templates.
CONTROL_REST = r"(?:\|\w+\|>|/?s>|/?INST\]|</?SYS>>)"


def disarmed(text: Column) -> Column:
    """The text with one more backslash after the first character of every control string."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*{CONTROL_REST})", r"$1\\")


def rearmed(text: Column) -> Column:
    """The text that `disarmed` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*{CONTROL_REST})", "$1")


def format_turns(conversations: DataFrame, trained: str = "assistant") -> DataFrame:
    """Per turn: conv_id, position (from 1), part (its text in the template), loss_start and loss_end.

    The parts of a conversation, joined by position, are its text.  A turn of the
    `trained` role is also an example: the text up to loss_end, with the bytes from
    loss_start on to learn; both are null for other turns.  A null role or text
    counts as empty.  Rows without a turn number come last; rows of one turn go by
    role and text, and repeated rows all stay.  Other columns are ignored.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    parts = rows.withColumns({
        "position": F.row_number().over(order),
        "head": F.concat(F.lit(TURN), F.url_encode("role"), F.lit("\n")),
        "body": disarmed(F.col("text")),
    }).withColumn("part", F.concat("head", "body", F.lit(END)))
    before = F.coalesce(F.sum(F.octet_length("part")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    start = F.when(F.col("role") == trained, before + F.octet_length("head"))
    return parts.withColumn("loss_start", start).select(
        "conv_id", "position", "part", "loss_start", (F.col("loss_start") + F.octet_length("body")).alias("loss_end"))


def conversation_texts(turns: DataFrame) -> DataFrame:
    """Per conversation: conv_id, text, and examples (position, loss_start, loss_end) in order.

    A conversation is one text here and has to fit in a row.
    """
    parts = F.array_sort(F.collect_list(F.struct("position", "part", "loss_start", "loss_end")))
    examples = F.transform(F.filter("parts", lambda p: p["loss_start"].isNotNull()), lambda p: F.struct(
        p["position"].alias("position"), p["loss_start"].alias("loss_start"), p["loss_end"].alias("loss_end")))
    return turns.groupBy("conv_id").agg(parts.alias("parts")).select(
        "conv_id", F.array_join(F.col("parts.part"), "").alias("text"), examples.alias("examples"))


def span(text: Column, start: Column, end: Column) -> Column:
    """The text between two byte offsets."""
    return F.substring(text.cast("binary"), (start + 1).cast("int"), (end - start).cast("int")).cast("string")


def example_texts(texts: DataFrame) -> DataFrame:
    """Every example written out: conv_id, position, context, reply.

    The contexts of a conversation repeat its turns, so they grow with the square
    of its length; trainers that can cut spans should read `conversation_texts`.
    """
    return texts.select("conv_id", "text", F.explode("examples").alias("e")).select(
        "conv_id", "e.position", span(F.col("text"), F.lit(0), F.col("e.loss_start")).alias("context"),
        span(F.col("text"), F.col("e.loss_start"), F.col("e.loss_end")).alias("reply"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations gets back, as digests to compare with the source.

    Per conversation: conv_id, n_turns, turns_sha256 (role, line break, text, line
    break per turn), loss_chars and loss_sha256 (all trained text), formatted_chars,
    n_examples and context_chars.  The last two and all trained text come from the
    written-out examples, one per reply, each with every turn before it.
    """
    texts = conversation_texts(format_turns(conversations))
    examples = example_texts(texts).select(F.col("conv_id").alias("example_of"), "position", rearmed(F.col("reply")).alias("reply"),
                                           F.char_length("context").cast("long").alias("context_chars"))
    learned = examples.groupBy("example_of").agg(
        F.array_sort(F.collect_list(F.struct("position", "reply"))).alias("replies"),
        F.count(F.lit(1)).alias("n_examples"), F.sum("context_chars").alias("context_chars"))
    # Nothing stands before the first turn's mark.
    turns = F.filter(F.split("text", TURN.replace("|", r"\|")), lambda t: t != "")
    read = F.transform(turns, lambda t: F.concat(
        F.url_decode(F.substring_index(t, "\n", 1)), F.lit("\n"),
        rearmed(F.regexp_extract(t, r"\A[^\n]*\n([\s\S]*)<\|im_end\|>\n\z", 1)), F.lit("\n")))
    none = F.lit(0).cast("long")
    return texts.join(learned, F.col("conv_id").eqNullSafe(F.col("example_of")), "left").select(
        "conv_id", F.char_length("text").cast("long").alias("formatted_chars"), read.alias("turns"),
        F.coalesce(F.array_join("replies.reply", ""), F.lit("")).alias("loss"),
        F.coalesce("n_examples", none).alias("n_examples"), F.coalesce("context_chars", none).alias("context_chars")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
        "n_examples", "context_chars")
