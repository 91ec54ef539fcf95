"""Conversations from messages that quote each other.

A line that starts with ``>`` is quoted, once for each mark. Every quoted line
is looked up among the lines that its conversation's earlier messages wrote
themselves. The message that most lines of the first quote level come from is
the one replied to; if none of them is found, the next level tells. Without
their quotes, the messages then form threads in which every reply follows its
original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqforge.llm.shared import staged

_MARKS = r"^\s*((?:>\s?)+)"
# The line that mail programs put above a quote.
_INTRODUCTION = r"(?i)^\s*(on|am|le|el)\b.{0,200}\b(wrote|schrieb|écrit|escribió)\s*:\s*$"


def _lines(text: Column) -> Column:
    """(level, line) of each line of a text; level 0 is what the message says itself."""
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), r"\r?\n"),
        lambda line: F.struct(
            F.length(F.translate(F.regexp_extract(line, _MARKS, 1), " \t", "")).alias("level"), F.regexp_replace(line, _MARKS, "").alias("line")
        ),
    )


def _normalised(line: Column) -> Column:
    """A line's text without case, punctuation at its ends and repeated white space."""
    return F.trim(F.regexp_replace(F.lower(line), r"[\s\p{Punct}]+", " "))


def _own_text(lines: Column) -> Column:
    own = F.filter(lines, lambda x: (x["level"] == 0) & ~x["line"].rlike(_INTRODUCTION))
    text = F.regexp_replace(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), r"\n{3,}", "\n\n")
    return F.trim(text, F.lit(" \t\r\n"))


def link_replies(messages: DataFrame) -> DataFrame:
    """(number, source, quoted_lines, linked_lines) of each message that quotes; ``source`` is (turn, number) of the one replied to.

    ``messages`` has number (its own for each row), conv_id, turn and text. Of
    several messages that wrote a line, the latest before the quote counts.
    """
    lines = messages.select("conv_id", "turn", "number", F.inline(_lines(F.col("text")))).withColumn("line", _normalised(F.col("line")))
    lines = lines.where("line != ''").groupBy("conv_id", "turn", "number", "level", F.xxhash64("line").alias("code")).agg(F.count(F.lit(1)).alias("times"))
    earlier = Window.partitionBy("conv_id", "code").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    # An as-of lookup: the last message of an earlier turn that wrote the same line itself.
    source = F.max(F.when(F.col("level") == 0, F.struct("turn", "number"))).over(earlier)
    quoted = lines.withColumn("source", source).where("level > 0")
    votes = quoted.groupBy("number", "level", "source").agg(F.sum("times").alias("lines"))
    known = F.when(F.col("source").isNotNull(), F.struct((-F.col("level")).alias("nearest"), "lines", "source"))
    return votes.groupBy("number").agg(
        F.max(known)["source"].alias("source"),
        F.sum("lines").alias("quoted_lines"),
        F.coalesce(F.sum(F.when(F.col("source").isNotNull(), F.col("lines"))), F.lit(0)).alias("linked_lines"),
    )


def _threads(replies: DataFrame) -> DataFrame:
    """(number, thread, depth): the turn of the first message of each one's thread, and the replies between them.

    Each round doubles the distance that a message looks back. Only messages
    that haven't reached their thread's start take part in the next round.
    """
    starts = F.col("source").isNull()
    up = F.coalesce("source", F.struct("turn", "number"))
    links = staged(replies.select("number", up.alias("up"), (~starts).cast("int").alias("depth"), starts.alias("done")), "reply-links")
    while not links.where("NOT done").isEmpty():
        above = links.select(F.col("number").alias("at"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("done").alias("last"))
        farther = links.where("NOT done").join(above, F.col("up.number") == F.col("at"))
        farther = farther.select("number", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("last").alias("done"))
        links = staged(links.where("done").unionByName(farther), "reply-links")
    return links.select("number", F.col("up.turn").alias("thread"), "depth")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, in threads.

    ``messages`` has conv_id, turn (its order in time), role and text. Gives
    conv_id, turn, role, text, reply_to, thread, depth, quoted_lines,
    linked_lines: one row per message, always. Sorted by conv_id, thread and
    turn, every reply follows its original. A message whose quotes match nothing
    starts a thread. Rows that repeat a turn are messages of their own, none
    earlier than the others. A message without a conversation or turn is never
    linked and has no thread. A null text counts as empty. Other columns are ignored.
    """
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = staged(rows.withColumn("number", F.monotonically_increasing_id()), "messages")
    placed = rows.where("conv_id IS NOT NULL AND turn IS NOT NULL")
    replies = staged(placed.select("turn", "number").join(link_replies(placed), "number", "left"), "replies")
    return (
        rows.withColumn("text", _own_text(_lines(F.col("text"))))
        .join(replies.drop("turn"), "number", "left")
        .join(_threads(replies), "number", "left")
        .select(
            "conv_id", "turn", "role", "text", F.col("source.turn").alias("reply_to"), "thread", F.coalesce("depth", F.lit(0)).alias("depth"),
            F.coalesce("quoted_lines", F.lit(0)).alias("quoted_lines"), F.coalesce("linked_lines", F.lit(0)).alias("linked_lines"),
        )
    )
