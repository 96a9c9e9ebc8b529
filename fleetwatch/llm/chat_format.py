"""Rebuild chats from their event log and format them for training.

A chat service logs what happens: an answer streams in piece by piece, a message is
corrected, an answer is thrown away and generated anew.  ``messages`` folds the log
into the messages that stand at the end, ``render`` writes each conversation as
marked-up text that says which parts a model shall learn, and ``read_turns`` gets
the messages back from it.

Every message opens with ``<|im_start|>`` and its role, ``<|im_sep|>`` separates role
and text, and ``<|im_end|>`` closes it.  Control strings inside a role or a text get a
backslash behind their first character (``<\\|im_end|>``, ``<\\/s>``, ``[\\INST]``; one more
if there are some already), so that no text can end its turn or pass for markup, and
the original can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# What opens control strings of common chat templates: <|...|>, <s>, </s>, [INST], [/INST].
CONTROL = r"(\||/?s>|/?INST\])"
LEARNED = "assistant"


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` restores it."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def messages(events: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the messages that an event log leaves.

    ``events`` has ``conv_id, message_id, turn, seq, kind, role, text``; ``seq`` orders the
    events of a conversation.  Kinds: ``delta`` appends its text to the message, ``edit``
    puts its text in the place of all before, and ``regenerate`` does so too and drops the
    messages of later turns that were written before it, as they answered the old text.

    Events may arrive in any order and more than once.  A null text is empty, the role is
    the last one given, and events without ``conv_id``, ``message_id``, ``seq`` or a known
    kind take no part.  Messages of one turn are ordered by role and text.  Events are
    gathered by message, not by conversation, so a long conversation spreads over tasks.
    """
    known = events.where(
        F.col("conv_id").isNotNull() & F.col("message_id").isNotNull() & F.col("seq").isNotNull() & F.col("kind").isin("delta", "edit", "regenerate")
    )
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    folded = known.groupBy("conv_id", "message_id").agg(
        F.max("turn").alias("turn"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.max("seq").alias("written"),
        F.max(F.when(F.col("kind") != "delta", F.col("seq"))).alias("restart"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("regenerated"),
        F.array_sort(F.collect_set(event)).alias("log"),
    )
    standing = F.filter("log", lambda e: F.col("restart").isNull() | (e["seq"] >= F.col("restart")))
    place = F.coalesce("turn", F.lit((1 << 63) - 1))
    earlier = Window.partitionBy("conv_id").orderBy(place).rangeBetween(Window.unboundedPreceding, -1)
    return (
        folded.select("conv_id", "turn", "role", F.array_join(F.transform(standing, lambda e: e["text"]), "").alias("text"), "written", "regenerated")
        .withColumn("answered", F.max("regenerated").over(earlier))
        .where(F.col("answered").isNull() | (F.col("written") > F.col("answered")))
        .select("conv_id", "turn", "role", "text")
    )


def render(turns: DataFrame, learned: str = LEARNED) -> DataFrame:
    """``conv_id, segments`` of each conversation in ``turns`` (``conv_id, turn, role, text``).

    ``segments`` is the formatted conversation as an array of ``text, learn``: joined, the
    texts are the whole conversation, and ``learn`` marks those that count for the loss,
    the texts of messages whose role is ``learned``.  Turns are in order, those without a
    number last, ties by role and text; a null role or text is empty.  A conversation
    becomes one row, so it must fit into one.
    """
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def marked(t: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR)), F.lit(False)),
            segment(escape(t["text"]), t["role"] == learned),
            segment(F.lit(END), F.lit(False)),
        )

    ordered = turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.flatten(F.transform("turns", marked)).alias("segments"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, learned, chars`` read back from formatted conversations.

    ``turns`` lists ``role, text`` as they were before formatting, ``learned`` the texts under
    the loss mask, and ``chars`` is the length of the formatted text.
    """
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    parts = F.filter(F.split("whole", r"<\|im_end\|>"), lambda part: part != "")

    def turn(part: Column) -> Column:
        halves = F.split(F.substr(part, F.lit(len(START) + 1)), r"<\|im_sep\|>")
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return formatted.withColumn("whole", whole).select(
        "conv_id",
        F.transform(parts, turn).alias("turns"),
        F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"])).alias("learned"),
        F.length("whole").cast("long").alias("chars"),
    )


def summary(read: DataFrame) -> DataFrame:
    """Counts and digests of conversations that were read back, to compare them with their source."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"),
    )
