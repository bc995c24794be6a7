"""Chat transcripts as training text, one example per assistant reply.

A turn is written as ``<role>text</>`` and a line break. Inside roles and texts
``\\`` becomes ``\\b`` and ``<`` becomes ``\\l``, so a ``<`` in the output always
belongs to the template and every original string can be read back.

Each assistant turn becomes an example of its own: all preceding turns are its
context, and only that reply is trained on. ``format_conversations`` places the
replies in the text of their conversation, and ``expand_examples`` writes each one
out with its whole context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and its ``examples``.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts are
    empty. Turns go by number (null first), turns of one number by role and text;
    repeated rows are repeated turns. An example has the reply's ``turn`` and the
    code points ``reply_start`` to ``reply_end`` of ``formatted``: its context is all
    before ``reply_start``. Rows with a null ``conv_id`` form one conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    written = F.concat(F.lit("<"), escape(role), F.lit(">"), escape(text), F.lit("</>\n"))
    head = F.length(escape(role)) + 2
    turn = F.struct(
        "turn", role.alias("role"), written.alias("written"), head.alias("head"), F.length(written).alias("length")
    )
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Where each turn starts, found in one pass over the lengths.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate(
        "turns.length", start,
        lambda a, n: F.struct((a["at"] + n).alias("at"), F.array_append(a["starts"], a["at"]).alias("starts")),
        lambda a: a["starts"],
    )
    placed = gathered.select(
        "conv_id",
        F.array_join("turns.written", "").alias("formatted"),
        F.arrays_zip(
            F.col("turns.turn").alias("turn"), F.col("turns.role").alias("role"), F.col("turns.head").alias("head"),
            F.col("turns.length").alias("length"), starts.alias("start"),
        ).alias("turns"),
    )
    example = lambda t: F.struct(
        t["turn"].alias("turn"), (t["start"] + t["head"]).alias("reply_start"),
        (t["start"] + t["length"] - 4).alias("reply_end"),
    )
    replies = F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), example)
    return placed.select("conv_id", "formatted", replies.alias("examples"))


def expand_examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn, with its whole ``context`` and the ``reply`` to train on.

    ``example`` numbers the examples of a ``conv_id`` from 0, in the order of their turns.
    """
    e = F.col("place")
    return formatted.select("conv_id", "formatted", F.posexplode("examples").alias("example", "place")).select(
        "conv_id", "example", e["turn"].alias("turn"),
        F.substring("formatted", F.lit(1), e["reply_start"]).alias("context"),
        F.substring("formatted", e["reply_start"] + 1, e["reply_end"] - e["reply_start"]).alias("reply"),
    )


def chat_digest(formatted: DataFrame, examples: DataFrame) -> DataFrame:
    """What can be read back: turns from formatted conversations, and the text trained on from their ``examples``."""
    parts = F.split("formatted", "</>\n")
    # A part is "<role>text"; the last one, behind the last turn, is empty.
    turns = F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.concat(
            unescape(F.regexp_extract(p, r"(?s)^<(.*?)>", 1)), F.lit("\n"),
            unescape(F.regexp_replace(p, r"(?s)^<.*?>", "")), F.lit("\n"),
        ),
    )
    trained = examples.groupBy(F.col("conv_id").alias("of")).agg(
        F.sort_array(F.collect_list(F.struct("example", unescape(F.col("reply")).alias("reply")))).alias("replies")
    ).select("of", F.array_join("replies.reply", "").alias("trained"))
    loss = F.coalesce("trained", F.lit(""))  # a conversation without a reply has no example
    return formatted.join(trained, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", turns.alias("turns"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars")
    ).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
