"""Chat formatting: every assistant reply becomes a training example of its own.

A turn is written as ``<|start|>role<|text|>text<|end|>``.  Inside roles and texts,
anything that could be read as such a marker is escaped: a ``;`` goes between ``<`` and
``|``, and one more if there are some already, so unescaping gives back the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(;*)\|", "<;$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<;(;*)\|", "<$1|")


def examples(turns: DataFrame, open_ended: bool = True) -> DataFrame:
    """Expand conversations (conv_id, turn, role, text) into prefix-target examples.

    Each assistant turn gives one row: ``formatted`` holds all turns before it and the
    turn itself, and only its text, ``loss_from`` (inclusive) to ``loss_to`` (exclusive)
    in code points, is trained on.  ``target`` is the turn's place in its conversation.
    With ``open_ended``, a conversation that does not end in a reply also gives its whole
    text as an example with nothing to train (``target`` null).

    Turns are ordered by turn (null first), then role and text; null roles and texts
    count as empty, repeated rows as repeated turns, and a null conv_id as one conversation.
    A conversation is gathered in one row, since its last example contains all of it.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    whole = (turns.select("conv_id", F.struct("turn", text("role"), text("text")).alias("said"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")))
    head = lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT))
    written = F.transform("said", lambda t: F.concat(head(t), escape(t["text"]), F.lit(END)))
    places = F.sequence(F.lit(1), F.size("said"))
    replies = F.filter(places, lambda i: F.element_at("said", i)["role"] == TRAINED_ROLE)
    is_open = F.element_at("said", -1)["role"] != TRAINED_ROLE
    targets = F.when(is_open & F.lit(open_ended), F.concat(replies, F.array(F.lit(None).cast("int")))).otherwise(replies)
    upto = F.coalesce("target", F.size("written"))
    head_length = F.length(head(F.col("reply")))
    return (whole.select("conv_id", "said", written.alias("written"), F.explode(targets).alias("target"))
            .select("conv_id", "target", F.element_at("said", F.coalesce("target", F.lit(1))).alias("reply"),
                    F.array_join(F.slice("written", 1, upto), "").alias("formatted"),
                    F.length(F.element_at("written", upto)).alias("last"))
            .select("conv_id", "target", "formatted",
                    F.when(F.col("target").isNotNull(), F.length("formatted") - F.col("last") + head_length)
                    .otherwise(F.length("formatted")).alias("loss_from"),
                    F.when(F.col("target").isNotNull(), F.length("formatted") - len(END))
                    .otherwise(F.length("formatted")).alias("loss_to")))


def read_turns(formatted: Column) -> Column:
    """The turns written in a formatted text: array of struct(role, text)."""
    pieces = F.split(formatted, r"<\|start\|>")
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda p: F.struct(
        unescape(F.substring_index(p, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))


def loss_text(example_columns: tuple[str, str, str] = ("formatted", "loss_from", "loss_to")) -> Column:
    """The unescaped text under an example's loss mask."""
    formatted, start, end = map(F.col, example_columns)
    return unescape(F.substring(formatted, start + 1, end - start))
