"""Conversations as one training text each, with a proven way back to their turns.

A turn is rendered as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.  Each rendered turn is
parsed again at once.  Where the parser does not recover the very turn, because a text holds the template's own
marks, the turn is rendered anew with the marks escaped: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|`` and so
on, which the parser undoes.  Whole conversations are parsed once more, and one that differs stops the job.

All of it is column expressions, so a turn costs no more in a conversation of thousands than in one of two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_line(role: Column) -> Column:
    """A role without line breaks; backslashes are doubled so that it can be undone."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role(line: Column) -> Column:
    parts = F.transform(F.split(unescaped(line), r"\\\\"), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n")))
    return F.array_join(parts, "\\")


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parsed_turns(conversation: Column) -> Column:
    """``array<struct<role, text>>`` of a formatted conversation."""
    def turn(piece: Column) -> Column:
        line = F.substring_index(piece, "\n", 1)
        text = F.substring_index(F.substr(piece, F.length(line) + 2), END, 1)
        return F.struct(_role(line).alias("role"), unescaped(text).alias("text"))

    pieces = F.split(conversation, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def loss_texts(conversation: Column, spans: Column) -> Column:
    """The texts under the loss mask, without escapes."""
    return F.transform(spans, lambda span: unescaped(F.substr(conversation, span["start"] + 1, span["length"])))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``(conv_id, n_turns, conversation, loss_spans)`` for each conv_id of ``turns(conv_id, turn, role, text, ...)``.

    ``loss_spans`` are the places (start from 0, length, in characters) of the ``learned_role``'s texts: the mask of
    what a model is trained to say.  Turns are in the order of ``turn``, those without one first, ties by role and
    text; repeated rows are repeated turns.  A null text or role is an empty one, and rows without conv_id are one
    conversation.  A conversation is one value of the result, so its size is bounded by what a row may hold.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    source = F.array(F.struct("role", "text"))
    plain = rendered(F.col("role"), F.col("text"))
    safe_role, safe_text = _role_line(F.col("role")), escaped(F.col("text"))
    said = said.withColumn("plain_ok", F.coalesce(parsed_turns(plain) == source, F.lit(False)))
    said = (said.withColumn("line", F.when(F.col("plain_ok"), F.col("role")).otherwise(safe_role))
            .withColumn("body", F.when(F.col("plain_ok"), F.col("text")).otherwise(safe_text))
            .withColumn("piece", rendered(F.col("line"), F.col("body"))))

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    end = F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    said = said.withColumn("at", end - F.length("piece"))
    span = F.when(F.col("role") == learned_role, F.struct(
        (F.col("at") + len(START) + F.length("line") + 1).cast("int").alias("start"), F.length("body").alias("length")))
    joined = said.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "piece", "role", "text"))).alias("turns"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"))
    joined = joined.withColumn("conversation", F.array_join("turns.piece", ""))
    source = F.transform("turns", lambda t: F.struct(t["role"], t["text"]))
    checked = F.when(parsed_turns(F.col("conversation")) == source, F.col("conversation")).otherwise(
        F.raise_error(F.concat(F.lit("not recovered from its own text: conversation "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null")))))
    return joined.select("conv_id", F.size("turns").cast("long").alias("n_turns"), checked.alias("conversation"), "loss_spans")
