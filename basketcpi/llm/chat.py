"""Chat formatting with Spark expressions only.

A conversation's turns are collected as structs, sorted, and cut into blocks of
adjacent turns of one role. Every block becomes

    <|im_start|>role\\ntext<|im_sep|>text<|im_end|>\\n

so turns that were merged can still be told apart. Control strings inside
roles and texts are escaped reversibly, whichever template they belong to.
Everything is linear in the length of the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEAM, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"

# Control strings of common chat templates, neutralised inside texts.
CONTROLS = ("<|", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]")
FIRST_CHAR = {"<": "&lt;", "[": "&lsqb;"}


def escape(text: Column) -> Column:
    """Text in which no control string can be read; :func:`unescape` gives it back."""
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for control in CONTROLS:
        text = F.replace(text, F.lit(control), F.lit(FIRST_CHAR[control[0]] + control[1:]))
    return text


def unescape(text: Column) -> Column:
    for char, code in FIRST_CHAR.items():
        text = F.replace(text, F.lit(code), F.lit(char))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, segments``.

    ``segments`` are the parts of ``formatted`` in order, each with its loss
    mask: true for assistant texts, false for everything else. Turns are
    ordered by ``turn``, then role and text, nulls first; repeated rows stay. A
    null role or text is an empty one, and rows without ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    empty = F.lit("")
    collected = (
        turns.select(
            "conv_id",
            F.struct(
                F.col("turn"),
                F.coalesce("role", empty).alias("role"),
                F.coalesce("text", empty).alias("text"),
            ).alias("t"),
        )
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    )
    # Where a block starts; a closing entry marks the end of the last one.
    at = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (i == 1) | (F.get(F.col("turns"), i - 2)["role"] != F.get(F.col("turns"), i - 1)["role"]),
    )
    starts = collected.withColumn("starts", F.concat(at, F.array(F.size("turns") + 1)))

    def block(start: Column, i: Column) -> Column:
        members = F.slice("turns", start, F.get(F.col("starts"), i + 1) - start)
        role = F.get(members, F.lit(0))["role"]
        header = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("&NewLine;")), F.lit("\n"))
        texts = F.flatten(F.transform(
            members,
            lambda t, j: F.array(
                _segment(F.when(j == 0, header).otherwise(F.lit(SEAM)), F.lit(False)),
                _segment(escape(t["text"]), t["role"] == "assistant"),
            ),
        ))
        return F.concat(texts, F.array(_segment(F.lit(END), F.lit(False))))

    blocks = F.transform(F.slice("starts", F.lit(1), F.size("starts") - 1), block)
    return (
        starts.select("conv_id", F.flatten(blocks).alias("segments"))
        .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")
    )


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``."""
    blocks = F.split(formatted, r"<\|im_end\|>\n", -1)
    blocks = F.slice(blocks, F.lit(1), F.size(blocks) - 1)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.split(F.substr(block, F.length(role) + 2), r"<\|im_sep\|>", -1)
        plain = unescape(F.replace(F.substr(role, F.lit(len(START) + 1)), F.lit("&NewLine;"), F.lit("\n")))
        return F.transform(texts, lambda t: F.struct(plain.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))
