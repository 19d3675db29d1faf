"""Conversations as training text, built and read back with column expressions alone.

Each run of turns by one role becomes a block::

    <|im_start|>role
    first text<|im_sep|>second text<|im_end|>

Control strings inside texts and roles are escaped with a backslash after the
``<``, one more than they already have, so that nothing in a text can open or
close a turn and every text can be read back exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END, NEW_LINE = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n", "<|nl|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns
    are ordered by ``turn`` (null first), ties by role and text; repeated rows
    are repeated turns. Null roles and texts count as empty, and rows without a
    conversation id form one conversation. ``loss`` lists the code-point spans
    ``start, end`` of the texts to learn from, markers excluded.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def part(t, k):
        header = F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(NEW_LINE)), F.lit("\n"))
        same = F.get("turns", k - 1)["role"] == t["role"]
        lead = F.when(k == 0, header).when(same, F.lit(SEPARATOR)).otherwise(F.concat(F.lit(END), header))
        return F.struct(lead.alias("lead"), escape(t["text"]).alias("body"), (t["role"] == learn_role).alias("learn"))

    def span(state, p):
        start = state["at"] + F.length(p["lead"])
        end = start + F.length(p["body"])
        spans = F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct(end.alias("at"), F.when(p["learn"], spans).otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(
        F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans")
    )
    parts = ordered.select("conv_id", F.transform("turns", part).alias("parts"))
    joined = F.array_join(F.transform("parts", lambda p: F.concat(p["lead"], p["body"])), "")
    return parts.select(
        "conv_id",
        F.concat(joined, F.lit(END)).alias("formatted"),
        F.aggregate("parts", nothing, span, lambda state: state["spans"]).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns ``role, text`` of a formatted conversation, merged ones apart again."""

    def turns(block):
        role = F.substring_index(block, "\n", 1)
        body = F.substr(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        name = unescape(F.replace(role, F.lit(NEW_LINE), F.lit("\n")))
        texts = F.split(body, r"<\|im_sep\|>", -1)
        return F.transform(texts, lambda text: F.struct(name.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), turns))


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before escaping, with nothing between the turns."""
    texts = F.transform(
        loss,
        lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))),
    )
    return F.array_join(texts, "")


def turn_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of what formatted conversations hold, read back from their text."""
    read = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss")).alias("learned")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
