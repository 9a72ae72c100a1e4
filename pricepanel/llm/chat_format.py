"""Chat formatting: one training text per conversation, with the stretches that carry loss.

Everything is a Spark expression. A conversation reads

    <|start|>user<|text|>first text<|more|>second text<|end|><|start|>assistant<|text|>...<|end|>

where ``<|more|>`` parts texts of neighbouring turns of one role, which share a
message. Marks open with ``<|``; inside roles and texts that pair gets a
backslash between its characters (one more if some stand there already), so no
text can pose as a mark and unescaping gives back the text as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, MORE, END = "<|start|>", "<|text|>", "<|more|>", "<|end|>"
LOSS_ROLES = ("assistant",)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _same_role_runs(turns: Column) -> Column:
    """Where each run of neighbouring turns of one role begins (from 1), and one past the last turn."""
    begins = F.filter(
        F.sequence(F.lit(1), F.size(turns)),
        lambda i: (i == 1)
        | (F.get(turns, i - 1)["role"] != F.get(turns, F.greatest(i - 2, F.lit(0)))["role"]),
    )
    return F.concat(begins, F.array(F.size(turns) + 1))


def _segments(message: Column, loss_roles: tuple[str, ...]) -> Column:
    """A message as pieces of output, each marked with whether it carries loss."""

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    loss = message["role"].isin(*loss_roles)
    head = F.concat(F.lit(START), escape(message["role"]), F.lit(TEXT))
    texts = F.transform(
        message["texts"],
        lambda text, i: F.array(
            piece(F.when(i == 0, head).otherwise(F.lit(MORE)), no), piece(escape(text), loss)
        ),
    )
    return F.concat(F.flatten(texts), F.array(piece(F.lit(END), no)))


def format_conversations(turns: DataFrame, loss_roles: tuple[str, ...] = LOSS_ROLES) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and its ``segments``.

    ``segments`` holds the same characters in order as ``formatted``, cut where
    loss begins or ends, each with a ``loss`` flag. A null text or role counts
    as empty; rows with a null ``conv_id`` form one conversation; turns with
    one number go by role, then text; a null turn number comes first. Other
    columns are ignored.
    """
    turn = F.struct(
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    talks = (
        turns.select("conv_id", turn.alias("turn"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .withColumn("begins", _same_role_runs(F.col("turns")))
    )
    messages = F.transform(
        F.slice("begins", F.lit(1), F.size("begins") - 1),
        lambda begin, i: F.struct(
            F.get(F.col("turns"), begin - 1)["role"].alias("role"),
            F.transform(
                F.slice("turns", begin, F.get(F.col("begins"), i + 1) - begin), lambda t: t["text"]
            ).alias("texts"),
        ),
    )
    segments = F.flatten(F.transform("messages", lambda m: _segments(m, loss_roles)))
    return (
        talks.select("conv_id", messages.alias("messages"))
        .select("conv_id", segments.alias("segments"))
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``array<struct<role, text>>``."""
    messages = F.filter(F.split(formatted, r"<\|end\|>"), lambda m: m != "")

    def turns(message: Column) -> Column:
        parts = F.split(F.substr(message, F.lit(len(START) + 1)), r"<\|text\|>")
        return F.transform(
            F.split(F.get(parts, F.lit(1)), r"<\|more\|>"),
            lambda text: F.struct(
                unescape(F.get(parts, F.lit(0))).alias("role"), unescape(text).alias("text")
            ),
        )

    return F.flatten(F.transform(messages, turns))


def loss_text(segments: Column) -> Column:
    """All text that carries loss, as it was before escaping."""
    carrying = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(carrying, lambda s: unescape(s["text"])), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests read back from formatted conversations, to compare with their source."""
    read = formatted.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("segments")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spoken, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
