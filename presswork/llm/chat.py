"""Chat formatting of conversations stored one turn a row, with Spark expressions only.

The text of a conversation is a run of blocks, one for each stretch of
turns by the same role::

    <|user|>first text<|>second text</s><|assistant|>answer</s>

Control strings inside texts get a backslash after their first character,
and one more if they have some already, so the turns can be read back
exactly. Roles are URL-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END, NEXT = "</s>", "<|>"
#: Strings that chat models give a meaning, besides all that start with <|: after < or [, what completes them.
CONTROL_TAILS = r"(\||/?s>|/?INST\]|/?SYS>>)"
#: Turns that are sorted together before a conversation's parts meet.
PART = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAILS, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAILS, "$1$2$3")


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """One row a conversation with its turns as a sorted array; long conversations are sorted in parts."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    parts = rows.groupBy("conv_id", F.floor(F.col("turn") / PART).alias("part")).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    whole = F.sort_array(F.collect_list(F.struct("part", "turns")))
    return parts.groupBy("conv_id").agg(F.flatten(F.transform(whole, lambda p: p["turns"])).alias("turns"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format turns (``conv_id, turn, role, text``) as one text per conversation, with its loss mask.

    Returns ``conv_id``, ``formatted`` and ``segments``, which are, in order, the
    marks and escaped texts that make up ``formatted``; ``trained`` is true for
    the texts (never the marks) that a model should learn to write.

    Turns follow by number, those with equal numbers by role and text; a null
    number comes first. Null roles and texts are empty. Repeated rows stay.
    """
    turn = F.col("turns")
    changes = F.filter(
        F.sequence(F.lit(0), F.size(turn) - 1),
        lambda i: (i == 0) | (F.get(turn, i)["role"] != F.get(turn, F.greatest(i - 1, F.lit(0)))["role"]),
    )
    blocks = F.transform(
        F.col("changes"),
        lambda at, k: F.struct(
            F.get(turn, at)["role"].alias("role"),
            F.slice(turn, at + 1, F.coalesce(F.get(F.col("changes"), k + 1), F.size(turn)) - at).alias("turns"),
        ),
    )

    def mark(role: Column, at: Column, block: Column) -> Column:
        header = F.concat(F.when(block == 0, "").otherwise(END), F.lit("<|"), F.url_encode(role), F.lit("|>"))
        return F.when(at == 0, header).otherwise(NEXT)

    segments = F.flatten(
        F.transform(
            F.col("blocks"),
            lambda b, k: F.transform(
                b["turns"],
                lambda t, i: F.struct(mark(b["role"], i, k).alias("mark"), escape(t["text"]).alias("text"), (b["role"] == trained_role).alias("trained")),
            ),
        )
    )
    formatted = F.concat(F.array_join(F.transform("segments", lambda s: F.concat(s["mark"], s["text"])), ""), F.lit(END))
    out = _ordered_turns(turns).withColumn("changes", changes).withColumn("blocks", blocks).select("conv_id", segments.alias("segments"))
    return out.select("conv_id", formatted.alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (``role, text``) that a formatted conversation holds."""
    blocks = F.split(formatted, END)

    def texts(block: Column) -> Column:
        header = F.substring_index(block, "|>", 1)
        role = F.url_decode(F.substring(header, 3, 1 << 20))
        body = F.substr(block, F.length(header) + 3)
        return F.transform(F.split(body, r"<\|>"), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), texts))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and give counts and digests of what was read."""
    read = format_conversations(turns).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("loss")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
