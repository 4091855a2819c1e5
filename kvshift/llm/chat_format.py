"""Chat formatting with typed content parts, in DataFrame expressions alone.

A turn is ``<|role|>ROLE<|text|>CONTENT<|end|>``.  Text parts stand as they are, other parts as ordered
placeholders such as ``<|image|>``, with their reference and expanded token count recorded beside the
text.  Whatever looks like the start of a control string inside a text or role gets an exclamation mark
(``<|`` becomes ``<!|``, ``<!|`` becomes ``<!!|``), which reading takes away again.  So does a part's type; one
that is itself the name of a control string stands as ``<|part:end|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = "array<struct<type:string,text:string,uri:string,n_tokens:int>>"
TURN = r"(?s)<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(!*)\|", r"<!$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<!(!*)\|", r"<$1|")


def placeholder(kind: Column) -> Column:
    """What stands for a part of another type than text; no type can pass for a control string."""
    kind = F.coalesce(kind, F.lit("part"))
    return F.concat(F.lit("<|"), F.when(kind.isin("role", "text", "end") | kind.startswith("part:"), F.lit("part:")).otherwise(F.lit("")), escape(kind), F.lit("|>"))


def text_part(text: Column) -> Column:
    """Content that is one plain text; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), F.lit(None).cast("string").alias("uri"), F.lit(None).cast("int").alias("n_tokens")))


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans, attachments, attached_tokens``.

    ``turns`` has ``conv_id, turn, role, parts`` (see ``PARTS``).  Turns stand in the order of ``turn``,
    null first; equal ones are ordered by role and content, and repeated rows all count.  Null roles,
    contents and texts are empty.  ``loss_spans`` are the code-point ranges of what ``learn_from`` says;
    ``attachments`` lists all other parts in order.  A null ``conv_id`` is a conversation of its own.
    """
    content = F.array_join(
        F.transform(F.coalesce("parts", F.lit([]).cast(PARTS)), lambda p: F.when(p["type"] == "text", escape(F.coalesce(p["text"], F.lit("")))).otherwise(placeholder(p["type"]))), ""
    )
    role = F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), content.alias("content"), F.filter("parts", lambda p: ~F.coalesce(p["type"] == "text", F.lit(False))).alias("attached"))
    head = F.concat(F.lit("<|role|>"), escape(F.col("role")), F.lit("<|text|>"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    placed = rows.withColumn("head", head).select(
        "conv_id",
        F.row_number().over(order).alias("i"),
        F.concat("head", "content", F.lit("<|end|>")).alias("text"),
        (F.sum(F.length("head") + F.length("content") + len("<|end|>")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("content") - len("<|end|>")).alias("start"),
        F.length("content").alias("length"),
        (F.col("role") == learn_from).alias("learn"),
        "attached",
    )
    chats = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("i", "text", "start", "length", "learn", "attached"))).alias("turns"))
    return chats.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: F.coalesce(t["attached"], F.lit([]).cast(PARTS)))).alias("attachments"),
    ).withColumn("attached_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, p: n + F.coalesce(p["n_tokens"], F.lit(0))))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat as an array of ``(role, text)``, unescaped."""
    pairs = F.arrays_zip(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1)).alias("role"), F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2)).alias("text"))
    return F.transform(pairs, lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations (``conv_id, turn, role, text``) and digest what reads back."""
    chats = format_chats(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    read = chats.withColumn("turns", read_turns(F.col("formatted"))).withColumn("learned", learned_text(F.col("formatted"), F.col("loss_spans")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
