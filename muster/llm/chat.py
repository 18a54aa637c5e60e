"""Conversations with typed content as one training text each.

A turn's content is a list of parts: text, image, audio or document.  Each part is
visited in order: text is written out, an attachment becomes a placeholder, and its
reference and the number of tokens it will expand to are recorded.  Turns are marked
with control strings, and control strings that occur in the content are escaped, so
that the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
TURN, BODY, END = "<|turn|>", "<|body|>", "</s>"
#: Control strings of this and other common templates: opening sign, rest.  An escaped one has backslashes between.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"

#: What attachments expand to: an image's squares of so many pixels, and tokens for a second and for a page.
IMAGE_SQUARE = 28
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 560


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` undoes it."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def text_part(text: Column) -> Column:
    """A turn's content that is nothing but text."""
    return F.array(F.struct(
        F.lit("text").alias("type"), text.alias("text"), *[F.lit(None).alias(n) for n in ("ref", "width", "height", "seconds", "pages")]
    )).cast(f"array<{PART}>")


def _written(part: Column) -> Column:
    """A part as it stands in the text; parts of an unknown type count as text."""
    attached = part["type"].isin("image", "audio", "document")
    return F.when(attached, F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit("")))
    )


def _tokens(part: Column) -> Column:
    squares = F.ceil(part["width"] / IMAGE_SQUARE) * F.ceil(part["height"] / IMAGE_SQUARE)
    count = F.when(part["type"] == "image", squares).when(
        part["type"] == "audio", F.ceil(part["seconds"] * TOKENS_PER_SECOND)
    ).otherwise(part["pages"] * TOKENS_PER_PAGE)
    return F.greatest(F.coalesce(count, F.lit(1)), F.lit(1)).cast("bigint")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from ``turns`` (conv_id, turn, role, parts).

    ``formatted`` is the whole text; ``loss_spans`` (start, length; in characters)
    mark what assistants said, which is what a model learns; ``attachments`` lists
    (type, ref, tokens) in the order of their placeholders.  Turns go by ``turn``,
    then role and content; null turn numbers first.  Repeated rows are repeated
    turns.  Null roles, content and texts read as empty; rows without a
    conversation form one.  An attachment without a size counts as one token.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    role = F.coalesce("role", F.lit(""))
    body = F.array_join(F.transform(parts, _written), "")
    attached = F.transform(
        F.filter(parts, lambda p: p["type"].isin("image", "audio", "document")),
        lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), _tokens(p).alias("tokens")),
    )
    told = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"), role.alias("role"), body.alias("body"), attached.alias("attachments"),
            F.concat(F.lit(TURN), escape(role), F.lit(BODY)).alias("head"),
        ).alias("t"),
    )
    listed = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    sized = F.transform("turns", lambda t: F.struct(
        F.length(t["head"]).alias("before"), F.length(t["body"]).alias("length"), (t["role"] == "assistant").alias("learned")
    ))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    spans = F.aggregate(sized, start, lambda done, t: F.struct(
        (done["at"] + t["before"] + t["length"] + len(END)).alias("at"),
        F.when(t["learned"], F.concat(done["spans"], F.array(
            F.struct((done["at"] + t["before"]).alias("start"), t["length"].alias("length"))
        ))).otherwise(done["spans"]).alias("spans"),
    ))["spans"]
    return listed.select(
        "conv_id", whole.alias("formatted"), spans.alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
    )


def read_back(formatted: Column) -> Column:
    """The (role, text) of each turn of a formatted text; attachments stand as their placeholders."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, BODY, 1)).alias("role"),
        unescape(F.regexp_replace(F.regexp_replace(t, r"^[^<]*(?:<(?!\|body\|>)[^<]*)*<\|body\|>", ""), r"</s>\z", "")).alias("text"),
    ))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, one after the other."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))
    ), "")


def turn_digests(conversations: DataFrame) -> DataFrame:
    """Per formatted conversation, what reading it back gives: counts and SHA-256 digests of turns and learned text."""
    read = conversations.select(
        "conv_id", "formatted", read_back(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
