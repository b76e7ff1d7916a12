"""Conversations as one training text each, with attachments and a loss mask.

A turn holds typed parts.  A visitor writes neighbouring text parts as one text and every
image, audio or document part as a placeholder, and records the attachment's
reference, place and the number of tokens it will take.

The template writes ``<|turn|>role<|says|>content<|end|>`` per turn.  Only the
template writes ``<|``: where a text has ``<``, any number of backslashes and
``|``, one more backslash goes in, and reading takes it out again, so any text
comes back unchanged.

Edge cases: a null text or role is empty, null parts are none, and a part of an
unknown kind counts as text.  Turns come in order of ``turn``, ties by role and
content; repeated rows stay.  Rows with a null conversation id form one
conversation.  An assistant's turn without text has an empty loss span.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
ATTACHMENTS = ("image", "audio", "document")
#: Pixels along a side of an image token, audio tokens per second, tokens per document page.
PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 1024
PARTS = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _written(parts: Column, attached: Callable[[Column], Column]) -> Column:
    """All parts as one content.  Neighbouring texts are joined before escaping, since a mark could be spread over them."""
    start = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))

    def visit(state: Column, part: Column) -> Column:
        mark = F.concat(state["done"], escape(state["open"]), F.lit("<|"), part["kind"], F.lit("|>"))
        text = F.concat(state["open"], F.coalesce(part["text"], F.lit("")))
        return F.struct(F.when(attached(part), mark).otherwise(state["done"]).alias("done"), F.when(attached(part), F.lit("")).otherwise(text).alias("open"))

    return F.aggregate(parts, start, visit, lambda state: F.concat(state["done"], escape(state["open"])))


def _tokens(part: Column) -> Column:
    """Tokens that an attachment takes once it is expanded; at least one."""
    patches = lambda side: F.ceil(F.coalesce(part[side], F.lit(0)) / PATCH)
    expanded = (
        F.when(part["kind"] == "image", patches("width") * patches("height"))
        .when(part["kind"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_RATE))
        .otherwise(F.coalesce(part["pages"], F.lit(0)) * PAGE_TOKENS)
    )
    return F.greatest(expanded, F.lit(1)).cast("bigint")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``loss`` (start and end in characters of what assistants
    say) and ``attachments`` (turn, kind, ref and tokens, in the order of their placeholders).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (see PARTS).
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS))
    attached = lambda p: F.coalesce(p["kind"].isin(*ATTACHMENTS), F.lit(False))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"), _written(parts, attached).alias("content"))
    rows = rows.withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS)))
    rows = rows.withColumn("piece", F.concat("head", "content", F.lit(END)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    before = F.coalesce(F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.withColumn("place", F.row_number().over(order)).withColumn("at", before + F.length("head"))
    media = F.transform(F.filter("parts", attached), lambda p: F.struct(F.col("turn").alias("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("tokens")))
    span = F.when(F.col("role") == "assistant", F.struct(F.col("at").alias("start"), (F.col("at") + F.length("content")).alias("end")))
    row = F.struct("place", "piece", span.alias("loss"), media.alias("media"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    return whole.select(
        "conv_id",
        F.array_join("rows.piece", "").alias("formatted"),
        F.filter("rows.loss", lambda s: s.isNotNull()).alias("loss"),
        F.flatten("rows.media").alias("attachments"),
    )


def read_conversation(formatted: Column) -> Column:
    """The turns (role and content) of a formatted text; placeholders stay in the content."""
    pieces = F.split(formatted, r"<\|turn\|>")
    both = lambda p: F.split(F.substring(p, F.lit(1), F.length(p) - len(END)), r"<\|says\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), lambda p: F.struct(unescape(both(p)[0]).alias("role"), unescape(both(p)[1]).alias("content")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) and digest what is read back from the result."""
    told = F.array(F.struct(F.lit("text").alias("kind"), F.col("text").alias("text"), *[F.lit(None).alias(c) for c in ("ref", "width", "height", "seconds", "pages")]))
    made = format_conversations(turns.withColumn("parts", told.cast(PARTS)))
    read = made.withColumn("read", read_conversation(F.col("formatted")))
    said = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    read = read.withColumn("said", F.array_join(said, ""))
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["content"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("read").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("said").cast("bigint").alias("loss_chars"),
        F.sha2("said", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
