"""Chat formatting: conversations of typed content parts as one training string.

A turn's content is an array of parts: text, image, audio or document. Each
part is visited by its type: text is written with its control strings escaped,
an attachment becomes a placeholder. The attachments of a conversation are
listed in the order of their placeholders, each with its reference and the
number of tokens that the model expands the placeholder to.

Escaping is reversible: a backslash goes between ``<`` and ``|``, one more if
there are some already, so no text can open or close a turn. Adjacent text
parts are joined first, so a control string can't hide in the cut between them.

Turns are ordered by ``turn``, then role and content. NULL roles, texts and
parts count as empty; rows with a NULL ``conv_id`` form one conversation.
Repeated rows are turns of their own. A part of an unknown type is treated as
a document. A conversation is one string and so is put together in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
PART = "struct<type:string, text:string, ref:string, width:int, height:int, seconds:double, pages:int>"

PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 1500


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def text_parts(text: str = "text") -> Column:
    """Plain text as the only part of a turn."""
    return F.array(F.struct(F.lit("text"), F.col(text), *[F.lit(None)] * 5)).cast(f"array<{PART}>")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"] == "text", F.lit(False))


def _join_texts(turns: DataFrame) -> DataFrame:
    """Make each run of adjacent text parts in ``parts`` one part."""
    parts, firsts = F.col("parts"), F.col("_firsts")
    inside = lambda i: _is_text(F.get(parts, i)) & _is_text(F.get(parts, i - 1))
    starts = F.filter(F.transform(parts, lambda p, i: i), lambda i: ~inside(i))

    def joined(first: Column, number: Column) -> Column:
        end = F.coalesce(F.get(firsts, number + 1), F.size(parts))
        texts = F.transform(F.slice(parts, first + 1, end - first), lambda p: p["text"])
        return F.get(parts, first).withField("text", F.array_join(texts, ""))

    return turns.withColumn("_firsts", starts).withColumn("parts", F.transform(firsts, joined)).drop("_firsts")


def _visit(part: Column) -> Column:
    """What a part looks like in the formatted string."""
    return (F.when(part["type"] == "text", escape(F.coalesce(part["text"], F.lit(""))))
            .when(part["type"] == "image", F.lit("<|image|>"))
            .when(part["type"] == "audio", F.lit("<|audio|>"))
            .otherwise(F.lit("<|document|>")))


def _expanded_tokens(part: Column) -> Column:
    patches = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
    count = (F.when(part["type"] == "image", patches)
             .when(part["type"] == "audio", F.ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND))
             .otherwise(part["pages"].cast("long") * DOCUMENT_TOKENS_PER_PAGE))
    return F.coalesce(count, F.lit(0)).cast("long")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, parts``).

    Returns ``conv_id``, ``n_turns``, ``formatted``, ``loss_spans`` (the UTF-8
    byte ranges of the text that ``loss_role`` wrote) and ``attachments``.
    """
    given = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.filter(F.coalesce("parts", F.array().cast(f"array<{PART}>")), lambda p: p.isNotNull()).alias("parts"))
    visited = _join_texts(given).withColumn("written", F.transform("parts", _visit))
    head = F.concat(F.lit(OPEN), _escape_role(F.col("role")), F.lit("\n"))
    rendered = visited.select(
        "conv_id", "turn", "role", "parts", "written", F.octet_length(head).alias("head"),
        F.concat(head, F.array_join("written", ""), F.lit(CLOSE)).alias("rendered"))

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "rendered")
    base = (F.coalesce(F.sum(F.octet_length("rendered")).over(order.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0)) + F.col("head"))
    placed = rendered.withColumn("base", base).withColumn("position", F.row_number().over(order))
    before = lambda i: F.octet_length(F.array_join(F.slice("written", F.lit(1), i), ""))
    spans = F.transform("parts", lambda p, i: F.struct(
        (F.col("base") + before(i)).alias("start"), (F.col("base") + before(i + 1)).alias("end"), _is_text(p).alias("text")))
    spans = F.when(F.col("role") == loss_role, F.filter(spans, lambda s: s["text"]))
    attachments = F.transform(F.filter("parts", lambda p: ~_is_text(p)), lambda p: F.struct(
        p["type"].alias("type"), p["ref"].alias("ref"), _expanded_tokens(p).alias("tokens")))
    whole = placed.select("conv_id", F.struct("position", "rendered", spans.alias("spans"), attachments.alias("files"))
                          .alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return whole.select(
        "conv_id", F.size("t").cast("long").alias("n_turns"), F.array_join("t.rendered", "").alias("formatted"),
        F.transform(F.flatten(F.filter("t.spans", lambda s: s.isNotNull())),
                    lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("loss_spans"),
        F.flatten("t.files").alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and unescaped ``text``."""
    closed = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(closed, F.lit(1), F.size(closed) - 1), lambda t: F.struct(
        _unescape_role(F.substring_index(F.substring(t, len(OPEN) + 1, 2**31 - 1), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"^[^\n]*\n", "")).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """The unescaped text under the loss mask, joined without anything between."""
    data = formatted.cast("binary")
    cut = lambda s: data.substr((s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
    return F.array_join(F.transform(spans, lambda s: unescape(cut(s).cast("string"))), "")


def summarise(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the formatted strings."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (conversations
            .select("conv_id", "formatted", turns.alias("turns"),
                    read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
