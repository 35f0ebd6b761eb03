"""Format multimodal conversations for training, using only built-in Spark functions.

A turn is rendered as `<|im_start|>role\\ncontent<|im_end|>\\n`. Its content concatenates its parts in order:
literal text, and a placeholder for each image, audio clip or document. A model expands a placeholder
into many tokens, so each one is recorded with its attachment and token count.

Text is escaped to prevent control token injection: a backslash is inserted wherever `<` and `|` are
separated by zero or more backslashes. Escaping is lossless and leaves all other text unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspec.llm.batches import sanitise_text
from parcelspec.operators.joins import skew_join
from parcelspec.operators.ranking import number_rows
from parcelspec.storage.scratch import stage

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
_ATTACHMENTS_SCHEMA = "array<struct<type: string, uri: string, tokens: long>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def text_parts(text: Column | str) -> Column:
    """Build the parts array for a text-only turn."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA))


@dataclass(frozen=True)
class PartVisitor:
    """Defines how each part type is rendered. Subclass it for another model's placeholders and token costs.

    `visit_<type>` returns the part's literal text, its placeholder and the placeholder's token count.
    A missing or non-positive size is treated as the minimum size.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return a struct of `text`, `placeholder` and `attachment`. Unknown part types are treated as text."""
        rendered = self._result(part, *self.visit_text(part))
        for part_type in ("image", "audio", "document"):
            fields = getattr(self, f"visit_{part_type}")(part)
            rendered = F.when(
                part.type == part_type, self._result(part, *fields)
            ).otherwise(rendered)
        return rendered

    def visit_text(self, part: Column) -> tuple[Column, str | None, Column]:
        return sanitise_text(part.text), None, F.lit(None)

    def visit_image(self, part: Column) -> tuple[Column, str | None, Column]:
        patches = _ceil_at_least_one(
            part.width / self.patch_pixels
        ) * _ceil_at_least_one(part.height / self.patch_pixels)
        return F.lit(""), "<|image|>", patches

    def visit_audio(self, part: Column) -> tuple[Column, str | None, Column]:
        return (
            F.lit(""),
            "<|audio|>",
            _ceil_at_least_one(part.seconds * self.audio_tokens_per_second),
        )

    def visit_document(self, part: Column) -> tuple[Column, str | None, Column]:
        return (
            F.lit(""),
            "<|document|>",
            _ceil_at_least_one(part.pages) * self.tokens_per_page,
        )

    @staticmethod
    def _result(
        part: Column, text: Column, placeholder: str | None, tokens: Column
    ) -> Column:
        attachment = F.struct(
            part.type.alias("type"),
            part.uri.alias("uri"),
            tokens.cast("long").alias("tokens"),
        )
        placeholder_col = F.lit(placeholder).cast("string")
        return F.struct(
            text.alias("text"),
            placeholder_col.alias("placeholder"),
            attachment.alias("attachment"),
        )


def format_turns(
    turns_df: DataFrame, visitor: PartVisitor = PartVisitor()
) -> DataFrame:
    """Flatten each row's `parts` into `content` and `attachments`, keeping `conv_id`, `turn` and `role`.

    The n-th attachment corresponds to the n-th placeholder. Null parts, texts and roles are treated as empty.
    """
    parts = F.coalesce("parts", F.array().cast(turns_df.schema["parts"].dataType))
    rendered_df = turns_df.select(
        "conv_id",
        "turn",
        "role",
        F.transform(parts, lambda p: visitor.visit(p)).alias("visited"),
    )

    # Escape adjacent text parts together, since a control token could span them.
    def make_state(output: Column, pending: Column) -> Column:
        return F.struct(output.alias("done"), pending.alias("pending"))

    def flush_pending(acc: Column) -> Column:
        return F.concat(acc.done, escape(acc.pending))

    def append_part(acc: Column, part: Column) -> Column:
        buffered = make_state(acc.done, F.concat(acc.pending, part.text))
        flushed = make_state(
            F.concat(flush_pending(buffered), part.placeholder), F.lit("")
        )
        return F.when(part.placeholder.isNull(), buffered).otherwise(flushed)

    attachment_parts = F.filter("visited", lambda part: part.placeholder.isNotNull())
    return rendered_df.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.aggregate(
            "visited", make_state(F.lit(""), F.lit("")), append_part, flush_pending
        ).alias("content"),
        attachment_parts.attachment.cast(_ATTACHMENTS_SCHEMA).alias("attachments"),
    )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_record: int = 512,
) -> DataFrame:
    """Build training records from rows of `conv_id`, `turn`, `role` and `parts`; other columns are ignored.

    A record has `conv_id`, `record_no`, `n_records`, `n_turns`, `formatted`, `loss_spans` (zero-based `start` and
    `end` code point offsets of the content of each turn with a trained role), `attachments` in placeholder
    order, and their total token count, `attachment_tokens`.

    Each conversation is split into `n_records` records of up to `turns_per_record` turns, by position rather
    than turn number, so a very long one is distributed across tasks. Concatenating its records in order gives
    the full conversation. Null turn numbers sort last, and ties are broken by role and content. Duplicate rows
    are preserved, and null ids form one conversation. Empty input produces empty output.
    """
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n")).alias(
        "header"
    )
    turn_struct = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        "role",
        "content",
        "attachments",
        header,
    )
    formatted_df = format_turns(turns_df, visitor).select(
        "conv_id", turn_struct.alias("said")
    )
    records_df = _group_into_records(formatted_df, turns_per_record)

    def make_state(length: Column, spans: Column) -> Column:
        return F.struct(length.alias("length"), spans.alias("spans"))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(turn.header)
        end = start + F.length(turn.content)
        updated_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        return make_state(
            end + len(TURN_END),
            F.when(turn.role.isin(*trained_roles), updated_spans).otherwise(acc.spans),
        )

    rendered_turns = F.transform(
        "turns", lambda turn: F.concat(turn.header, turn.content, F.lit(TURN_END))
    )
    initial_state = make_state(
        F.lit(0), F.array().cast("array<struct<start: int, end: int>>")
    )
    attachments = F.flatten("turns.attachments")
    return records_df.select(
        "conv_id",
        "record_no",
        "n_records",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(rendered_turns, "").alias("formatted"),
        F.aggregate("turns", initial_state, accumulate_spans).spans.alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(
            attachments.tokens, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x)
        ).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into each turn's `role` and unescaped `text`. Placeholders are preserved."""

    def parse_turn(turn: Column) -> Column:
        line_end = F.instr(turn, "\n")
        role = F.substr(
            turn, F.lit(len(TURN_START) + 1), line_end - len(TURN_START) - 1
        )
        return F.struct(
            F.url_decode(role).alias("role"),
            unescape(F.substr(turn, line_end + 1)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_trained_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text covered by `loss_spans`, concatenated without separators."""

    def concat_spans(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            # Start one character early, because the decoder would strip a leading byte order mark.
            span_bytes = F.substr(
                utf32_bytes, 4 * span.start - 3, 4 * (span.end - span.start + 1)
            )
            return unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

        return F.array_join(F.transform(loss_spans, extract_span), "")

    # UTF-32 is fixed-width, so a span can be located without scanning the preceding text.
    return F.transform(F.array(F.encode(formatted, "UTF-32")), concat_spans)[0]


def _group_into_records(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Collect each record's sorted `turns`. Only multi-record conversations need a distributed sort."""
    sorted_turns = F.sort_array(F.collect_list("said")).alias("turns")
    # Wrap the id in an array to make the join key null-safe.
    keyed_df = turns_df.withColumn("key", F.array("conv_id"))
    long_counts_df = stage(
        keyed_df.groupBy("key").count().filter(F.col("count") > max_turns),
        "long-conversations",
    )
    short_records_df = (
        skew_join(keyed_df, long_counts_df, ["key"], "left_anti")
        .repartition("conv_id")
        .groupBy("conv_id")
        .agg(sorted_turns)
    )
    short_records_df = short_records_df.selectExpr(
        "conv_id", "0L AS record_no", "1L AS n_records", "turns"
    )
    if long_counts_df.isEmpty():
        return short_records_df
    # Use the source partition id as the last sort key so that even duplicates of one turn spread across tasks.
    long_turns_df = skew_join(keyed_df, long_counts_df, ["key"]).withColumn(
        "origin", F.spark_partition_id()
    )
    numbered_df = number_rows(long_turns_df, ["conv_id", "said", "origin"], "place")
    numbered_df = skew_join(
        numbered_df,
        numbered_df.groupBy("key").agg(F.min("place").alias("first")),
        ["key"],
    )
    record_cols = F.expr(f"(place - first) DIV {max_turns} AS record_no"), F.expr(
        f"(count - 1) DIV {max_turns} + 1 AS n_records"
    )
    return short_records_df.union(
        numbered_df.groupBy("conv_id", *record_cols).agg(sorted_turns)
    )


def _ceil_at_least_one(value: Column) -> Column:
    """Round up to an integer, with a minimum of 1."""
    return F.greatest(F.ceil(value), F.lit(1))
