"""Format conversations as training text with turn markers, attachment placeholders and a loss mask.

A turn consists of `<|im_start|>role`, a newline, its content, `<|im_end|>` and a newline. Every
control token begins with `<|`, which `escape` prevents from appearing in user-supplied text.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    when,
)

from molinete.llm.storage import materialize_for_join, with_index
from molinete.llm.text import bind
from molinete.operators.joins import join_null_safe

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SEGMENT_TURNS = 256

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>"
)
_ROLE_NEWLINE_TOKEN = "<|newline|>"
_SEGMENT_KEYS = ["conv_id", "segment"]
_TURN_ORDER = ["turn", "role", "content", "parts"]


def escape(text: Column) -> Column:
    """Insert a backslash after each `<` followed by a pipe, a backslash or the end of the text.

    The last case prevents adjacent parts from forming a control token when concatenated.
    """
    return regexp_replace(coalesce(text, lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    return replace(text, lit("<\\"), lit("<"))


@dataclass(frozen=True)
class PartVisitor:
    """Renders a `PART_SCHEMA` struct as `text` and, for attachments, computes `n_tokens`.

    An attachment of unknown size counts as one token. Override methods to support other models.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. A null type defaults to text."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.placeholder("attachment", lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        """Return the escaped text with a null token count."""
        n_tokens = lit(None).cast("long")
        return struct(escape(part["text"]).alias("text"), n_tokens.alias("n_tokens"))

    def visit_image(self, part: Column) -> Column:
        """Return an image placeholder with one token per patch."""
        n_cols, n_rows = (
            ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self.placeholder("image", n_cols * n_rows)

    def visit_audio(self, part: Column) -> Column:
        """Return an audio placeholder with a token count proportional to the duration."""
        return self.placeholder(
            "audio", ceil(part["seconds"] * self.audio_tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        """Return a document placeholder with a token count proportional to the page count."""
        return self.placeholder(
            "document", part["pages"].cast("long") * self.tokens_per_page
        )

    def placeholder(self, name: str, n_tokens: Column) -> Column:
        """Build the placeholder `<|name|>`, which the model's input layer expands to `n_tokens`."""
        token_count = greatest(n_tokens, lit(1)).cast("long")
        return struct(lit(f"<|{name}|>").alias("text"), token_count.alias("n_tokens"))


def text_to_parts(text: Column) -> Column:
    """Wrap plain text in an array containing a single text part."""
    null_fields = [lit(None)] * 5
    return array(struct(lit("text"), text, *null_fields).cast(PART_SCHEMA))


def segment_index(turn: Column, segment_turns: int = SEGMENT_TURNS) -> Column:
    """Return the `segment` index for a turn number."""
    return floor(turn / segment_turns).alias("segment")


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (an array of `PART_SCHEMA`).

    Each output row is one `segment` of a conversation, covering `segment_turns` consecutive turn
    numbers to keep row size bounded. It has `n_turns`, the `text`, the `loss_spans` (zero-based
    start and length, in code points) of the `trained_role`'s content, the `attachments` in
    placeholder order, and their total `attachment_tokens`.

    Null roles, parts and texts are treated as empty, and null ids form one conversation. Turns with
    a null number come last, in a null segment. Ties on turn number are broken by role and content,
    and duplicates are preserved. A segment that ends up with more than `segment_turns` turns is
    split across multiple rows, identified by a zero-based `piece` index.
    """
    segment = segment_index(col("turn"), segment_turns)
    segmented = turns.select(
        "conv_id",
        segment,
        "turn",
        "role",
        _visit_parts(col("parts"), visitor).alias("parts"),
    )
    role = replace(escape(col("role")), lit("\n"), lit(_ROLE_NEWLINE_TOKEN))
    rendered = segmented.withColumns(
        {
            "header": concat(lit(TURN_START), role, lit("\n")),
            "content": concat_ws("", col("parts.text")),
            "parts": _extract_attachments(col("parts")),
        }
    )
    turn_window = Window.partitionBy(*_SEGMENT_KEYS, "piece").orderBy(*_TURN_ORDER)
    turn_chars = length("header") + length("content") + len(TURN_END)
    end_offset = F.sum(turn_chars).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    turn_struct = struct(
        (end_offset - len(TURN_END) - length("content")).alias("start"),
        length("content").cast("long").alias("length"),
        (col("role") == trained_role).alias("trained"),
        concat("header", "content", lit(TURN_END)).alias("text"),
        col("parts").alias("attachments"),
    )
    segments = (
        _assign_chunks(rendered, segment_turns)
        .select(*_SEGMENT_KEYS, "piece", turn_struct.alias("placed"))
        .groupBy(*_SEGMENT_KEYS, "piece")
        .agg(sort_array(collect_list("placed")).alias("turns"))
    )
    return segments.select(*_SEGMENT_KEYS, "piece", *_segment_columns(col("turns")))


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns, each with a `role` and unescaped `text`."""

    def parse_turn(turn: Column) -> Column:
        return bind(
            split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2), unpack_fields
        )

    def unpack_fields(fields: Column) -> Column:
        role = replace(fields[0], lit(_ROLE_NEWLINE_TOKEN), lit("\n"))
        return struct(unescape(role).alias("role"), unescape(fields[1]).alias("text"))

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Concatenate and unescape the text covered by the loss spans."""
    span_texts = transform(
        spans, lambda span: text.substr(span["start"] + 1, span["length"])
    )
    return unescape(concat_ws("", span_texts))


def _assign_chunks(turns: DataFrame, max_turns: int) -> DataFrame:
    """Assign each turn a `piece` index within its segment. Only oversized segments are sorted."""
    sizes = turns.groupBy(*_SEGMENT_KEYS).count()
    oversized_keys = materialize_for_join(
        sizes.filter(col("count") > max_turns).drop("count")
    )
    regular, oversized = (
        join_null_safe(turns, oversized_keys, _SEGMENT_KEYS, how)
        for how in ("anti", "semi")
    )
    # The partition id breaks sort ties between exact duplicates and is stable across retries.
    oversized = oversized.withColumn("origin", spark_partition_id())
    indexed = with_index(oversized, *_SEGMENT_KEYS, *_TURN_ORDER, "origin")
    starts = materialize_for_join(
        indexed.groupBy(*_SEGMENT_KEYS).agg(F.min("index").alias("first"))
    )
    piece = floor((col("index") - col("first")) / max_turns)
    chunked = join_null_safe(indexed, starts, _SEGMENT_KEYS).select(
        *turns.columns, piece.alias("piece")
    )
    return chunked.unionByName(regular.withColumn("piece", lit(0)))


def _visit_parts(parts: Column, visitor: PartVisitor) -> Column:
    """Apply the visitor to each part and attach the part's turn, position, type and URI."""

    def visit(part: Column, position: Column) -> Column:
        rendered = (
            visitor.visit(part)
            .withField("turn", col("turn"))
            .withField("part", position)
        )
        return rendered.withField("type", part["type"]).withField("uri", part["uri"])

    return transform(coalesce(parts, array()), visit)


def _extract_attachments(rendered_parts: Column) -> Column:
    fields = ["turn", "part", "type", "uri", "n_tokens"]
    attachments = F.filter(rendered_parts, lambda part: part["n_tokens"].isNotNull())
    return transform(
        attachments, lambda part: struct(*(part[f].alias(f) for f in fields))
    )


def _segment_columns(turns: Column) -> list[Column]:
    loss_turns = F.filter(turns, lambda turn: turn["trained"])
    spans = transform(
        loss_turns, lambda turn: turn.dropFields("trained", "text", "attachments")
    )
    attachments = flatten(turns["attachments"])
    n_tokens = aggregate(
        attachments["n_tokens"], lit(0).cast("long"), lambda a, b: a + b
    )
    return [
        size(turns).cast("long").alias("n_turns"),
        concat_ws("", turns["text"]).alias("text"),
        spans.alias("loss_spans"),
        attachments.alias("attachments"),
        n_tokens.alias("attachment_tokens"),
    ]
