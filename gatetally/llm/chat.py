"""Format multimodal conversations as training text with a loss mask, using only DataFrame operations.

Each turn is rendered as::

    <turn>user<says>What is in <image>?</turn>

followed by a newline. Attachments are replaced with placeholders and listed with their offsets, URIs and the number of
tokens that a model's encoder expands them to. A ``<`` that could be mistaken for markup is escaped as ``&lt;``, and an
``&`` that could be mistaken for an escape sequence is escaped as ``&amp;``. All other text is left unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from gatetally.functions.columns import ColumnOrName, as_column
from gatetally.llm.columns import compute_once, utf8

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
ATTACHMENT_TYPES = ("image", "audio", "document")
TURNS_PER_SEGMENT = 4096

_OPEN = "<turn>"
_SAYS = "<says>"
_CLOSE = "</turn>\n"
# Also match a partial marker or escape sequence at the end of a text, since the next part might complete it.
_ESCAPE_PATTERN = r"&(?=lt;|amp;|[a-z]*+\z)"
_MARKER_PATTERN = rf"<(?=(?:/?turn|says|{'|'.join(ATTACHMENT_TYPES)})>|[/a-z]*+\z)"


def part(part_type: str, **fields: ColumnOrName) -> Column:
    """Build a content part struct, e.g. ``part("image", uri="url", width="w", height="h")``. Unset fields are null."""
    values = {"type": lit(part_type)} | {
        name: as_column(value) for name, value in fields.items()
    }
    return struct(
        *[
            values.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        ]
    )


def escape(text: ColumnOrName) -> Column:
    """Escape text so that it contains no chat template markers. Null becomes an empty string."""
    text = regexp_replace(coalesce(text, lit("")), _ESCAPE_PATTERN, "&amp;")
    return regexp_replace(text, _MARKER_PATTERN, "&lt;")


def unescape(text: ColumnOrName) -> Column:
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


@dataclass(frozen=True)
class PartVisitor:
    """Renders content parts, with one ``visit_`` method per part type. Subclass it to support other models.

    A missing, non-positive or implausibly large attachment size defaults to one tile, second or page.
    """

    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def visit(self, content: Column) -> Column:
        """Dispatch on the part's type. Unknown and null types are treated as text."""
        return (
            when(content["type"] == "image", self.visit_image(content))
            .when(content["type"] == "audio", self.visit_audio(content))
            .when(content["type"] == "document", self.visit_document(content))
            .otherwise(self.visit_text(content))
        )

    def visit_text(self, content: Column) -> Column:
        return _make_piece("text", escape(content["text"]))

    def visit_image(self, content: Column) -> Column:
        tiles = _size_to_units(content["width"] / self.tile_pixels) * _size_to_units(
            content["height"] / self.tile_pixels
        )
        return self.placeholder("image", content, tiles * self.tokens_per_tile)

    def visit_audio(self, content: Column) -> Column:
        return self.placeholder(
            "audio",
            content,
            _size_to_units(content["seconds"]) * self.tokens_per_second,
        )

    def visit_document(self, content: Column) -> Column:
        return self.placeholder(
            "document", content, _size_to_units(content["pages"]) * self.tokens_per_page
        )

    def placeholder(self, kind: str, content: Column, tokens: Column) -> Column:
        return _make_piece(kind, lit(f"<{kind}>"), content["uri"], tokens)


DEFAULT_VISITOR = PartVisitor()


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = DEFAULT_VISITOR,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int | None = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format ``(conv_id, turn, role, parts)`` rows as training text, where ``parts`` is an array of :func:`part`.

    Rows are ordered by turn (nulls last), with ties broken by role and parts. Duplicate rows are kept. A null role,
    text or parts array is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input gives empty output. To bound the output row size, each conversation is split into segments
    of ``turns_per_segment`` turn numbers. With None, conversations are not split and each must fit in a single task.

    Returns:
        One row per ``conv_id`` and ``segment``, with ``n_turns``, the ``formatted`` text, the ``loss_spans`` covering
        the text of ``trained_roles``, the ordered ``attachments``, and their total ``attachment_tokens``. Start offsets
        (zero-based) and lengths are in UTF-8 bytes.
    """
    segment = (
        lit(0) if turns_per_segment is None else expr(f"turn div {turns_per_segment}")
    )
    keys = "conv_id", "segment"
    turn_window = Window.partitionBy(*keys).orderBy(
        asc_nulls_last("turn"), "role", "parts"
    )
    numbered_turns = turns.select(
        "conv_id", segment.cast("long").alias("segment"), "turn", "role", "parts"
    )
    numbered_turns = numbered_turns.withColumn("number", row_number().over(turn_window))

    header = _make_piece("markup", concat(lit(_OPEN), escape("role"), lit(_SAYS)))
    body = transform(coalesce("parts", array()), visitor.visit)
    exploded = posexplode(
        concat(array(header), body, array(_make_piece("markup", lit(_CLOSE))))
    )
    pieces = numbered_turns.select(
        *keys, "number", "role", exploded.alias("place", "piece")
    )
    pieces = pieces.select(
        "*", "piece.*", octet_length("piece.content").cast("long").alias("length")
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("number", "place")
    pieces = pieces.withColumn(
        "start", F.sum("length").over(cumulative_window) - col("length")
    )

    is_loss_span = (
        (col("kind") == "text") & col("role").isin(*trained_roles) & (col("length") > 0)
    )
    return pieces.groupBy(*keys).agg(
        F.max("number").cast("long").alias("n_turns"),
        array_join(_collect_sorted_pieces(lit(True), "content")["content"], "").alias(
            "formatted"
        ),
        _collect_sorted_pieces(is_loss_span, "length").alias("loss_spans"),
        _collect_sorted_pieces(
            col("kind").isin(*ATTACHMENT_TYPES), "kind", "uri", "tokens"
        ).alias("attachments"),
        F.sum("tokens").alias("attachment_tokens"),
    )


def read_turns(formatted: ColumnOrName) -> Column:
    """Parse a formatted conversation into each turn's ``role`` and unescaped ``text``, preserving placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(substring_index(turn, _SAYS, 1), _OPEN, -1)
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, _SAYS, -1)).alias("text"),
        )

    return transform(array_remove(split(formatted, _CLOSE), ""), parse_turn)


def read_spans(formatted: ColumnOrName, spans: ColumnOrName) -> Column:
    """Extract the unescaped text of each span."""

    def extract_span(encoded: Column, span: Column) -> Column:
        start = (span["start"] + 1).cast("int")
        length = span["length"].cast("int")
        return unescape(substring(encoded, start, length).cast("string"))

    return compute_once(
        utf8(formatted),
        lambda encoded: transform(spans, lambda span: extract_span(encoded, span)),
    )


def _make_piece(
    kind: str, content: Column, uri: Column | None = None, tokens: Column | int = 0
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        content.alias("content"),
        lit(uri).cast("string").alias("uri"),
        lit(tokens).cast("long").alias("tokens"),
    )


def _size_to_units(size: Column) -> Column:
    return when((size > 0) & (size < 2**31), ceil(size)).otherwise(1)


def _collect_sorted_pieces(wanted: Column, *fields: str) -> Column:
    """Aggregate a segment's pieces that match the ``wanted`` condition into an array sorted by start offset."""
    return sort_array(collect_list(when(wanted, struct("start", *fields))))
