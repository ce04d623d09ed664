"""Format multimodal conversations for training, using built-in Spark expressions.

A turn is ``<|turn|>role<|says|>content<|end|>``. A visitor walks the turn's parts in order: text
is escaped, and an image, audio clip or document becomes a numbered placeholder such as
``<|image:1|>``, with its reference and expanded token count recorded as attachment metadata.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import floor_div
from tickloom.llm.corpus import null_to_empty
from tickloom.llm.expressions import empty_array, let, make_struct

PART_SCHEMA = (
    "struct<type: string, text: string, ref: string,"
    " width: int, height: int, seconds: double, pages: int>"
)
TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>"
SEGMENT_TURNS = 1024

IMAGE_PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 256

# Control strings are ``<|...``, ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``. Escaping inserts a
# backslash after the first character, even if there are already backslashes there.
_CONTROL_PREFIX_PATTERN = r"(<(?=\\*+(?:\||/?s>))|\[(?=\\*+/?INST\]))"
_SPAN_SCHEMA = "struct<start: long, length: int>"
_ATTACHMENT_SCHEMA = (
    "struct<start: long, placeholder: string, type: string, ref: string, tokens: long>"
)

Visitor = Mapping[str, Callable[[Column], Column]]


def _count_patches(pixels: Column) -> Column:
    return F.ceil(F.greatest(pixels, F.lit(1)) / IMAGE_PATCH_PIXELS)


# Maps each attachment type to a function that computes a part's expanded token count.
TOKEN_COUNT_VISITOR: Visitor = {
    "image": lambda part: _count_patches(part.width) * _count_patches(part.height),
    "audio": lambda part: F.ceil(part.seconds * AUDIO_TOKENS_PER_SECOND),
    "document": lambda part: part.pages.cast("long") * DOCUMENT_TOKENS_PER_PAGE,
}


def escape(text: Column) -> Column:
    """Escape every control string in the text. Reversible with :func:`unescape`."""
    return F.regexp_replace(text, _CONTROL_PREFIX_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_PREFIX_PATTERN + r"\\", "$1")


def text_parts(text: Column | str) -> Column:
    """Build the parts array for a text-only message."""
    null_fields = dict.fromkeys(
        ("ref", "width", "height", "seconds", "pages"), F.lit(None)
    )
    return F.array(
        make_struct(type=F.lit("text"), text=null_to_empty(text), **null_fields).cast(
            PART_SCHEMA
        )
    )


def format_conversations(
    messages_df: DataFrame,
    visitor: Visitor = TOKEN_COUNT_VISITOR,
    trained_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_SCHEMA``).

    Each output row is one ``segment`` of ``segment_turns`` consecutive turn numbers, which bounds
    row and task size for arbitrarily long conversations. Output columns include:

    - ``formatted`` and ``n_turns``. Concatenating segments in order gives the full conversation.
    - ``loss_spans``: the 0-based ``start`` and ``length``, in code points, of all text from
      ``trained_role``, excluding markers and placeholders.
    - ``attachments``: ``start``, ``placeholder``, ``type``, ``ref`` and ``tokens`` of each
      attachment, in order. A part with a missing size counts as one token.
    - ``attachment_tokens``: the total attachment token count, or null on 64-bit overflow.

    Null roles, texts and part arrays are treated as empty. Part types missing from ``visitor`` are
    treated as text. Turns with a null number come last, in a null segment. Turns with the same
    number are all kept, ordered by role and content. Rows with a null id form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    role = null_to_empty("role")
    turns_df = messages_df.select(
        "conv_id",
        floor_div(F.col("turn"), segment_turns).alias("segment"),
        "turn",
        role.alias("role"),
        F.inline(F.array(_format_turn(role, F.col("parts"), visitor))),
    )
    content = F.substring_index("text", END, 1)
    window = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "role", content, "attachments"
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = turns_df.withColumn(
        "offset", F.zeroifnull(F.sum(F.length("text")).over(preceding))
    )

    def add_offset(name: str) -> Column:
        return F.transform(
            name, lambda item: item.withField("start", item.start + F.col("offset"))
        )

    spans = F.when(F.col("role") == trained_role, add_offset("spans")).otherwise(
        empty_array(_SPAN_SCHEMA)
    )
    turn_attachments = add_offset("attachments").alias("attached")
    turn = F.struct("offset", "text", spans.alias("spans"), turn_attachments)
    segments_df = offsets_df.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    attachments = F.flatten("turns.attached")
    tokens = F.aggregate(attachments.tokens, F.lit(0).cast("long"), F.try_add)
    return segments_df.select(
        "conv_id",
        "segment",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.text", "").alias("formatted"),
        F.flatten("turns.spans").alias("loss_spans"),
        attachments.alias("attachments"),
        tokens.alias("attachment_tokens"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted string into each turn's ``role`` and ``text``, keeping placeholders."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, SAYS, 1), TURN, -1)
        return make_struct(
            role=unescape(role), text=unescape(F.substring_index(turn, SAYS, -1))
        )

    turns = F.filter(F.split(formatted, rf"\Q{END}\E"), lambda turn: turn != "")
    return F.transform(turns, parse_turn)


def extract_loss_text(formatted: Column | str, spans: Column | str) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    pieces = F.transform(
        spans, lambda s: unescape(F.substring(formatted, s.start + 1, s.length))
    )
    return F.array_join(pieces, "")


def _format_turn(role: Column, parts: Column, visitor: Visitor) -> Column:
    """Return a turn's formatted ``text``, its content ``spans`` and its ``attachments``.

    Adjacent text parts are escaped together, since a control string could be split across them.
    """

    def flush(
        state: Column, marker: Column, attachment: Column | None = None
    ) -> Column:
        """Return the state with its pending text escaped and appended, followed by ``marker``."""

        def append_text(escaped: Column) -> Column:
            start = F.length(state.text).cast("long")
            span = F.array(make_struct(start=start, length=F.length(escaped)))
            attachments = state.attachments
            if attachment is not None:
                positioned_attachment = attachment.withField(
                    "start", start + F.length(escaped)
                )
                attachments = F.concat(attachments, F.array(positioned_attachment))
            return make_struct(
                text=F.concat(state.text, escaped, marker),
                pending=F.lit(""),
                spans=F.when(escaped == "", state.spans).otherwise(
                    F.concat(state.spans, span)
                ),
                attachments=attachments,
            )

        return let(escape(state.pending), append_text)

    def visit_attachment(state: Column, part: Column) -> Column:
        tokens = F.coalesce(
            *(F.when(part.type == name, f(part)) for name, f in visitor.items())
        )
        placeholder = F.format_string(
            "<|%s:%d|>", part.type, F.size(state.attachments) + 1
        )
        attachment = make_struct(
            start=F.lit(None),
            placeholder=placeholder,
            type=part.type,
            ref=part.ref,
            tokens=F.greatest(tokens.cast("long"), F.lit(1)),
        )
        return flush(state, placeholder, attachment)

    def visit(state: Column, part: Column) -> Column:
        with_text = state.withField(
            "pending", F.concat(state.pending, null_to_empty(part.text))
        )
        return F.when(
            part.type.isin(*visitor), visit_attachment(state, part)
        ).otherwise(with_text)

    initial_state = make_struct(
        text=F.concat(F.lit(TURN), escape(role), F.lit(SAYS)),
        pending=F.lit(""),
        spans=empty_array(_SPAN_SCHEMA),
        attachments=empty_array(_ATTACHMENT_SCHEMA),
    )
    parts = F.coalesce(parts, F.array())
    return F.aggregate(
        parts, initial_state, visit, lambda state: flush(state, F.lit(END))
    )
