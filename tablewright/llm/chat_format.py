"""Format chat turns as training texts with loss masks, and parse them back, using only Spark SQL.

The turns of a conversation are collected and sorted, consecutive turns with the same role are merged into one message,
and the messages are concatenated with the markers of a template::

    <|start|>user<|message|>Hello<|next|>Anyone there?<|end|>
    <|start|>assistant<|message|>Yes.<|end|>

Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of every
control string. This prevents marker injection and is fully reversible.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    flatten,
    get,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from tablewright.llm.batches import null_to_empty, unique_column_name
from tablewright.llm.segments import with_segments
from tablewright.operators.frames import with_optimizer_barrier

_SPANS_TYPE = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The markers of a chat format.

    Attributes:
        start: opens a message and is followed by the role.
        message: separates the role from the first text.
        next: separates the texts of merged turns.
        end: closes a message.
        reserved: additional strings that a tokenizer might treat as control tokens. They are escaped like the markers.
    """

    start: str = "<|start|>"
    message: str = "<|message|>"
    next: str = "<|next|>"
    end: str = "<|end|>\n"
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self) -> None:
        markers = self.start, self.message, self.next, self.end
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two or more characters besides white space, and no backslash"
            )
        for index, marker in enumerate(markers):
            others = markers[:index] + markers[index + 1 :]
            overlaps = any(
                other.startswith(marker[offset:])
                for other in markers
                for offset in range(1, len(marker))
            )
            if overlaps or any(marker in other for other in others):
                raise ValueError(
                    f"the marker {marker!r} could be confused with another, or with text beside one"
                )

    @property
    def controls(self) -> list[str]:
        return [
            control.strip()
            for control in (
                self.start,
                self.message,
                self.next,
                self.end,
                *self.reserved,
            )
        ]

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def _merge_consecutive_turns(turns: Column) -> Column:
    """Group sorted turns into messages, one for each run of consecutive turns with the same role."""

    def append_boundary(starts: Column, index: Column) -> Column:
        same_role = get(turns, index).role.eqNullSafe(get(turns, index - 1).role)
        return when(same_role, starts).otherwise(array_append(starts, index))

    def build_messages(starts: Column) -> Column:
        def build_message(start: Column, index: Column) -> Column:
            run = F.slice(turns, start + 1, starts[index + 1] - start)
            return struct(turns[start].role.alias("role"), run.text.alias("texts"))

        return transform(F.slice(starts, 1, size(starts) - 1), build_message)

    # The index past the last turn has a null role, so it marks the end of the last run.
    return aggregate(
        sequence(lit(0), size(turns)),
        array().cast("array<int>"),
        append_boundary,
        build_messages,
    )


def _adjacent_segment_roles(segmented_df: DataFrame) -> DataFrame:
    """Return rows with the adjacent ``role_before`` and ``role_after`` for each segment of a split conversation."""
    turn = col("entry").dropFields("text")
    boundaries = segmented_df.filter("is_split").groupBy(
        "conv_id", "segment", "is_split"
    )
    boundaries = boundaries.agg(
        F.max(turn).role.alias("role_before"), F.min(turn).role.alias("role_after")
    )
    for_next = boundaries.withColumn("segment", col("segment") + 1).drop("role_after")
    for_previous = boundaries.withColumn("segment", col("segment") - 1).drop(
        "role_before"
    )
    return for_next.unionByName(for_previous, allowMissingColumns=True)


def _pieces(
    messages: Column,
    is_resumed: Column,
    is_unfinished: Column,
    template: ChatTemplate,
    trained_roles: tuple[str, ...],
) -> Column:
    """Return one struct per text, with its template prefix and suffix and whether it counts towards the loss.

    The first message has no header if ``is_resumed``, and the last has no end marker if ``is_unfinished``.
    """
    escaped_roles = array(*(template.escape(lit(role)) for role in trained_roles)).cast(
        "array<string>"
    )

    def build_pieces(message: Column, message_index: Column) -> Column:
        header = concat(lit(template.start), message.role, lit(template.message))
        prefix = when((message_index == 0) & is_resumed, template.next).otherwise(
            header
        )
        suffix = when(
            (message_index == size(messages) - 1) & is_unfinished, ""
        ).otherwise(template.end)
        return transform(
            message.texts,
            lambda text, text_index: struct(
                when(text_index == 0, prefix).otherwise(template.next).alias("before"),
                text.alias("text"),
                when(text_index == size(message.texts) - 1, suffix)
                .otherwise("")
                .alias("after"),
                array_contains(escaped_roles, message.role).alias("trained"),
            ),
        )

    return flatten(transform(messages, build_pieces))


def _loss_spans(pieces: Column) -> Column:
    def accumulate(acc: Column, piece: Column) -> Column:
        start = acc.chars + F.length(piece.before)
        length = F.length(piece.text)
        with_span = array_append(
            acc.spans, struct(start.alias("start"), length.alias("length"))
        )
        spans = when(piece.trained, with_span).otherwise(acc.spans)
        return struct(
            (start + length + F.length(piece.after)).alias("chars"),
            spans.alias("spans"),
        )

    initial = struct(lit(0).alias("chars"), array().cast(_SPANS_TYPE).alias("spans"))
    return aggregate(pieces, initial, accumulate, lambda acc: acc.spans)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: tuple[str, ...] = ("assistant",),
    segment_turns: int = 1_024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training texts; other columns are ignored.

    Returns ``conv_id``, ``segment``, ``is_split``, ``n_messages``, ``formatted``, ``loss_spans`` and ``resumed_role``.
    The spans give the zero-based ``start`` and the ``length``, in code points of ``formatted``, of each escaped text
    from the ``trained_roles``.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. A null role or text is treated as
    empty, and texts are never truncated. Duplicate rows are preserved. Rows with a null ``conv_id`` form one
    conversation. Empty input produces no rows.

    Args:
        segment_turns: conversations with more turns are split into several rows, flagged by ``is_split`` and with a
            zero-based ``segment``, so that no task has to hold a whole one in memory. Concatenating the segments in
            order gives the text of the unsplit conversation. A message is counted in the segment where it starts; a
            segment that continues it has its role in ``resumed_role``, which is otherwise null.
    """
    sortable_turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    segmented_df = with_segments(
        turns.select("conv_id", sortable_turn.alias("entry")),
        "conv_id",
        "entry",
        segment_turns,
    )
    escaped_turns = transform(
        sort_array(collect_list("entry")),
        lambda turn: struct(
            template.escape(turn.role).alias("role"),
            template.escape(turn.text).alias("text"),
        ),
    )
    adjacent_roles = (F.max(role).alias(role) for role in ("role_before", "role_after"))
    combined_df = segmented_df.unionByName(
        _adjacent_segment_roles(segmented_df), allowMissingColumns=True
    )
    df = combined_df.groupBy("conv_id", "segment", "is_split").agg(
        escaped_turns.alias("turns"), *adjacent_roles
    )
    df = with_optimizer_barrier(df, "turns").filter(size("turns") > 0)
    df = with_optimizer_barrier(
        df.withColumn("messages", _merge_consecutive_turns(col("turns"))), "messages"
    )
    is_resumed = template.escape(col("role_before")).eqNullSafe(
        try_element_at("messages", lit(1)).role
    )
    is_unfinished = template.escape(col("role_after")).eqNullSafe(
        try_element_at("messages", lit(-1)).role
    )
    pieces = _pieces(
        col("messages"), is_resumed, is_unfinished, template, trained_roles
    )
    df = with_optimizer_barrier(df.withColumn("pieces", pieces), "pieces")
    rendered = transform(
        "pieces", lambda piece: concat(piece.before, piece.text, piece.after)
    )
    return df.select(
        "conv_id",
        "segment",
        "is_split",
        (size("messages") - is_resumed.cast("int")).cast("bigint").alias("n_messages"),
        array_join(rendered, "").alias("formatted"),
        _loss_spans(col("pieces")).alias("loss_spans"),
        when(is_resumed, col("role_before")).alias("resumed_role"),
    )


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse ``formatted`` and ``loss_spans`` into ``turns`` and ``loss_text`` columns, to audit a formatted table.

    ``turns`` lists the original ``role`` and ``text`` of each turn, with merged turns separated again. ``loss_text`` is
    all the text covered by the loss mask, unescaped. Both overwrite existing columns of the same name, and are null
    where their source columns are null. A segment that starts mid-message also requires its ``resumed_role``.
    """

    def split_on_marker(text: Column, marker: str) -> Column:
        return split(text, re.escape(marker))

    def parse_turns(parts: Column) -> Column:
        role = template.unescape(substr(parts[0], lit(len(template.start) + 1)))
        return transform(
            split_on_marker(parts[1], template.next),
            lambda text: struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    full_text = col("formatted")
    if "resumed_role" in formatted_df.columns:
        header = concat(
            lit(template.start),
            template.escape(col("resumed_role")),
            lit(template.message),
        )
        full_text = coalesce(
            concat(header, substr(full_text, lit(len(template.next) + 1))), full_text
        )
    messages = F.filter(
        split_on_marker(full_text, template.end), lambda message: message != ""
    )
    turns = flatten(
        transform(
            transform(
                messages, lambda message: split_on_marker(message, template.message)
            ),
            parse_turns,
        )
    )

    # UTF-32 uses four bytes per code point, so a span can be sliced without scanning the preceding text.
    utf32_column = unique_column_name(formatted_df, "_wide")
    encoded_df = with_optimizer_barrier(
        formatted_df.withColumn(utf32_column, encode("formatted", "UTF-32")),
        utf32_column,
    )

    def extract_span_text(span: Column) -> Column:
        # Decode one extra leading character so that a span starting with U+FEFF is not read as a byte-order mark.
        span_bytes = substring(
            utf32_column, 4 * span["start"] - 3, 4 * span["length"] + 4
        )
        return template.unescape(substr(decode(span_bytes, "UTF-32"), lit(2)))

    loss_text = array_join(transform("loss_spans", extract_span_text), "")
    return encoded_df.withColumns({"turns": turns, "loss_text": loss_text}).drop(
        utf32_column
    )
