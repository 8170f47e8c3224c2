"""Format conversations as training text with a loss mask, and parse that text back into turns.

Each turn has five segments: start token, role, content start token, content and end token. Segment
lengths, offsets and byte indices are computed with NumPy for a whole batch, and the bytes are
scattered into a single preallocated Arrow buffer.

Turns are ordered by `turn`, nulls last, then by role and text. Duplicate rows are separate turns. A
null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Other
columns are ignored, and empty input produces empty output.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    col,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
)

from bankfolio.llm.buffers import (
    binary_column,
    list_column,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    slice_by_size,
    value_buffer,
)
from bankfolio.llm.frames import SLICE_BYTES, text_of
from bankfolio.operators.ordering import paginate

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens that delimit a turn, plus other `reserved` tokens that must be escaped.

    In roles and content, backslashes are doubled and a backslash is inserted after the first
    character of each control token, so `</s>` becomes `<\\/s>`. To unescape, remove each backslash
    and keep the character that follows it.
    """

    turn_start: str = "<|turn|>"
    content_start: str = "<|content|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or _ESCAPE in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} cannot be escaped or may overlap a control string."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.content_start, self.turn_end, *self.reserved)

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, _ESCAPE, 2 * _ESCAPE)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + _ESCAPE + control[1:]
            )
        return texts


def unescape(text: Column) -> Column:
    """Reverse `ChatTemplate.escape` on a role or content column."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _render_conversations(
    conversations: pa.Array, template: ChatTemplate
) -> list[pa.Array]:
    """Return the rendered text and loss spans for each list of turns."""
    turns = conversations.flatten()
    bounds = lengths_to_offsets(conversations.value_lengths().to_numpy())
    roles, contents = (template.escape(turns.field(name)) for name in ("role", "text"))
    prefix, separator, suffix = (
        pa.repeat(token, len(turns)) for token in template.controls[:3]
    )
    segments = [prefix, roles, separator, contents, suffix]
    stride, content_idx = len(segments), 3

    lengths = np.stack(
        [pc.binary_length(segment).to_numpy() for segment in segments], axis=1
    )
    offsets = lengths_to_offsets(lengths.ravel())
    output = np.frombuffer(pa.allocate_buffer(offsets[-1]), np.uint8)
    for i, segment in enumerate(segments):
        output[concat_ranges(offsets[i:-1:stride], lengths[:, i])] = value_buffer(
            segment
        )[0]
    texts = binary_column(output, offsets[stride * bounds]).cast(pa.string())

    char_lengths = np.stack(
        [pc.utf8_length(segment).to_numpy() for segment in segments], axis=1
    )
    char_offsets = lengths_to_offsets(char_lengths.ravel())
    starts = (
        char_offsets[content_idx::stride]
        - char_offsets[stride * bounds][segment_ids(bounds)]
    )
    is_target = pc.equal(turns.field("role"), template.learned_role).to_numpy(
        zero_copy_only=False
    )
    ends = starts + char_lengths[:, content_idx]
    spans = pa.StructArray.from_arrays(
        [starts[is_target], ends[is_target]], ["start", "end"]
    )
    return [texts, list_column(spans, lengths_to_offsets(is_target)[bounds])]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render (`conv_id`, `turn`, `role`, `text`) rows as training text.

    Each conversation is split into `parts` rows of up to `turns_per_part` turns, with a 1-based
    `part` number, so long conversations are distributed across tasks. Concatenating `text` in
    `part` order gives the full conversation. `loss_spans` holds the code point ranges of the
    `learned_role` content within each row's text.
    """
    turns_df = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        text_of("role").alias("role"),
        text_of().alias("text"),
    )
    parts_df = paginate(
        turns_df, "conv_id", turns_df.columns[1:], "turns", turns_per_part
    )
    parts_df = parts_df.toDF("conv_id", "part", "parts", "turns")
    schema_df = parts_df.drop("turns").withColumns(
        {
            "text": lit(None).cast("string"),
            "loss_spans": lit(None).cast("array<struct<start: long, end: long>>"),
        }
    )
    output_cols = schema_df.columns

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, text_offsets = value_buffer(batch["turns"].flatten().field("text"))
            sizes = np.diff(
                text_offsets[
                    lengths_to_offsets(batch["turns"].value_lengths().to_numpy())
                ]
            )
            for row_slice in slice_by_size(sizes, SLICE_BYTES):
                *keys, conversations = batch[row_slice].columns
                yield pa.record_batch(
                    [*keys, *_render_conversations(conversations, template)],
                    names=output_cols,
                )

    return parts_df.mapInArrow(render_batches, schema_df.schema)


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into an array of unescaped (`role`, `text`) turns."""

    def parse_turn(raw_turn: Column) -> Column:
        body = substr(raw_turn, lit(len(template.turn_start) + 1))
        fields = split(body, re.escape(template.content_start), 2)
        return struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return transform(
        array_remove(split(text, re.escape(template.turn_end)), ""), parse_turn
    )


def masked_text(text: Column, spans: Column) -> Column:
    """Return the text covered by the loss spans, concatenated and unescaped."""

    # Spark's substring counts code points from the start each time, which is quadratic in turns.
    @arrow_udf("string")
    def concat_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        extracted = (
            "".join(row_text[span["start"] : span["end"]] for span in row_spans)
            for row_text, row_spans in zip(texts.to_pylist(), spans.to_pylist())
        )
        return pa.array(extracted, pa.string())

    return unescape(concat_spans(text, spans))
