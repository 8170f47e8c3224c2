"""Compute checksums of formatted conversations for validation against their source."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from bankfolio.llm.chat_format import ChatTemplate, masked_text, parse_turns

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")
_BATCH_ROWS = 4096


def _aggregate_parts(parts: Iterator[dict]) -> dict:
    """Aggregate a conversation's parts into one row without holding them all in memory."""
    result = next(parts)
    if result["parts"] == 1:
        return result
    digests = {name: hashlib.sha256(result[name].encode()) for name in _DIGEST_COLUMNS}
    for part in parts:
        for name in _COUNT_COLUMNS:
            result[name] += part[name]
        for name, digest in digests.items():
            digest.update(part[name].encode())
    return result | {name: digest.hexdigest() for name, digest in digests.items()}


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_conversations` and return counts and digests per `conv_id`.

    `turns_sha256` hashes role, newline, text, newline for each of the `n_turns` turns. `loss_chars`
    and `loss_sha256` cover the unescaped text selected by the loss mask. `formatted_chars` is the
    length of the full formatted text.
    """

    def hash_if_single_part(text: Column) -> Column:
        # Digests cannot be merged, so multi-part conversations pass their text on for hashing.
        return when(col("parts") == 1, sha2(text, 256)).otherwise(text)

    parsed = formatted.withColumns(
        {
            "turns": parse_turns(col("text"), template),
            "loss": masked_text(col("text"), col("loss_spans")),
        }
    )
    turn_texts = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts = parsed.select(
        "conv_id",
        "part",
        "parts",
        size("turns").cast("long").alias("n_turns"),
        hash_if_single_part(array_join(turn_texts, "")).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        hash_if_single_part(col("loss")).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
    )
    schema = parts.drop("part", "parts").schema
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            _aggregate_parts(group)
            for _, group in groupby(rows, lambda row: row["conv_id"])
        )
        while batch_rows := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(aggregate_partition, schema)
