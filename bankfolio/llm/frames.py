"""DataFrame helpers shared by the corpus operators."""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bankfolio.llm.buffers import slice_by_bytes
from bankfolio.operators.skew import HotKeys, find_hot_keys, repartition_small_input
from bankfolio.session import get_group_rows, get_shuffle_partitions

# NumPy needs tens of bytes per byte of text, so each task processes its rows in slices.
SLICE_BYTES = 1 << 20
_MIN_HOT_KEY_ROWS = 200
# Spark's default batch sizes suit short rows. Document batches reach tens of MB, in several copies.
_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 * SLICE_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 512,
}


def text_of(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def prepare_for_python_workers(df: DataFrame) -> DataFrame:
    """Configure small batches for Python workers and repartition small inputs across the cores.

    Batch sizes are set on the session, unless they have already been configured explicitly.
    """
    conf = df.sparkSession.conf
    for name, value in _BATCH_SETTINGS.items():
        if conf.get(name, None) is None:
            conf.set(name, value)
    return repartition_small_input(df)


def map_texts(
    df: DataFrame,
    passthrough_cols: Sequence[Column | str],
    text: Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return `passthrough_cols` plus the `schema` columns that `func` computes per slice of texts.

    There is one output row per input row. No shuffle occurs unless the input is small enough to
    leave cores idle.
    """
    input_df = prepare_for_python_workers(df).select(
        *passthrough_cols, text.alias("_text")
    )
    output_schema = StructType(
        [*input_df.schema.fields[:-1], *StructType.fromDDL(schema).fields]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["_text"], slice_bytes):
                *passthrough_arrays, texts = batch[row_slice].columns
                yield pa.record_batch(
                    [*passthrough_arrays, *func(texts)], schema=arrow_schema
                )
        # Python workers are reused, so release unused memory to make it available to later tasks.
        pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(map_batches, output_schema)


def find_skewed_keys(df: DataFrame, *key: str) -> HotKeys:
    """Find keys in a materialized DataFrame that have more rows than one task should process."""
    spark, row_count = df.sparkSession, df.count()
    partition_rows = max(_MIN_HOT_KEY_ROWS, row_count // get_shuffle_partitions(spark))
    threshold = min(partition_rows, get_group_rows(spark))
    return find_hot_keys(df, key, threshold) if row_count >= threshold else HotKeys(key)


def sample_examples(
    examples: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 64 << 20,
    seed: int = 0,
) -> list[tuple]:
    """Collect a uniform sample of (text, label) rows for fitting a model in memory.

    The sample is independent of partitioning and capped at `max_rows` rows and `max_bytes` bytes,
    measured before any text is collected. Duplicate rows count once, and null texts are dropped.
    """
    df = examples.toDF("text", "label").dropna(subset="text")
    row_json = to_json(struct("text", "label"))
    row_hash = xxhash64(lit(seed), row_json).alias("draw")
    candidates = (
        df.select(row_hash, octet_length(row_json))
        .distinct()
        .orderBy("draw")
        .take(max_rows)
    )
    sample_size = bisect_right(
        list(accumulate(size for _, size in candidates)), max_bytes
    )
    if not sample_size:
        return []
    sample_df = df.select(row_hash, "*").filter(
        col("draw") <= candidates[sample_size - 1].draw
    )
    return [
        (text, label)
        for _, text, label in sorted(sample_df.dropDuplicates(["draw"]).collect())
    ]
