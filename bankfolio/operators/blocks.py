"""Block-based salting for skewed many-to-many joins.

Adaptive query execution (AQE) detects skew from input size, so a few thousand rows that produce
millions of pairs stay in one task. These helpers hash one side into blocks, in proportion to each
key's row count, and replicate the other side to every block. Small keys use a single block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from bankfolio.session import get_shuffle_partitions

_ROWS_PER_BLOCK = 16


def block_count(count_col: str) -> Column:
    """Return the number of blocks for a key, given its row count in `count_col`."""
    return ceil(col(count_col) / _ROWS_PER_BLOCK)


def assign_block(id_col: str, num_blocks: Column) -> Column:
    """Assign each row to a block by hashing `id_col`, which distinguishes rows within a key."""
    return pmod(xxhash64(id_col), num_blocks)


def explode_blocks(num_blocks: Column) -> Column:
    """Return a generator expression that emits one row per block."""
    return explode(sequence(lit(0), num_blocks - 1))


def join_blocks(
    replicated_df: DataFrame, salted_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner join on a `key` that includes the block, preventing AQE from coalescing partitions."""
    num_partitions = get_shuffle_partitions(replicated_df.sparkSession)
    return replicated_df.repartition(num_partitions, *key).join(
        salted_df.hint("merge"), list(key)
    )
