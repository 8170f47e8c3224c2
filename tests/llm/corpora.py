"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import create_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    """key row digest kept score size node found findings tokens statistics label count
bucket shard position part _text _salt odd.name""".split()
)


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    lengths = (rng.randint(2, 9) for _ in range(num_words))
    return ["".join(rng.choices("abcdeghiklmnoprstué", k=length)) for length in lengths]


def prose(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


# Longer than the slice size that tasks process at a time.
VERY_LONG_TEXT = prose(200_000, seed=99)

EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, VERY_LONG_TEXT),
    (9005, "Ünï 𝒞ödé\u00a0ΟΔΟΣ İ e\u0301 \x00 日本語"),
    (9006, "a row that comes twice"),
    (9006, "a row that comes twice"),
    (9007, "one id"),
    (9007, "with two texts"),
    (None, "a text without an id"),
    (None, "a row that comes twice"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (`doc_id`, `text`) DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first, in the same order as `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
