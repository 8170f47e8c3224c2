"""Training corpus pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the previous stage's output and `sf_dir`, the directory containing the `documents`,
`labels` and `benchmark` tables. Every stage but the last preserves its input columns, including any
extra ones. Null text is treated as empty throughout, and null ids have the lowest priority. Rows
with the same id and text pass or fail the filters together, and either deduplication stage keeps
one of them. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from bankfolio.llm import bpe, quality
from bankfolio.llm.decontamination import drop_contaminated
from bankfolio.llm.exact_dedup import drop_exact_duplicates
from bankfolio.llm.jobs import default_tokenizer_path, read_table, training_labels
from bankfolio.llm.near_dedup import drop_near_duplicates
from bankfolio.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset of `docs`."""
    model = quality.fit_quality(
        quality.compute_document_statistics(docs), training_labels(spark, sf_dir)
    )
    return quality.filter_by_quality(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed `tokens` and SHA-256 digests of the tokens and decoded text."""
    encoder, decoder = bpe.load_tokenizer(default_tokenizer_path())
    return bpe.round_trip(docs, encoder, decoder).select(
        "doc_id",
        "n_tokens",
        sha2("tokens", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "tokens",
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
