"""Jobs that run the corpus operators on tables in a directory and report one row per input row.

Reports contain digests instead of large outputs, so that two runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from bankfolio.llm import bpe, quality
from bankfolio.llm.chat_audit import audit_conversations
from bankfolio.llm.chat_format import format_conversations
from bankfolio.llm.decontamination import find_contamination
from bankfolio.llm.exact_dedup import find_duplicates
from bankfolio.llm.html_extraction import extract_main_text
from bankfolio.llm.licenses import scan_licenses
from bankfolio.llm.near_dedup import SimilarityConfig, find_near_duplicates
from bankfolio.llm.secret_scan import BASE_RULES, scan_secrets
from bankfolio.llm.sharding import build_uniform_tree, place, shard_manifest
from bankfolio.llm.starter import models


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def default_tokenizer_path() -> str:
    """Return the path of the end-of-word BPE vocabulary in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, whose labels must not be trained on."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and map each document to the one that is retained."""
    return find_duplicates(read_table(spark, data_dir, "documents"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for training and audit the result by parsing it back."""
    return audit_conversations(
        format_conversations(read_table(spark, data_dir, "conversations"))
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license families detected in each document, with the matching paragraphs."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), models.license_model()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality model on the training labels and score every document."""
    doc_stats = quality.compute_document_statistics(
        read_table(spark, data_dir, "documents")
    )
    model = quality.fit_quality(doc_stats, training_labels(spark, data_dir))
    scored = quality.score_quality(doc_stats, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, and report its shard if one more shard is added."""
    manifest = shard_manifest(
        read_table(spark, data_dir, "documents"), build_uniform_tree(shards)
    )
    current = manifest.select(struct("*").alias("now"))
    return place(current, col("now.doc_id"), build_uniform_tree(shards + 1)).select(
        "now.doc_id",
        "now.size",
        "now.text_crc32",
        lit("key").alias("law"),
        "now.shard",
        "now.slot",
        col("shard").alias("grown_shard"),
        "now.region",
        "now.rack",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that overlap the benchmark and the items matched, per document."""
    docs, items = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document; report its token count and the digests of both results."""
    encoder, decoder = bpe.load_tokenizer(tokenizer_path or default_tokenizer_path())
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), encoder, decoder
    ).select(
        "doc_id",
        "n_tokens",
        sha2("tokens", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages"), models.block_labeller()
    )


def near_copies(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Group near-duplicate documents into connected components."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the credentials in every document and list their spans as kind:start:end."""

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda x: x.kind.isin(*kinds))

    base_kinds = [rule.name for rule in BASE_RULES]
    return scan_secrets(
        read_table(spark, data_dir, "documents"), models.secret_model()
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )
