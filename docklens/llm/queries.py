"""Queries that run the corpus operators with default parameters on the full tables of a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docklens.llm import bpe
from docklens.llm.crf import LinearChainCRF
from docklens.llm.decontamination import find_benchmark_passages
from docklens.llm.frames import text_or_empty
from docklens.llm.html_templates import extract_main_text
from docklens.llm.licenses import scan_licenses
from docklens.llm.line_dedup import dedup_lines
from docklens.llm.near_duplicates import find_duplicate_clusters
from docklens.llm.quality import assess_quality, fit_line_model
from docklens.llm.resharding import ShardLayout, reshard, row_size_bytes
from docklens.llm.tables import read_table, table_path
from docklens.runtime import new_workspace

TOKENIZER_FILE = "byte_bpe_50k.json"
DEFAULT_NUM_SHARDS = 24


def default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the 50k byte-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def line_model(spark: SparkSession, data_dir: str) -> LinearChainCRF:
    """Train the line classifier on the labelled documents in ``data_dir``."""
    return fit_line_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matched items."""
    matches = find_benchmark_passages(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, the cluster size and a ``kept`` flag."""
    return find_duplicate_clusters(_texts(spark, data_dir))


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = DEFAULT_NUM_SHARDS
) -> DataFrame:
    """Reshard the documents into shards of roughly equal byte size and return each document's shard and slot."""
    source_layout = ShardLayout.of_table(spark, table_path(data_dir, "documents"))
    resharded = reshard(
        spark, source_layout, [1] * num_shards, new_workspace(spark, "shards")
    ).read(spark)
    return resharded.select(
        "doc_id",
        row_size_bytes().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        _texts(spark, data_dir), default_tokenizer(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and every detected notice with its wording differences."""
    return scan_licenses(_texts(spark, data_dir)).select(
        "doc_id", "licenses", "findings"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and its length in code points."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing exact and near duplicates of earlier lines in the corpus."""
    deduplicated = dedup_lines(_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("bigint").alias("n_removed_lines"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, content share and quality filter result."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assessed = assess_quality(_texts(spark, data_dir), line_model(spark, data_dir))
    return assessed.select(
        "doc_id", *count_columns, "base_failed", "kept", "content_share"
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
