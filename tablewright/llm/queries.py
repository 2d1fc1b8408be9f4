"""Predefined queries that take ``(spark, data_dir)`` and each apply one operator to a full table.

The data directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text),
``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding). Long outputs are reported as SHA-256 digests so that
runs are cheap to compare; call the operators directly to get the texts, spans and IDs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tablewright.llm.byte_bpe import encode_and_decode, load_tokenizer
from tablewright.llm.chat_format import format_conversations, parse_conversations
from tablewright.llm.decontamination import find_contamination
from tablewright.llm.language_id import fit_language_model, identify_languages
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.line_dedup import drop_duplicate_lines
from tablewright.llm.near_dedup import NearDuplicateSettings, find_near_duplicate_groups
from tablewright.llm.token_counts import apply_edits, count_tokens
from tablewright.llm.top_k import quantize, top_k_search
from tablewright.llm.url_filters import ALLOW, BLOCK, classify_urls, create_rules_table
from tablewright.sources.tables import read_table
from tablewright.workspace import repartition_if_needed

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _digest(parts: Column, separator: str) -> Column:
    return sha2(array_join(parts, separator), 256)


def edited_token_counts(documents: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each document's token count before and after its edits, and the number of characters re-encoded."""
    tokenizer = load_tokenizer()
    token_counts = count_tokens(documents.select("doc_id", "text"), tokenizer)
    token_counts = token_counts.withColumn("n_tokens_before", col("n_tokens"))
    return apply_edits(token_counts, edits, tokenizer).select(
        "doc_id",
        "n_tokens_before",
        "n_tokens",
        length("text").cast("bigint").alias("n_chars"),
        "reencoded_chars",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of earlier lines in the corpus."""
    return drop_duplicate_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a 10-gram shared with a benchmark item, and report the matched items."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _digest(col("item_ids"), ",").alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the labels and holding out the rest for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions = identify_languages(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "fit"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), NearDuplicateSettings(0.85, band_values=8)
    )


def token_id_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and of the decoded bytes."""
    return encode_and_decode(_read_documents(spark, data_dir), load_tokenizer()).select(
        "doc_id",
        "n_tokens",
        _digest(col("token_ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, their most restrictive category, and the matching sentences."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "license_category",
        array_join("license_sentences", ",").alias("license_sentences"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        create_rules_table(spark, URL_RULES),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash each one's turns and the text selected by its loss mask.

    A single-segment conversation is hashed in the task that formats it. Partial SHA-256 digests cannot be combined, so
    unlike the formatting step, this collects all segments of a longer conversation into one row.
    """
    turn_strings = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    segments = parse_conversations(format_conversations(turns)).withColumn(
        "listed", array_join(turn_strings, "")
    )

    def hash_segments(column: str) -> Column:
        parts = sort_array(
            collect_list(when(col("is_split"), struct("segment", column)))
        )
        return coalesce(
            F.max(when(~col("is_split"), sha2(column, 256))), _digest(parts[column], "")
        )

    return segments.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        hash_segments("listed").alias("turns_sha256"),
        F.sum(length("loss_text")).alias("loss_chars"),
        hash_segments("loss_text").alias("loss_sha256"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th embedding by inner product, with values quantized to steps of 1/1024."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return top_k_search(
        vectors.filter("id % 100 = 0"), vectors, k=10, skip_own=True
    ).withColumnRenamed("id", "vec_id")
