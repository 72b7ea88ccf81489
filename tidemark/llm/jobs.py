"""Predefined jobs over a corpus directory. Each applies one operator to a whole table and returns per-row results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.cap_filters import SphericalCapFilters
from tidemark.llm.embedding_dedup import find_near_duplicate_vectors
from tidemark.llm.inputs import read_corpus_table, tokenizer_path
from tidemark.llm.licenses import scan_licenses, train_default_license_model
from tidemark.llm.line_dedup import dedupe_lines
from tidemark.llm.minhash import MinHash, find_near_duplicate_groups
from tidemark.llm.mixing import mix_sources
from tidemark.llm.personal_data import BASE_KINDS, find_personal_data
from tidemark.llm.pieces import encode_pieces
from tidemark.llm.quality import score_quality, train_quality_model
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.url_lists import filter_captures

# Mixing weights, assigned to the sources in code point order and cycled as needed.
SOURCE_WEIGHTS = (5, 2, 1)

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def judged_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each capture against the blocklists and allowlists as of its fetch time."""
    return filter_captures(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("captures", "list_entries")
        )
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the personal data (PII) spans in each document and list them as ``kind:start:end``.

    ``base_sha256`` is a digest of the spans detected by pattern alone, for comparing runs and scanners.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return find_personal_data(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity, and keep the first of each group."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), SphericalCapFilters(threshold)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report how many words are used from each document."""
    mix = mix_sources(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of five-word shingles, and keep the first of each group."""
    return find_near_duplicate_groups(
        _read_document_texts(spark, data_dir), MinHash(threshold)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, either exactly or within one edit."""
    return dedupe_lines(_read_document_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families each document declares, and list its notices as ``paragraph:family``."""
    notices = F.transform(
        "findings",
        lambda finding: F.concat_ws(":", finding["paragraph_no"], finding["family"]),
    )
    return scan_licenses(
        _read_document_texts(spark, data_dir), train_default_license_model(spark)
    ).select(
        "doc_id",
        F.concat_ws(",", "licenses").alias("licenses"),
        F.size("findings").cast("long").alias("n_notices"),
        F.concat_ws(",", notices).alias("notices"),
        F.array_min("findings.probability").alias("lowest_probability"),
        F.array_min("findings.similarity").alias("lowest_similarity"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using heuristic rules and a tree ensemble trained on the corpus labels."""
    docs = _read_document_texts(spark, data_dir)
    scored = score_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_score"
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    encoded = encode_pieces(
        _read_document_texts(spark, data_dir),
        tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )
    return encoded.select("doc_id", "n_tokens", "round_trip", "parity", "ids")


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2_048,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a context length of ``limit`` tokens."""
    counts = count_tokens(
        _read_document_texts(spark, data_dir),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
