"""Helpers for reading corpus tables and tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.inputs import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory.

    The jobs read ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``embeddings``
    (vec_id, embedding, label), ``captures`` (url, fetched_at) and ``list_entries`` (see ``url_lists``).
    """
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {name}."
        )
    return f"{directory.rstrip('/')}/{name}"


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file from a local path on the submitting machine, or from a URL on any storage Spark supports."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    return Path(path).read_bytes()
