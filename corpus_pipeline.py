"""Build a tokenized training mix from raw documents using five ``tidemark.llm`` stages.

Each stage consumes the full output of the previous one. All stages except the last return the document schema.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.frames import NOT_SPACE, deduplicate_by_id
from tidemark.llm.inputs import read_corpus_table, tokenizer_path
from tidemark.llm.jobs import PIECE_MODEL, SOURCE_WEIGHTS
from tidemark.llm.line_dedup import dedupe_lines
from tidemark.llm.minhash import find_near_duplicate_groups
from tidemark.llm.mixing import mix_sources
from tidemark.llm.pieces import encode_pieces
from tidemark.llm.quality import score_quality, train_quality_model
from tidemark.session import materialize
from tidemark.sources.outputs import save_table_if_absent

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using fixed quality rules and a tree model trained on the labels in ``sf_dir``.

    Null texts are dropped. Rows are scored independently, so duplicate rows and null ids are retained.
    This and all later stages drop extra columns.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        score_quality(docs.select(*DOCUMENT_COLUMNS), model)
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that contained only duplicate lines.

    Null and empty texts are retained. This stage and the next two drop null ids and deduplicate by id.
    """
    deduped = dedupe_lines(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_n_chars(
        deduped.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(NOT_SPACE))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group.

    Groups are connected components at a similarity threshold of 0.8. Texts with no words are always retained.
    """
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return docs.join(
        find_near_duplicate_groups(docs).where("NOT kept").hint("merge"),
        "doc_id",
        "left_anti",
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, returning one row of sampled words per document and epoch.

    An id can therefore appear up to three times. Texts with no words are dropped.
    """
    return _recompute_n_chars(
        mix_sources(docs.select(*DOCUMENT_COLUMNS), SOURCE_WEIGHTS).documents()
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, with the model in ``TOKENIZER_DIR``. Null texts have no token ids."""
    encoded = encode_pieces(docs.select(*DOCUMENT_COLUMNS), tokenizer_path(PIECE_MODEL))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "round_trip", "ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet for the next stage.

    If ``work_dir`` is set, outputs are checkpointed there by stage name and an interrupted run resumes after its
    last completed stage. Since checkpoints are reused, each input dataset needs its own ``work_dir``.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        run_stage = partial(stage, spark, docs, sf_dir)
        docs = (
            save_table_if_absent(spark, run_stage, f"{work_dir}/{name}.parquet")
            if work_dir
            else materialize(run_stage())
        )
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
