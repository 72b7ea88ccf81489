"""Small test corpora and pure-Python reference implementations shared by the operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Synthetic document texts covering null, whitespace and Unicode edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "one",
    "  two words  ",
    "no\u00a0break\u2003space\u0085here\x1c\x1f and\x00nul",
    "\U0001f600 \U0001f600 Größe İstanbul ΟΔΟΣ 価格 e\u0301",
    "line\r\nline\r\nline\n\n\nline",
]

# Names that collide with the operators' own columns, including case variants.
CONFLICTING_COLUMN_NAMES = [
    *"node count line line_no place size block first spans findings rule at day entry row id _ __".split(),
    *["LINE_NOS", "Digest", "with.dot"],
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], first_id: int = 0
) -> DataFrame:
    return create_df(spark, enumerate(texts, first_id), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_extra_columns_preserved(
    result: DataFrame, replaced: Iterable[str] = ()
) -> None:
    table = result.toArrow()
    assert len({name.lower() for name in table.column_names}) == table.num_columns
    assert all(
        set(table[name].to_pylist()) == {"extra"}
        for name in set(CONFLICTING_COLUMN_NAMES) - set(replaced)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, length: int) -> list[str]:
    """Generate ``length`` synthetic words from random syllables."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "ses",
        "o",
        "va",
        "né",
        "dr",
        "ish",
        "pe",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)]


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def read_corpus_arrow_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    table = read_corpus_arrow_table(data_dir, "documents")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
