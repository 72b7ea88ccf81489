"""DataFrame helpers shared by the operators, safe to use on tables with arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

# Words are delimited by ASCII whitespace only.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"{NOT_SPACE}+"), 0)


def unique_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any in ``df``, even case-insensitively."""
    return "_" * (1 + max(map(len, df.columns)))


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop null ids and deduplicate by id, keeping the row whose ``content`` sorts first (nulls last).

    Only the ids are shuffled to detect duplicates, so a table without duplicates is not repartitioned.
    """
    df = df.where(F.col(id_column).isNotNull())
    duplicate_ids = (
        df.groupBy(id_column).count().where(F.col("count") > 1).select(id_column)
    )
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = materialize(duplicate_ids)
    is_duplicate = df[id_column] == duplicate_ids[id_column]
    sort_key = F.struct(F.isnull(content), content, F.struct("*").cast("string"))
    deduped = (
        df.join(duplicate_ids, is_duplicate, "left_semi")
        .groupBy(id_column)
        .agg(F.min_by(F.struct("*"), sort_key))
    )
    return df.join(duplicate_ids, is_duplicate, "left_anti").union(
        deduped.toDF("id", "row").select("row.*")
    )


def with_joined_columns(
    df: DataFrame,
    results: DataFrame,
    on: Sequence[str],
    build_columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join ``results`` to ``df`` and add the columns that ``build_columns`` derives from the matching row's struct.

    New columns replace existing ones of the same name. Other columns of ``results`` cannot collide with those of
    ``df``. ``results`` is not broadcast: it grows with ``df`` and compresses too well for its stored size to be a
    reliable estimate.
    """
    struct_name = unique_column_name(df)
    result = F.col(struct_name)
    packed_results = results.select(F.struct("*").alias(struct_name)).hint("merge")
    joined = df.join(packed_results, [F.col(key) == result[key] for key in on], how)
    return joined.withColumns(dict(build_columns(result))).drop(struct_name)
