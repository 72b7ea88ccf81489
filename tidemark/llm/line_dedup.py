"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

A *variant* of a line has ``max_edits`` gaps, each deleting zero or one character, and encodes the gap positions.
Two lines are within ``max_edits`` edits if and only if they share a variant. All lines that share a variant are
therefore near-duplicates, so each is paired only with the variant's earliest line, avoiding an all-pairs comparison.

A line has twice as many variants as characters, and very few are shared. Two filters prune variants that cannot
match, with no false negatives. Lines one edit apart share their first or last half. They are also identical outside
one short window, so only variants whose gap falls in such a window are emitted.

Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.arrays import bind
from tidemark.llm.frames import NOT_SPACE, deduplicate_by_id, with_joined_columns
from tidemark.operators.keyed import repartition_by_key
from tidemark.session import materialize

# Prefix and suffix lengths are rounded down to a multiple of this, so most lines do not need a second pair of join
# keys to match lines one character shorter.
_AFFIX_LENGTH_STEP = 8

_MIN_WINDOW_CHARS = 24


def dedupe_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 20) -> DataFrame:
    """Remove duplicate lines from ``text``, adding ``n_lines`` (the original count) and ``n_removed_lines``.

    A line is removed if it equals an earlier line, ordered by ``doc_id`` and then line number. It is also removed if an
    earlier line is within Levenshtein distance ``max_edits`` and both have at least ``min_chars`` characters, since a
    single edit can change the meaning of a shorter line. This applies even if the earlier line is itself removed.
    Lines are split on ``\\n`` and may be any length, and blank lines are always kept. Each edit beyond the first
    multiplies the cost by the line length.

    Null text stays null and has zero lines; text with all its lines removed becomes empty. Rows with a null id are
    dropped, and duplicate ids keep the text that sorts first. Other columns pass through unless an output column has
    the same name.
    """
    if max_edits < 0:
        raise ValueError("The number of edits cannot be negative.")
    docs = deduplicate_by_id(docs)
    lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.select(F.struct("doc_id", "line_no").alias("place"), "line")
    deduped = _dedupe_exact_lines(lines)
    if max_edits:
        eligible_lines = lines.where(
            (F.length("line") >= min_chars) & F.col("line").rlike(NOT_SPACE)
        )
        candidates = materialize(
            _lookup_lines(docs, _find_affix_candidates(eligible_lines, max_edits))
        )
        deduped = deduped.join(
            materialize(_find_near_duplicate_lines(candidates, max_edits)),
            "place",
            "left_anti",
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        line_nos = F.coalesce(result["line_nos"], F.array().cast("array<int>"))
        text = bind(
            F.split("text", "\n"),
            lambda doc_lines: F.array_join(
                F.transform(line_nos, lambda i: doc_lines[i]), "\n"
            ),
        )
        n_lines = F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0)).cast("long")
        return {
            "text": F.when(F.col("text").isNotNull(), text),
            "n_lines": n_lines,
            "n_removed_lines": n_lines - F.size(line_nos),
        }

    return with_joined_columns(
        docs,
        materialize(_group_line_numbers_by_document(deduped)),
        ["doc_id"],
        build_output_columns,
    )


def _dedupe_exact_lines(lines: DataFrame) -> DataFrame:
    """Return the position (``place``) of each line's first occurrence and of every blank line.

    Only digests are shuffled, not the line text.
    """
    blank_position = F.when(~F.col("line").rlike(NOT_SPACE), F.col("place"))
    return (
        lines.groupBy(F.unhex(F.md5("line")), blank_position)
        .agg(F.min("place").alias("place"))
        .select("place")
    )


def _find_affix_candidates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the first ``place`` of each distinct line sharing a prefix or suffix with another of similar length."""
    partial_variants = _build_partial_variants(
        lines.withColumn("identity", F.xxhash64("line")), max_edits
    )
    step_counts = (
        F.floor(
            F.greatest(F.length("rest") - delta, F.lit(0)) / (2 * _AFFIX_LENGTH_STEP)
        )
        for delta in (0, 1)
    )
    exploded = partial_variants.withColumn(
        "reach", F.explode(F.array_distinct(F.array(*step_counts)))
    )
    affix_length = (F.col("reach") * _AFFIX_LENGTH_STEP).cast("int")
    keys = (
        F.xxhash64("context", F.lit(affix_fn.__name__), affix_fn("rest", affix_length))
        for affix_fn in (F.left, F.right)
    )
    affix_hashes = materialize(
        exploded.select("place", "identity", F.array(*keys).alias("keys"))
    )
    candidates = _filter_shared_contexts(
        affix_hashes.select("place", "identity", F.explode("keys").alias("context"))
    )
    # Rehash the context: grouping on it directly would reuse the join's partitioning and prevent splitting skewed keys.
    return (
        candidates.groupBy(F.xxhash64("context"), "identity")
        .agg(F.min("place").alias("place"))
        .select("place")
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each line within ``max_edits`` edits of an earlier one. ``lines`` must be distinct."""
    partial_variants = _build_partial_variants(
        repartition_by_key(lines, "place").withColumn("identity", F.xxhash64("line")),
        max_edits,
    )
    windows = materialize(
        _filter_shared_contexts(_split_into_windows(partial_variants)).drop("identity")
    )
    variants = _expand_gap_variants(repartition_by_key(windows, "place")).select(
        "place", F.xxhash64("context", "rest").alias("variant")
    )
    position_bounds = variants.groupBy("variant").agg(
        F.min("place").alias("earliest"), F.max("place").alias("latest")
    )
    first_occurrences = materialize(
        position_bounds.where(F.col("earliest") != F.col("latest")).drop("latest")
    )
    pairs = variants.join(first_occurrences, "variant").where(
        F.col("earliest") < F.col("place")
    )
    pairs = pairs.select("place", "earliest").distinct().join(lines, "place")
    pairs = pairs.join(lines.toDF("earliest", "earlier_line"), "earliest")
    return pairs.where(
        _is_within_edit_distance(F.col("line"), F.col("earlier_line"), max_edits)
    ).select("place")


def _build_partial_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Build variants with all but the last gap. ``context`` hashes the processed prefix and ``rest`` is the suffix."""
    partial_variants = lines.withColumnRenamed("line", "rest").withColumn(
        "context", F.lit(0).cast("long")
    )
    for _ in range(max_edits - 1):
        partial_variants = _expand_gap_variants(partial_variants)
    return partial_variants


def _expand_gap_variants(partial_variants: DataFrame) -> DataFrame:
    """Emit one row for each way to add a gap to ``rest``, either between characters or in place of one."""
    exploded = partial_variants.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), 2 * F.length("rest")))
    )
    prefix = F.left("rest", F.shiftright("gap", 1))
    suffix = F.substr("rest", F.shiftright(F.col("gap") + 3, 1))
    return exploded.withColumns(
        {"context": F.xxhash64("context", prefix), "rest": suffix}
    ).drop("gap")


def _split_into_windows(partial_variants: DataFrame) -> DataFrame:
    """Emit one row per window of ``rest``, hashing the text outside the window into ``context``.

    Windows are generated twice, for the actual length and for one less, so they align with those of a line that is
    one character shorter. Window width grows with the square root of the length, which keeps long lines cheap.
    """
    rest_length = F.length("rest")
    with_sizes = partial_variants.select(
        "*",
        rest_length.alias("own"),
        F.explode(F.sequence(F.greatest(rest_length - 1, F.lit(0)), rest_length)).alias(
            "size"
        ),
    )
    size = F.col("size")
    width = F.greatest(F.sqrt(size).cast("int"), F.lit(_MIN_WINDOW_CHARS))
    with_offsets = with_sizes.withColumn(
        "head", F.explode(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), width))
    )
    start = F.col("head")
    end = F.col("own") - F.greatest(size - start - width, F.lit(0))
    context = F.xxhash64(
        "context", size, F.substr("rest", F.lit(1), start), F.substr("rest", end + 1)
    )
    windows = with_offsets.withColumns(
        {"context": context, "rest": F.substr("rest", start + 1, end - start)}
    )
    return windows.select(*partial_variants.columns)


def _filter_shared_contexts(df: DataFrame) -> DataFrame:
    """Keep rows whose ``context`` occurs with more than one distinct line hash (``identity``)."""
    contexts = df.groupBy("context").agg(
        (F.min("identity") != F.max("identity")).alias("shared")
    )
    return df.join(
        materialize(contexts.where("shared").select("context")).hint("merge"),
        "context",
        "left_semi",
    )


def _group_line_numbers_by_document(positions: DataFrame) -> DataFrame:
    return (
        positions.select("place.*")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("line_no")).alias("line_nos"))
    )


def _lookup_lines(docs: DataFrame, positions: DataFrame) -> DataFrame:
    def select_lines(doc_lines: Column) -> Column:
        return F.transform(
            "line_nos",
            lambda i: F.struct(i.alias("line_no"), doc_lines[i].alias("line")),
        )

    matched_docs = docs.select("doc_id", "text").join(
        materialize(_group_line_numbers_by_document(positions)).hint("merge"), "doc_id"
    )
    lines = matched_docs.select(
        "doc_id", F.inline(bind(F.split("text", "\n"), select_lines))
    )
    return lines.select(F.struct("doc_id", "line_no").alias("place"), "line")


def _is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether two strings are within ``max_edits`` edits of each other.

    Spark's ``levenshtein`` is quadratic even with a threshold, so the common prefix and suffix are stripped first.
    """

    def strip_prefix_and_reverse(pair: Column) -> Column:
        return bind(
            _common_prefix_length(pair),
            lambda prefix_length: F.transform(
                pair, lambda text: F.reverse(F.substr(text, prefix_length + 1))
            ),
        )

    stripped_pair = bind(
        bind(F.array(left, right), strip_prefix_and_reverse), strip_prefix_and_reverse
    )
    return bind(
        stripped_pair, lambda pair: F.levenshtein(pair[0], pair[1], max_edits) >= 0
    )


def _common_prefix_length(pair: Column) -> Column:
    """Compute the length of the longest common prefix of two strings by binary search."""
    min_length = F.least(F.length(pair[0]), F.length(pair[1]))

    def extend_prefix(length: Column, step: Column) -> Column:
        is_match = (length + step <= min_length) & F.startswith(
            pair[0], F.left(pair[1], length + step)
        )
        return F.when(is_match, length + step).otherwise(length)

    exponents = F.sequence(F.log2(min_length + 1).cast("int"), F.lit(0))
    return F.aggregate(
        F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
        F.lit(0),
        extend_prefix,
    )
