"""Point-in-time filtering of captured URLs against the blocklists and allowlists in effect at fetch time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.arrays import bind
from tidemark.llm.frames import with_joined_columns
from tidemark.session import materialize

# In ascending priority, to break ties between entries with the same rule and timestamp.
ACTIONS = ("delist", "allow", "block")

# An optional scheme and userinfo, then the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?"
    r"(\[[^\]/]*+\]|[^\s/?#:@]++)(?::\d*+)?(/[^?#]*+)?(?:[?#]|\s*$)"
)
_IP_ADDRESS_PATTERN = r"^(?:\[.*|[0-9]+(?:\.[0-9]+){3})$"

_RULE_KEY = ["list_name", "rule"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to validity intervals: ``list_name``, ``rule``, ``action``, ``valid_from``, ``valid_to``.

    An entry has ``list_name``, ``pattern``, ``action``, ``dated_at`` and ``expires_at``. Its pattern is a domain, which
    also matches subdomains, optionally followed by leading path segments. It is valid from ``dated_at`` until it
    expires or is superseded by a later entry for the same list and rule, such as a ``delist``. ``valid_to`` is
    exclusive, and null for open-ended intervals.

    Entries without a date, a parseable pattern or one of the ``ACTIONS`` are ignored. Timestamp ties are broken by
    action (block, then allow, then delist) and then by latest expiry. A null list name is treated as empty.
    """
    parsed_entries = entries.select(
        F.coalesce("list_name", F.lit("")).alias("list_name"),
        _format_rule(_host_labels("pattern"), _path_segments("pattern")).alias("rule"),
        F.col("dated_at").cast("timestamp").alias("valid_from"),
        F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("strength"),
        F.col("expires_at").cast("timestamp").alias("expires_at"),
    ).where(
        (F.col("rule") != "")
        & F.col("valid_from").isNotNull()
        & (F.col("strength") > 0)
    )
    top_entry = F.max(
        F.struct("strength", F.isnull("expires_at").alias("lasts"), "expires_at")
    )
    changes = (
        parsed_entries.groupBy(*_RULE_KEY, "valid_from")
        .agg(top_entry.alias("entry"))
        .withColumn("day", _epoch_day("valid_from"))
    )

    # Partition by day so no task sorts a rule's full history. The next change is either later on the same day or the
    # first change of a later day.
    days = changes.groupBy(*_RULE_KEY, "day").agg(F.min("valid_from").alias("first"))
    days = days.withColumn(
        "later", F.lead("first").over(Window.partitionBy(*_RULE_KEY).orderBy("day"))
    )
    next_same_day = F.lead("valid_from").over(
        Window.partitionBy(*_RULE_KEY, "day").orderBy("valid_from")
    )
    intervals = changes.join(days, [*_RULE_KEY, "day"]).select(
        *_RULE_KEY,
        F.get(F.lit(list(ACTIONS)), F.col("entry.strength").cast("int") - 1).alias(
            "action"
        ),
        "valid_from",
        F.least(F.coalesce(next_same_day, "later"), "entry.expires_at").alias(
            "valid_to"
        ),
    )
    return intervals.where((F.col("action") != "delist") & _is_valid_at("valid_from"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``verdict``, ``kept`` and the matching list entry to ``captures`` (``url``, ``fetched_at``).

    Entries that match a URL at its fetch time are ranked by longest domain, then longest path, then block over allow,
    then ascending list name. The top entry is returned as ``list_name``, ``rule``, ``valid_from`` and ``valid_to``.
    Host matching is case-insensitive and path matching is case-sensitive; scheme, userinfo, port, query and fragment
    are ignored.

    The verdict is ``block``, ``allow`` or ``unlisted``; ``unreadable`` if the URL is null or has no host; and
    ``undated`` if the fetch time is null. ``kept`` is true only for allowed and unlisted captures. Every input row is
    returned once, including duplicates. Existing columns are preserved unless an output column has the same name.
    """
    intervals = materialize(build_validity_intervals(entries))
    capture_keys = captures.select("url", "fetched_at").dropna().distinct()
    lookups = capture_keys.withColumn("at", F.col("fetched_at").cast("timestamp"))
    matches = _as_of_join(
        lookups.select("*", F.inline(_candidate_rules("url", intervals))), intervals
    )
    precedence = F.struct(
        -F.col("n_labels"),
        -F.col("n_segments"),
        F.col("action") != "block",
        "list_name",
    )
    top_entry = F.min_by(F.struct(*intervals.columns), precedence)
    best_matches = matches.groupBy("url", "fetched_at").agg(top_entry.alias("entry"))

    def build_verdict_columns(best_match: Column) -> dict[str, Column]:
        verdict = (
            F.when(F.size(_host_labels("url")) == 0, "unreadable")
            .when(F.isnull("fetched_at"), "undated")
            .otherwise(F.coalesce(best_match["entry"]["action"], F.lit("unlisted")))
        )
        entry_columns = {
            name: best_match["entry"][name]
            for name in (*_RULE_KEY, "valid_from", "valid_to")
        }
        return {
            "verdict": verdict,
            "kept": verdict.isin("allow", "unlisted"),
            **entry_columns,
        }

    return with_joined_columns(
        captures,
        materialize(best_matches),
        ["url", "fetched_at"],
        build_verdict_columns,
    )


def _as_of_join(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each lookup row to the interval for its ``rule`` in each list that is valid at time ``at``, if any.

    To avoid joining against a rule's full history, each row first finds the latest day on or before its own on which
    an interval started, using a set bounded by the number of calendar days. It then joins only to the intervals that
    start or end on that day.
    """
    start_days = materialize(
        intervals.groupBy(*_RULE_KEY).agg(
            F.collect_set(_epoch_day("valid_from")).alias("days")
        )
    )
    intervals_by_day = intervals.withColumn(
        "day",
        F.explode(
            F.array_distinct(F.array(_epoch_day("valid_from"), _epoch_day("valid_to")))
        ),
    )
    latest_start_day = F.array_max(
        F.filter("days", lambda day: day <= _epoch_day("at"))
    )
    lookups_by_day = (
        lookups.join(start_days, "rule")
        .withColumn("day", latest_start_day)
        .drop("days")
    )
    return lookups_by_day.join(intervals_by_day, [*_RULE_KEY, "day"]).where(
        _is_valid_at("at")
    )


def _candidate_rules(url: str, intervals: DataFrame) -> Column:
    """Generate every rule that could match a URL, up to the maximum host and path depth of any listed rule."""
    depths = intervals.select(
        *(
            F.max(F.size(split_fn("rule")))
            for split_fn in (_host_labels, _path_segments)
        )
    ).first()
    max_labels, max_segments = (depth or 0 for depth in depths)

    def build_rules(url_parts: Column) -> Column:
        labels, segments = url_parts[0], url_parts[1]

        def build_domain_rules(n_labels: Column) -> Column:
            def build_rule(n_segments: Column) -> Column:
                rule = _format_rule(
                    F.slice(labels, -n_labels, n_labels),
                    F.slice(segments, 1, n_segments),
                )
                return F.struct(
                    rule.alias("rule"),
                    n_labels.alias("n_labels"),
                    n_segments.alias("n_segments"),
                )

            return F.transform(
                F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_segments))),
                build_rule,
            )

        return F.flatten(
            F.transform(
                F.slice(labels, 1, max_labels), lambda _, i: build_domain_rules(i + 1)
            )
        )

    return bind(F.array(_host_labels(url), _path_segments(url)), build_rules)


def _host_labels(url: str) -> Column:
    """Split a URL's host into labels (empty if no host). An IP address has no parent domains, so it is one label."""
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1))
    labels = bind(
        host,
        lambda name: F.when(name.rlike(_IP_ADDRESS_PATTERN), F.array(name)).otherwise(
            F.split(name, r"\.")
        ),
    )
    return F.array_remove(labels, "")


def _path_segments(url: str) -> Column:
    return F.array_remove(
        F.split(
            F.trim(F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)), "/"
        ),
        "",
    )


def _format_rule(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _epoch_day(timestamp_col: str) -> Column:
    """Return the number of days since the Unix epoch, in UTC."""
    return F.floor(F.unix_seconds(timestamp_col) / 86_400).cast("int")


def _is_valid_at(timestamp_col: str) -> Column:
    return (F.col("valid_from") <= F.col(timestamp_col)) & (
        F.isnull("valid_to") | (F.col(timestamp_col) < F.col("valid_to"))
    )
