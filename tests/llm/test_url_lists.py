"""Tests for URL allowlist and blocklist filtering. All hosts and lists are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from tests.llm.support import assert_extra_columns_preserved, with_conflicting_columns
from tests.support import create_df, sorted_tuples, tuples
from tidemark.llm.url_lists import ACTIONS, filter_captures, build_validity_intervals

ENTRIES_SCHEMA = "list_name string, pattern string, action string, dated_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def timestamp_at_hour(hour):
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hour)


def replay_entries(entries, url, fetched_at):
    """Replay entries in order up to ``fetched_at`` and return the highest-priority match for the URL."""
    host, *path = url.split("/")
    latest_entries, matches = {}, []
    for entry in sorted(
        entries,
        key=lambda entry: (
            entry[3],
            ACTIONS.index(entry[2]),
            entry[4] or timestamp_at_hour(10**6),
        ),
    ):
        if entry[3] <= fetched_at:
            latest_entries[entry[:2]] = entry
    for list_name, rule, action, _, expires_at in latest_entries.values():
        domain, *prefix = rule.split("/")
        if f".{host}".endswith(f".{domain}") and path[: len(prefix)] == prefix:
            if action != "delist" and (expires_at is None or fetched_at < expires_at):
                matches.append(
                    (
                        -len(domain),
                        -len(prefix),
                        action != "block",
                        list_name,
                        rule,
                        action,
                    )
                )
    return min(matches)[3:] if matches else (None, None, "unlisted")


def test_verdicts_match_sequential_replay(spark, jvm_only):
    rng = random.Random(1)

    def random_url():
        host = rng.choice(["a.test", "w.a.test", "x.w.a.test", "wa.test", "b.test"])
        return "/".join([host, *rng.choices(["p", "pq"], k=rng.randrange(3))])

    def random_timestamp():
        return timestamp_at_hour(6 * rng.randrange(80))

    entries = [
        (
            rng.choice("LM"),
            random_url(),
            rng.choice(ACTIONS),
            random_timestamp(),
            rng.choice([None, random_timestamp()]),
        )
        for _ in range(500)
    ]
    captures = [(random_url(), random_timestamp()) for _ in range(1_500)]
    result_df = filter_captures(
        create_df(spark, captures, CAPTURES_SCHEMA),
        create_df(spark, entries, ENTRIES_SCHEMA),
    )
    expected = [
        (url, ts.replace(tzinfo=None), *replay_entries(entries, url, ts))
        for url, ts in sorted(captures)
    ]
    assert (
        sorted_tuples(
            result_df.select("url", "fetched_at", "list_name", "rule", "verdict")
        )
        == expected
    )
    assert {row[-1] for row in expected} == {"allow", "block", "unlisted"}


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        (None, "HTTP://A.test./", "block", timestamp_at_hour(0)),
        ("", "a.test", "allow", timestamp_at_hour(0)),
        ("", "a.test", "delist", timestamp_at_hour(5)),
        ("", "a.test", "block", timestamp_at_hour(100), timestamp_at_hour(110)),
        ("", "a.test", "block", timestamp_at_hour(100), timestamp_at_hour(120)),
        ("", "a.test", "allow", timestamp_at_hour(300)),
        *[("", "a.test", action, timestamp_at_hour(301)) for action in ("shrug", None)],
        *[
            ("", pattern, "block", timestamp_at_hour(1))
            for pattern in (None, "", "/path", "..")
        ],
        ("", "a.test", "block", None),
    ]
    intervals = (
        build_validity_intervals(create_df(spark, entries, ENTRIES_SCHEMA))
        .orderBy("valid_from")
        .toArrow()
    )
    assert [tuple(row.values()) for row in intervals.to_pylist()] == [
        ("", "a.test", "block", timestamp_at_hour(0), timestamp_at_hour(5)),
        ("", "a.test", "block", timestamp_at_hour(100), timestamp_at_hour(120)),
        ("", "a.test", "allow", timestamp_at_hour(300), None),
    ]


def test_normalizes_urls_before_matching(spark):
    expected = {
        " HTTPS://user:p@ss@Sub.BAD.test.:8080?q=/x#y ": "block",
        "//bad.test": "block",
        "http://" + "a." * 50_000 + "bad.test" + "/b" * 50_000: "block",
        "http://good.test//ads/x y": "block",
        "http://[::1]:80/": "block",
        "http://bad.test@good.test/": "unlisted",
        "http://good.test/Ads?to=http://bad.test/": "unlisted",
        "http://notbad.test/": "unlisted",
        "http://10.1.2.3/": "unlisted",
        **dict.fromkeys(
            [None, "", "http://", "file:///etc", "not a url"], "unreadable"
        ),
    }
    entries = [
        ("L", pattern, "block", timestamp_at_hour(0))
        for pattern in ("bad.test", "good.test/ads", "2.3", "[::1]")
    ]
    captures_df = create_df(
        spark, [(url, timestamp_at_hour(1)) for url in expected], CAPTURES_SCHEMA
    )
    assert (
        dict(
            tuples(
                filter_captures(
                    captures_df, create_df(spark, entries, ENTRIES_SCHEMA)
                ).select("url", "verdict")
            )
        )
        == expected
    )


def test_handles_empty_lists_null_timestamps_duplicates_and_conflicting_columns(spark):
    captures_df = create_df(
        spark,
        [
            ("a.test", timestamp_at_hour(1)),
            ("a.test", timestamp_at_hour(1)),
            ("a.test", None),
        ],
        CAPTURES_SCHEMA,
    )
    result_df = filter_captures(
        with_conflicting_columns(captures_df),
        with_conflicting_columns(create_df(spark, [], ENTRIES_SCHEMA)),
    )
    assert sorted(tuples(result_df.select("verdict", "kept"))) == [
        ("undated", False),
        *[("unlisted", True)] * 2,
    ]
    assert_extra_columns_preserved(result_df, replaced=["rule"])


def test_handles_empty_captures(spark):
    entries_df = create_df(
        spark, [("L", "a.test", "block", timestamp_at_hour(0))], ENTRIES_SCHEMA
    )
    assert filter_captures(create_df(spark, [], CAPTURES_SCHEMA), entries_df).isEmpty()
