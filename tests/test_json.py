"""Tests for snapshot JSON parsing. The malformed documents are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, sorted_tuples, tuples
from tidemark.functions.json_text import JsonReader, parse_json_points
from tidemark.operators import responses
from tidemark.operators.fields import (
    PANEL_FIELDS,
    JsonField,
    extract_fields,
    explode_currency_quotes,
)
from tidemark.sources.schemas import SNAPSHOT_RESPONSES_SCHEMA

DAY = date(2024, 1, 1)


def extract_rows(spark, documents, fields):
    return tuples(
        extract_fields(
            create_df(spark, [(text,) for text in documents], "market_data string"),
            fields,
        )
    )


def test_numeric_fields_accept_only_json_number_syntax(spark):
    cases = {
        "10.5": (10.5, 10),
        '"11.5"': (11.5, 12),
        "-1E+2": (-100.0, -100),
        "3000000000": (3e9, None),
        **dict.fromkeys(
            ['"n/a"', '""', '"NaN"', '"Infinity"', '"1f"', '"0x10"'], (None, None)
        ),
        **dict.fromkeys(
            ['" 1"', '"1\\n"', '"+1"', "1e999", "true", "null", "[1]", '{"v": 1}'],
            (None, None),
        ),
    }
    fields = {
        "real": JsonField("market_data", "v"),
        "whole": JsonField("market_data", "v", "int"),
    }
    assert extract_rows(spark, [f'{{"v": {text}}}' for text in cases], fields) == list(
        cases.values()
    )


def test_syntax_error_anywhere_nulls_all_fields(spark):
    valid = '{"current_price": {"usd": 1}, "market_cap": {"usd": 2}, "note": "x"}'
    malformed = [valid[:end] for end in range(len(valid))] + [
        valid + suffix for suffix in ("}", "]", " x", ",{}", valid)
    ]
    malformed += [
        valid + suffix for suffix in (',"a":1', ',"doc":{}', '},"a":{"b":1', "}}")
    ]
    malformed.append('{"current_price":{"usd":1}},"market_cap":{"usd":2}')
    malformed += [
        valid.replace('"x"', bad)
        for bad in ("NaN", "01", "'x'", '"a\nb"', '"\\q"', "[1,]", "[" * 5_000)
    ]
    malformed.append(valid.replace("1}", "1,}"))
    assert extract_rows(spark, [valid, *malformed], PANEL_FIELDS) == [(1.0, 2.0)] + [
        (None, None)
    ] * len(malformed)


def test_type_mismatch_nulls_only_affected_field(spark):
    members = ['"n/a"', '""', "4", '[{"usd": 1}]']
    documents = [
        f'{{"current_price": {member}, "market_cap": {{"usd": 2}}}}'
        for member in members
    ]
    assert extract_rows(spark, documents, PANEL_FIELDS) == [(None, 2.0)] * 4


def test_duplicate_key_resolves_to_last_value(spark):
    documents = [
        '{"current_price":{"usd":"1.5"},"market_cap":{"usd":2},"x":1,"x":2}',
        '{"current_price":{"usd":1,"usd":1.5},"market_cap":{"usd":"7","usd":2}}',
        '{"current_price":{"usd":1,"usd":"1.5"},"market_cap":4,"market_cap":{"usd":2}}',
    ]
    assert extract_rows(spark, documents, PANEL_FIELDS) == [(1.5, 2.0)] * 3


def test_chart_with_trailing_members_parses_to_null(spark):
    df = create_df(
        spark,
        [('[[1000,1],[2000,2]],"a":1',), ('[[1000,"1"],"[2000,2]",{"a":1,"a":2}]',)],
        "text string",
    )
    assert tuples(df.select(parse_json_points(F.col("text")))) == [
        (None,),
        ([[1000.0, 1.0], None, None],),
    ]


def test_batch_and_streaming_parsers_respect_json_types(spark):
    market_data = '{"current_price": {"usd": 5}}'
    expected = {
        '{"id": "a"},"name": "x"': None,
        f'{{"id": 7, "symbol": {{"a": 1}}, "name": true, "market_data": {market_data}}}': (
            None,
            None,
            None,
            5.0,
        ),
        f'{{"id": "7", "symbol": "{{}}", "name": "true", "market_data": {market_data}}}': (
            "7",
            "{}",
            "true",
            5.0,
        ),
        rf'{{"name": "\u007b\"", "market_data": {json.dumps(market_data)}}}': (
            None,
            None,
            '{"',
            None,
        ),
        '{"id": "a", "id": "1inch", "market_data": {"current_price": {"usd": "5"}}}': (
            "1inch",
            None,
            None,
            5.0,
        ),
    }
    raw_df = create_df(
        spark,
        [(i, "a", DAY, None, 200, body) for i, body in enumerate(expected)],
        SNAPSHOT_RESPONSES_SCHEMA,
    )
    batch_df = extract_fields(
        responses.get_accepted_snapshots(responses.validate_responses(raw_df))
    )
    for typed_df in (batch_df, responses.parse_typed_snapshots(raw_df)):
        assert (
            tuples(typed_df.select("id", "symbol", "name", "current_price_usd"))
            == list(expected.values())[1:]
        )


def test_field_map_supports_mixed_key_case_types_and_expressions(spark):
    fields = {
        "lower": JsonField("market_data", "p.usd"),
        "upper": JsonField("market_data", "p.USD", "string"),
        "length": F.length("market_data"),
    }
    assert extract_rows(spark, ['{"p":{"USD":"two","usd":1}}'], fields) == [
        (1.0, "two", 27)
    ]


def test_rejects_invalid_field_maps():
    with pytest.raises(ValueError, match="kind"):
        JsonField("market_data", "p", "decimal")
    with pytest.raises(ValueError, match="whole and in parts"):
        JsonReader("market_data", ["p", "p.usd"])


def test_duplicate_currency_yields_one_row_with_last_value(spark):
    document = '{"current_price": {"usd": 9, "usd": 1, "a.b": "x"}, "total_volume": {"a.b": 3, "eur": 4}}'
    raw_df = create_df(
        spark, [("a", DAY, document)], "asset string, date date, market_data string"
    )
    assert sorted_tuples(explode_currency_quotes(raw_df)) == [
        ("a", DAY, "a.b", None, None, 3.0),
        ("a", DAY, "usd", 1.0, None, None),
    ]


def test_sections_stay_json_and_empty_ones_become_null(spark):
    cases = {
        '{"a": "\\u00e9"}': '{"a":"é"}',
        '"n/a"': '"n/a"',
        "[1]": "[1]",
        "{ }": None,
        "[]": None,
        '""': None,
    }
    cases['"{oops"'] = '"{oops"'
    rows = [
        (i, "a", DAY, None, 200, f'{{"market_data": {section}}}')
        for i, section in enumerate(cases)
    ]
    snapshots = responses.get_accepted_snapshots(
        responses.validate_responses(create_df(spark, rows, SNAPSHOT_RESPONSES_SCHEMA))
    )
    assert [text for (text,) in tuples(snapshots.select("market_data"))] == list(
        cases.values()
    )


def test_typical_payload_is_parsed_once(spark):
    def count_unconditional_parses(expr):
        if expr.nodeName() in ("CaseWhen", "If"):
            return count_unconditional_parses(expr.children().head())
        return (expr.prettyName() == "from_json") + sum(
            map(count_unconditional_parses, to_list(expr.children()))
        )

    def count_parses(plan):
        return sum(map(count_unconditional_parses, to_list(plan.expressions()))) + sum(
            map(count_parses, to_list(plan.children()))
        )

    def to_list(scala_seq):
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    typed_df = responses.parse_typed_snapshots(
        create_df(
            spark, [(1, "a", DAY, None, 200, "{}")], SNAPSHOT_RESPONSES_SCHEMA
        ).repartition(2)
    )
    assert count_parses(typed_df._jdf.queryExecution().optimizedPlan()) == 1
