"""Fuzz the JSON readers against Python's parser on thousands of generated documents, a third of them malformed."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, tuples
from tidemark.functions.arithmetic import finite
from tidemark.functions.json_text import (
    JsonReader,
    parse_json_double,
    get_json_member,
    parse_json_points,
)

INVALID = object()


def random_value(rng, depth, container):
    if depth == 0 or rng.random() < 0.15:
        strings = ["", "x", "2.5", "s2", "NaN", "true", '{"a": 1}', "[1, 2]", '"\\']
        return rng.choice(
            [
                None,
                True,
                *strings,
                7,
                10**25,
                -0.0,
                rng.uniform(-1, 1),
                1e-9 / 3,
                {},
                [],
            ]
        )
    members = [
        random_value(rng, depth - 1 + (rng.random() < 0.1), container)
        for _ in range(rng.randrange(4))
    ]
    as_object = (container is dict) == (rng.random() < 0.9)
    return (
        dict(zip(rng.sample(["a", "b", "A", "doc", "ended"], len(members)), members))
        if as_object
        else members
    )


def documents(container):
    rng, texts = random.Random(1), []
    for _ in range(6_000):
        text = json.dumps(random_value(rng, 2, container))
        if rng.random() < 0.2:
            text = text.replace(
                '"a": ', rng.choice(['"a": 3, "a": ', '"a": "4", "a": '])
            )
        appended = text + rng.choice([',"a":1', ',"doc":[]', ",1", '},"b":{"a":1'])
        pos = rng.randrange(len(text) + 1)
        inserted = text[:pos] + rng.choice('{}[],:"\\ 0x\n') + text[pos:]
        texts.append(
            rng.choice(
                [text] * 9
                + [
                    text[:pos],
                    text[pos:],
                    text[:pos] + text[pos + 1 :],
                    inserted,
                    appended,
                ]
            )
        )
    return texts


def try_parse_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return INVALID


def number(value):
    if isinstance(value, str) and value == value.strip():
        value = try_parse_json(value)
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def get_at_path(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


@pytest.mark.parametrize("container", [dict, list])
def test_path_extraction_matches_python_parser(spark, container):
    reader = JsonReader("text", numbers=["a.a", "a.b"], texts=["A.a"], objects=["b"])
    parsed_df = reader.parse(
        create_df(spark, [(text,) for text in documents(container)], "text string")
    )
    number_cols = [
        *map(reader.number, ["a.a", "a.b", "A.a"]),
        parse_json_double(get_json_member(reader.at("b"), F.lit("a"))),
    ]
    type_checks = reader.is_valid, reader.is_object, reader.is_string("A.a")
    for text, *actual in tuples(parsed_df.select("text", *type_checks, *number_cols)):
        value = try_parse_json(text)
        expected = [
            number(get_at_path(value, *path)) for path in ("aa", "ab", "Aa", "ba")
        ]
        is_string = isinstance(get_at_path(value, "A", "a"), str)
        assert actual == [
            value is not INVALID,
            isinstance(value, dict),
            is_string,
            *expected,
        ], text


@pytest.mark.parametrize("container", [dict, list])
def test_parse_json_points_matches_python_parser(spark, container):
    df = create_df(spark, [(text,) for text in documents(container)], "text string")
    points = F.transform(
        parse_json_points(F.col("text")), lambda point: F.transform(point, finite)
    )
    for text, actual in tuples(df.select("text", points)):
        value, expected = try_parse_json(text), None
        if isinstance(value, list):
            expected = [
                list(map(number, point)) if isinstance(point, list) else None
                for point in value
            ]
        assert actual == expected, text
