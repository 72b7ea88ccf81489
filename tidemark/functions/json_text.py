"""Strict parsing of JSON string columns: a type mismatch nulls one field, a syntax error invalidates the document.

A document is valid if it contains exactly one JSON value. For duplicate keys, the last value is used.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tidemark.functions.arithmetic import finite
from tidemark.functions.arrays import bind

# Number and string literals as defined in RFC 8259.
_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# A pattern for the start of any non-string value, and the prefixes of a string starting with a literal or escaped brace.
_OTHER_VALUE = r'\A(?:[-0-9\[{"]|true\z|false\z)'
_BRACE_IN_QUOTES = ('"{', r'"\u007')

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "complaint",
}

# Randomly generated so that input documents cannot spoof it.
_SENTINEL_KEY = f"k{secrets.token_hex(6)}"

_STRING_PREFIX = "s"

_PathTree = dict[str, "_PathTree | DataType"]


def parse_json_double(text: Column) -> Column:
    """Parse a quoted or unquoted JSON number as a finite double. Return null for anything else."""
    return finite(_parse_number_literal(text))


def get_json_member(json_map: Column, key: Column) -> Column:
    """Look up a key in a JSON object that was parsed as a map."""
    position_from_end = F.array_position(F.reverse(F.map_keys(json_map)), key).cast(
        "int"
    )
    return F.get(F.map_values(json_map), F.size(json_map) - position_from_end)


def parse_json_points(text: Column) -> Column:
    """Parse nested JSON number arrays as ``array<array<double>>``; null unless the input is a valid JSON array.

    Elements of the wrong type become null and keep their position.
    """

    def parse_point(point: Column) -> Column:
        return F.transform(
            _parse_array_elements(point),
            lambda value: parse_json_double(
                F.regexp_replace(value, rf"\A{_STRING_PREFIX}", "")
            ),
        )

    def extract_points(parsed: Column) -> Column:
        reparsed = F.when(
            _is_valid_json(text),
            F.transform(_parse_array_elements(_prefix_strings(text)), parse_point),
        )
        fallback = F.when(parsed["complaint"].isNotNull(), reparsed)
        return fallback.when(
            _is_single_value(parsed[_SENTINEL_KEY]),
            F.get(F.map_values(parsed[_SENTINEL_KEY]), 0),
        )

    return bind(
        _parse_with_sentinel(text, ArrayType(ArrayType(DoubleType()))), extract_points
    )


class JsonReader:
    """Extracts dotted, case-sensitive paths from a JSON string column, parsing rows that match the schema only once.

    Declare each path by type: ``texts`` for strings, ``numbers`` for doubles, or ``objects`` for maps with arbitrary
    keys. Call ``parse`` on the DataFrame first; the other methods and properties return columns over its result.
    """

    def __init__(
        self,
        column: str,
        texts: Iterable[str] = (),
        numbers: Iterable[str] = (),
        objects: Iterable[str] = (),
    ) -> None:
        self._column = column
        self._document, self._valid, self._reread = (
            f"_{column}_{suffix}" for suffix in ("document", "valid", "reread")
        )
        self._leaves = {
            **dict.fromkeys(numbers, DoubleType()),
            **dict.fromkeys(texts, StringType()),
            **dict.fromkeys(objects, MapType(StringType(), StringType())),
        }
        self._tree = _build_path_tree(self._leaves)

    def parse(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with internal columns that hold the parsed JSON."""
        text = F.col(self._column)
        envelope = F.col("_frame")
        matches_schema = F.isnull("_complaint")
        # Wrapping the parse in a generator stops the optimizer from duplicating it in downstream filters.
        parsed_df = df.select(
            "*",
            F.inline(F.array(_parse_with_sentinel(text, self._tree))).alias(
                "_frame", "_complaint"
            ),
        )
        # A corrupt record has either a syntax error or just a type mismatch; only those rows are reparsed.
        fallback_types = {
            path: StringType() if data_type == DoubleType() else data_type
            for path, data_type in self._leaves.items()
        }
        is_valid = F.when(matches_schema, _is_single_value(envelope)).otherwise(
            _is_valid_json(text)
        )
        parsed_columns = {
            self._document: F.when(
                matches_schema,
                F.get(F.map_values(envelope), 0).cast(
                    _build_schema(self._tree, numbered=True)
                ),
            ),
            self._reread: F.when(
                ~matches_schema & self.is_valid,
                _parse_valid(text, _build_path_tree(fallback_types)),
            ),
        }
        return (
            parsed_df.withColumn(self._valid, is_valid)
            .withColumns(parsed_columns)
            .drop("_frame", "_complaint")
        )

    @property
    def is_valid(self) -> Column:
        """Whether the input is exactly one complete JSON value."""
        return F.col(self._valid)

    @property
    def is_object(self) -> Column:
        """Whether the input is exactly one complete JSON object."""
        return self.is_valid & (F.isnotnull(self._document) | F.isnotnull(self._reread))

    def at(self, path: str) -> Column:
        """Return the value at a path, or null if absent. For text paths, strings are unescaped and other values stay JSON."""
        return F.coalesce(
            self._leaf(self._document, path), self._leaf(self._reread, path)
        )

    def number(self, path: str) -> Column:
        """Return the quoted or unquoted JSON number at a path as a finite double, or null for anything else."""
        if self._leaves[path] != DoubleType():
            return parse_json_double(self.at(path))
        return finite(
            F.coalesce(
                self._leaf(self._document, path),
                _parse_number_literal(self._leaf(self._reread, path)),
            )
        )

    def is_string(self, path: str) -> Column:
        """Check whether the value at one of the ``texts`` paths is a JSON string.

        The document is reparsed only if the value is ambiguous: ``7`` and ``"7"``, for example, parse identically.
        """
        text = F.col(self._column)
        value = self.at(path)
        segments = path.split(".")
        prefixed = _parse_valid(
            _prefix_strings(text),
            _build_path_tree(
                {
                    ".".join(
                        _STRING_PREFIX + segment for segment in segments
                    ): StringType()
                }
            ),
        )
        may_have_quoted_object = text.contains(_BRACE_IN_QUOTES[0]) | text.contains(
            _BRACE_IN_QUOTES[1]
        )
        return (
            F.when(
                value.isNull() | (value.startswith("{") & ~may_have_quoted_object),
                False,
            )
            .when(~value.rlike(_OTHER_VALUE), True)
            .otherwise(
                reduce(lambda struct, _: struct["_0"], segments, prefixed).startswith(
                    _STRING_PREFIX
                )
            )
        )

    def _leaf(self, field: str, path: str) -> Column:
        tree = self._tree
        for segment in path.split("."):
            field = f"{field}._{list(tree).index(segment)}"
            tree = tree[segment]
        return F.when(self.is_valid, F.col(field))


def _parse_number_literal(text: Column) -> Column:
    return F.when(text.rlike(_JSON_NUMBER_PATTERN), text.try_cast("double"))


def _build_path_tree(path_types: Mapping[str, DataType]) -> _PathTree:
    tree: _PathTree = {}
    for path, data_type in path_types.items():
        if any(other_path.startswith(path + ".") for other_path in path_types):
            raise ValueError(
                f"The JSON path {path!r} cannot be read both whole and in parts."
            )
        *parents, leaf_name = path.split(".")
        reduce(lambda node, segment: node.setdefault(segment, {}), parents, tree)[
            leaf_name
        ] = data_type
    return tree


def _parse_with_sentinel(text: Column, tree: _PathTree | DataType) -> Column:
    """Parse the input in an envelope object that ends with a sentinel key. Corrupt records go to ``complaint``.

    Spark stops parsing after one complete value. The envelope exposes trailing content, which either causes a syntax
    error, appears as an extra key, or closes the envelope before the sentinel.
    """
    envelope_schema = (
        StructType()
        .add(_SENTINEL_KEY, MapType(StringType(), _build_schema(tree)))
        .add("complaint", StringType())
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":{{"doc":'),
        text,
        F.lit(f',"{_SENTINEL_KEY}":null}}}}'),
    )
    return F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)


def _is_single_value(envelope: Column) -> Column:
    return F.get(F.map_keys(envelope), 1).eqNullSafe(_SENTINEL_KEY)


def _is_valid_json(text: Column) -> Column:
    """Validate JSON syntax. Any value can be parsed as a string, so a corrupt record here means a syntax error."""
    parsed_as_string = _parse_with_sentinel(text, StringType())
    return bind(
        parsed_as_string,
        lambda parsed: F.isnull(parsed["complaint"])
        & _is_single_value(parsed[_SENTINEL_KEY]),
    )


def _parse_valid(text: Column, tree: _PathTree) -> Column:
    """Parse already validated JSON, nulling fields of the wrong type. Return null if it is not an object."""
    parsed = F.from_json(
        F.concat(F.lit('{"doc":'), text, F.lit("}")),
        _build_schema({"doc": tree}),
        _STRICT_JSON_OPTIONS,
    )
    return parsed["doc"].cast(_build_schema(tree, numbered=True))


def _parse_array_elements(text: Column) -> Column:
    return F.when(text.rlike(r"\A\s*\["), F.from_json(text, ArrayType(StringType())))


def _prefix_strings(text: Column) -> Column:
    """Prefix every string and key in valid JSON with a letter that no other JSON value starts with."""
    return F.regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_PREFIX}$1"')


def _build_schema(node: _PathTree | DataType, numbered: bool = False) -> DataType:
    """Build the schema for a path tree. Numbered fields avoid collisions between keys that differ only in case."""
    if isinstance(node, DataType):
        return node
    names = [f"_{i}" for i in range(len(node))] if numbered else node
    return StructType(
        [
            StructField(name, _build_schema(child, numbered))
            for name, child in zip(names, node.values())
        ]
    )
