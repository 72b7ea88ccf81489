"""Extract typed columns from snapshot JSON."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json_text import JsonReader, parse_json_double, get_json_member
from tidemark.sources.schemas import COIN_DAY_KEY, SECTION_COLUMNS

FIELD_TYPES = ("double", "int", "string")


@dataclass(frozen=True)
class JsonField:
    """A double, int or string field at a dotted, case-sensitive ``path`` in a JSON ``column``.

    Numbers may be quoted or unquoted. Ints are rounded half to even and are null on 32-bit overflow. String fields
    accept only JSON strings.
    """

    column: str
    path: str
    kind: str = "double"

    def __post_init__(self) -> None:
        if self.kind not in FIELD_TYPES:
            raise ValueError(
                f"Unknown field kind {self.kind!r}; choose from {', '.join(FIELD_TYPES)}."
            )

    def within(self, column: str) -> JsonField:
        """Return the equivalent field for when its JSON column is nested inside the document in ``column``."""
        return JsonField(column, f"{self.column}.{self.path}", self.kind)

    def read(self, reader: JsonReader) -> Column:
        if self.kind == "string":
            return F.when(reader.is_string(self.path), reader.at(self.path))
        number = reader.number(self.path)
        return number if self.kind == "double" else F.rint(number).try_cast("int")


def build_json_reader(column: str, fields: Collection[JsonField]) -> JsonReader:
    """Build a reader for the ``fields`` that belong to ``column``."""
    column_fields = [field for field in fields if field.column == column]
    string_paths = [field.path for field in column_fields if field.kind == "string"]
    return JsonReader(
        column,
        string_paths,
        numbers=[field.path for field in column_fields if field.kind != "string"],
    )


PRICE = JsonField("market_data", "current_price.usd")
MARKET_CAP = JsonField("market_data", "market_cap.usd")
VOLUME = JsonField("market_data", "total_volume.usd")

# Fields extracted for the typed history.
DEFAULT_FIELDS = {
    "current_price_usd": PRICE,
    "market_cap_usd": MARKET_CAP,
    "forks": JsonField("developer_data", "forks", "int"),
    "stars": JsonField("developer_data", "stars", "int"),
    "alexa_rank": JsonField("public_interest_stats", "alexa_rank", "int"),
}

# Fields extracted for a price panel.
PANEL_FIELDS = {"price": PRICE, "market_cap": MARKET_CAP}

# Maps each output column to its per-currency object in ``market_data``.
_CURRENCY_QUOTE_FIELDS = {
    "price": "current_price",
    "market_cap": "market_cap",
    "total_volume": "total_volume",
}


def extract_fields(
    raw: DataFrame, fields: Mapping[str, JsonField | Column] = DEFAULT_FIELDS
) -> DataFrame:
    """Replace the JSON columns of ``raw`` with ``fields``. Invalid values become null; no rows are dropped.

    A field is a ``JsonField`` or any column expression over the raw row. Each JSON column is parsed once regardless
    of how many fields use it, and unused JSON columns are not read.
    """
    json_fields = [field for field in fields.values() if isinstance(field, JsonField)]
    readers = {
        field.column: build_json_reader(field.column, json_fields)
        for field in json_fields
    }

    def to_column(field: JsonField | Column) -> Column:
        return (
            field.read(readers[field.column]) if isinstance(field, JsonField) else field
        )

    parsed = raw
    for reader in readers.values():
        parsed = reader.parse(parsed)
    passthrough_cols = [name for name in raw.columns if name not in SECTION_COLUMNS]
    return parsed.select(
        *passthrough_cols,
        *(to_column(field).alias(name) for name, field in fields.items()),
    )


def explode_currency_quotes(raw: DataFrame) -> DataFrame:
    """Explode each raw row into one row per price currency, with the price, market cap and volume in that currency."""
    reader = JsonReader("market_data", objects=_CURRENCY_QUOTE_FIELDS.values())
    parsed = reader.parse(raw).withColumns(
        {name: reader.at(path) for name, path in _CURRENCY_QUOTE_FIELDS.items()}
    )
    quotes = parsed.withColumn(
        "currency", F.explode(F.array_distinct(F.map_keys("price")))
    )
    amounts = (
        parse_json_double(get_json_member(F.col(name), F.col("currency"))).alias(name)
        for name in _CURRENCY_QUOTE_FIELDS
    )
    return quotes.select(*COIN_DAY_KEY, "currency", *amounts)
