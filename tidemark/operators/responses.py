"""Validate and parse the data provider's API responses, each covering one coin on one day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.identifiers import asset_of
from tidemark.functions.json_text import JsonReader
from tidemark.operators.fields import DEFAULT_FIELDS, JsonField, build_json_reader
from tidemark.sources.inputs import is_malformed_response
from tidemark.sources.schemas import IDENTITY_COLUMNS, SECTION_COLUMNS

HTTP_OK, HTTP_TOO_MANY_REQUESTS = 200, 429

_IDENTITY_FIELDS = {
    name: JsonField("payload", name, "string") for name in IDENTITY_COLUMNS
}


def validate_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into raw history columns and add a ``rejection`` reason, which is null if it is valid.

    Only rejected responses keep their ``payload``. For valid responses it would duplicate the raw columns.
    """
    reader = JsonReader("payload", texts=IDENTITY_COLUMNS + SECTION_COLUMNS)
    validated = reader.parse(responses).withColumn(
        "rejection", _rejection_reason(reader)
    )
    return validated.select(
        *(name for name in responses.columns if name != "payload"),
        F.when(F.col("rejection").isNotNull(), F.col("payload")).alias("payload"),
        "rejection",
        asset_of(F.col("coin_id")).alias("asset"),
        *(field.read(reader).alias(name) for name, field in _IDENTITY_FIELDS.items()),
        *(_member_as_json(reader, name).alias(name) for name in SECTION_COLUMNS),
    )


def get_accepted_snapshots(validated: DataFrame) -> DataFrame:
    """Return the responses that passed validation, as raw rows with their ``fetch_id``."""
    return validated.where(F.col("rejection").isNull()).select(
        "fetch_id", "asset", "date", *IDENTITY_COLUMNS, *SECTION_COLUMNS
    )


def rejected_responses(validated: DataFrame) -> DataFrame:
    """Return one row per rejected attempt, with its original columns and rejection reason."""
    rejected = validated.where(F.col("rejection").isNotNull()).drop(
        "asset", *IDENTITY_COLUMNS, *SECTION_COLUMNS
    )
    return rejected.distinct()


def parse_typed_snapshots(
    responses: DataFrame, fields: Mapping[str, JsonField] = DEFAULT_FIELDS
) -> DataFrame:
    """Return valid responses as typed rows with their ``fetch_id``, parsing each payload only once."""
    payload_fields = _IDENTITY_FIELDS | {
        name: field.within("payload") for name, field in fields.items()
    }
    reader = build_json_reader("payload", payload_fields.values())
    valid_responses = reader.parse(responses.where(F.col("status") == HTTP_OK)).where(
        reader.is_object
    )
    typed_cols = (
        field.read(reader).alias(name) for name, field in payload_fields.items()
    )
    return valid_responses.select(
        "fetch_id", asset_of(F.col("coin_id")).alias("asset"), "date", *typed_cols
    )


def summarise_attempts(responses: DataFrame) -> DataFrame:
    """Count attempts per coin and day. ``outcome`` is 'fetched' if any succeeded, else the last failure reason."""
    reader = JsonReader("payload", texts=["id"])
    reason = _rejection_reason(reader).alias("reason")
    attempts = reader.parse(responses).select(
        "coin_id", "date", "fetch_id", "fetched_at", reason
    )
    succeeded = F.col("reason").isNull()
    return (
        attempts.distinct()
        .groupBy("coin_id", "date")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("reason") == "throttled").alias("throttled"),
            F.when(F.bool_or(succeeded), "fetched")
            .otherwise(F.max_by("reason", "fetch_id"))
            .alias("outcome"),
            F.min(F.when(succeeded, F.col("fetched_at"))).alias("first_fetched_at"),
        )
    )


def _rejection_reason(reader: JsonReader) -> Column:
    status = F.col("status")
    return (
        F.when(is_malformed_response(), "unreadable")
        .when(status.isNull(), "no_response")
        .when(status == HTTP_TOO_MANY_REQUESTS, "throttled")
        .when(status != HTTP_OK, "http_error")
        .when(~reader.is_object, "bad_payload")
    )


def _member_as_json(reader: JsonReader, name: str) -> Column:
    """Return a member as JSON text, or null if empty. Strings are re-quoted because the reader strips their quotes."""
    text = reader.at(name)
    quoted = F.when(text != "", F.to_json(text.cast("variant")))
    return F.when(reader.is_string(name), quoted).when(~text.isin("{}", "[]"), text)
