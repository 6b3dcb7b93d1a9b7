"""Decode topic messages into lake records and identify malformed messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.json_objects import (
    TEXT,
    JsonField,
    string_or_null,
    with_json_object,
)
from tickframe.functions.values import parse_id, with_columns_evaluated_once
from tickframe.operators.cleaning import IdParser, rejection_reason
from tickframe.schemas import ARRIVAL_SCHEMA, JSON_MEMBER_BY_COLUMN, QUOTES, RAW_SCHEMAS

_STRING_ONLY_FIELDS = ("symbol", "kline_interval")


def _parse_messages(
    messages: DataFrame, record_type: str, strict_text: tuple[str, ...]
) -> DataFrame:
    json_fields = {
        name: JsonField(
            JSON_MEMBER_BY_COLUMN.get(name, name),
            TEXT if name in strict_text else data_type,
        )
        for name, data_type in RAW_SCHEMAS[record_type].items()
    }
    body = F.col("body")
    columns = {
        name: string_or_null(body[name]) if name in strict_text else body[name]
        for name in json_fields
    }
    if record_type == QUOTES:
        del json_fields["event_time"]
        columns["event_time"] = F.col("msg_time")
    parsed = with_json_object(
        messages, "body", F.col("msg_value").cast("string"), json_fields
    )
    return with_columns_evaluated_once(parsed, readable=body.isNotNull(), **columns)


def decode(messages: DataFrame, record_type: str) -> DataFrame:
    """Decode each message into an unvalidated lake record; ``readable`` is true if the payload is a JSON object.

    Quotes carry no event time, so they use the broker timestamp.
    """
    return _parse_messages(messages, record_type, strict_text=()).select(
        *ARRIVAL_SCHEMA, "readable", *RAW_SCHEMAS[record_type]
    )


def validate_messages(
    messages: DataFrame, record_type: str, id_parser: IdParser = parse_id
) -> DataFrame:
    """Decode messages and set a rejection ``reason`` on malformed ones; only those retain their raw bytes."""
    reason = (
        F.when(F.coalesce(F.octet_length("msg_value"), F.lit(0)) == 0, "empty")
        .when(~F.col("readable"), "not_json")
        .otherwise(rejection_reason(record_type, id_parser))
    )
    validated = with_columns_evaluated_once(
        _parse_messages(messages, record_type, _STRING_ONLY_FIELDS), reason=reason
    )
    raw_bytes = (
        F.when(F.col("reason").isNotNull(), F.col(name)).alias(name)
        for name in ("msg_key", "msg_value")
    )
    return validated.select(
        *ARRIVAL_SCHEMA, *RAW_SCHEMAS[record_type], "reason", *raw_bytes
    )


def get_valid_messages(validated: DataFrame) -> DataFrame:
    """Return valid messages as lake records with their arrival metadata."""
    return validated.filter(F.col("reason").isNull()).drop(
        "reason", "msg_key", "msg_value"
    )


def get_malformed_messages(validated: DataFrame) -> DataFrame:
    """Return malformed messages with their raw bytes and rejection reason."""
    return validated.filter(F.col("reason").isNotNull()).select(
        *ARRIVAL_SCHEMA, "reason", "msg_key", "msg_value"
    )


def arrival_order() -> list[Column]:
    """Return integer sort keys that order a topic's messages by arrival, without ties."""
    return [
        F.unix_micros("msg_time"),
        F.col("msg_partition").cast("bigint"),
        F.col("msg_offset"),
    ]
