"""Strict, case-sensitive parsing of JSON objects in a single pass of Spark's built-in parser."""

import secrets
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.values import with_columns_evaluated_once

# Type for fields that must be JSON strings; read them with ``string_or_null``. A field declared as 'string'
# accepts any value and returns its JSON text.
TEXT = "variant"

# Random field names, so that a payload cannot spoof the wrapper object.
_ITEMS, _END_MARKER = (f"k{secrets.token_hex(8)}" for _ in range(2))

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}


class JsonField(NamedTuple):
    """A field's JSON key and its Spark type or, for a nested object, its child fields."""

    key: str
    type: "str | Mapping[str, Member]"


def _struct_type(fields: Mapping[str, JsonField], json_keys: bool) -> str:
    ddl_fields = []
    for name, field in fields.items():
        data_type = (
            field.type
            if isinstance(field.type, str)
            else _struct_type(field.type, json_keys)
        )
        ddl_fields.append(f"`{field.key if json_keys else name}`: {data_type}")
    return f"struct<{', '.join(ddl_fields)}>"


def with_json_object(
    df: DataFrame, name: str, text: Column, fields: Mapping[str, JsonField]
) -> DataFrame:
    """Parse ``text`` into the struct column ``name``, which is null unless the text is exactly one UTF-8 JSON object.

    A field that is missing or has the wrong type is null and does not affect the others. Struct fields are named
    after the keys of ``fields``, so JSON keys that differ only by case do not collide.
    """
    # Spark stops parsing after the first value. Reaching an end marker appended to the text proves that the
    # object has no trailing content.
    fields_with_marker = {**fields, "_end": JsonField(_END_MARKER, "boolean")}
    wrapped = F.concat(
        F.lit('{"' + _ITEMS + '":['), text, F.lit(',{"' + _END_MARKER + '":true}]}')
    )
    schema = f"{_ITEMS} array<{_struct_type(fields_with_marker, json_keys=True)}>, flawed string"
    parsed = F.from_json(
        F.when(F.is_valid_utf8(text), wrapped), schema, _STRICT_JSON_OPTIONS
    )

    items = F.col("_parsed")[_ITEMS]
    corrupt_record = F.col("_parsed.flawed")
    is_single_object = (F.array_size(items) == 2) & F.get(items, 1)[_END_MARKER]
    # A corrupt record means either a type mismatch or a syntax error that the parser recovered from. Only those
    # rare rows are reparsed to distinguish the two.
    is_well_formed = (
        corrupt_record.isNull() | F.try_parse_json(corrupt_record).isNotNull()
    )
    value = F.when(
        is_single_object & is_well_formed,
        F.get(items, 0).cast(_struct_type(fields_with_marker, json_keys=False)),
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(df, _parsed=parsed), **{name: value}
    ).drop("_parsed")


def string_or_null(field: Column) -> Column:
    """Return the value of a ``TEXT`` field if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))
