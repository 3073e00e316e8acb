"""Parse schemaless JSON records into maps keyed by exact field name."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps the Spark type of a parsed JSON value to its JSON type.
_JSON_TYPES = (
    "map('VOID', 'null', 'STRING', 'text', "
    "'BIGINT', 'number', 'DECIMAL', 'number', 'DOUBLE', 'number')"
)

# Randomly generated to avoid collisions with payload content. Never appears in the output.
_SENTINEL = f"<{uuid.uuid4().hex[:16]}>"
# Captures the text before the next unquoted number, then the number, unless it is used as a key.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)


def _parse_json_object(payload: Column, value_type: str) -> Column:
    # from_json ignores trailing content after the first value. To detect it, append a sentinel
    # object, which the parser only reaches if it accepts the entire payload.
    json_array = F.concat(F.lit("["), payload, F.lit(f',{{"{_SENTINEL}":0}}]'))
    parsed = F.from_json(
        json_array, f"array<map<string,{value_type}>>", _STRICT_JSON_OPTIONS
    )

    def is_fully_parsed(values: Column) -> Column:
        return (F.size(values) == 2) & F.map_contains_key(F.get(values, 1), _SENTINEL)

    return F.get(F.get(F.filter(F.array(parsed), is_fully_parsed), 0), 0)


def parse_json_fields(payload: Column) -> Column:
    """Parse ``payload`` into a map of strings, or null if it is not exactly one JSON object.

    Strings are unchanged, JSON null becomes null, and other values are returned as JSON strings.
    Numbers are quoted and tagged with a sentinel before parsing, which preserves their exact
    representation by avoiding a conversion to double.
    """

    def strip_sentinel(_key: Column, value: Column) -> Column:
        scalar = F.substr(value, F.lit(len(_SENTINEL) + 1))
        nested = F.regexp_replace(value, f'"{_SENTINEL}([^"]*)"', "$1")
        result = F.when(value.startswith(_SENTINEL), scalar).when(
            value.contains(_SENTINEL), nested
        )
        return result.otherwise(value)

    tagged_payload = F.regexp_replace(
        payload, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"'
    )
    return F.transform_values(
        _parse_json_object(tagged_payload, "string"), strip_sentinel
    )


def infer_json_field_types(payload: Column) -> Column:
    """Map each field name to its type: ``text``, ``number``, ``null`` or ``other``.

    Returns null if ``payload`` is not exactly one JSON object.
    """

    def infer_json_type(_key: Column, value: Column) -> Column:
        spark_type = F.substring_index(F.schema_of_variant(value), "(", 1)
        return F.coalesce(
            F.try_element_at(F.expr(_JSON_TYPES), spark_type), F.lit("other")
        )

    return F.transform_values(_parse_json_object(payload, "variant"), infer_json_type)
