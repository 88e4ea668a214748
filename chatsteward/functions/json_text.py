"""Strict predicates and transformations for JSON string columns, evaluated entirely in the JVM.

Null, malformed and non-object input is treated as having no keys. For duplicate keys, the last value is used.
Strings are distinguished from numbers and booleans with the same text representation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Matches a string literal, a run of characters that do not affect nesting, or any single character.
_TOKEN = rf'(?s)"{_STRING_BODY}"|[^"{{}}\[\],]++|.'


def _wrap_with_sentinel(text: Column, sentinel: Column) -> Column:
    """Build a JSON array containing `text` followed by a sentinel object.

    Spark's parsers stop after the first value and ignore trailing content. Inside this array, trailing content
    either fails to parse or displaces the sentinel from the second position.
    """
    return F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON object. Never returns null."""
    sentinel = F.octet_length(text)
    parsed = F.from_json(
        _wrap_with_sentinel(text, sentinel),
        "array<struct<_seal: bigint>>",
        _STRICT_JSON_OPTIONS,
    )
    return F.coalesce(
        text.rlike(r"^\s*\{") & (F.get(parsed, 1)["_seal"] == sentinel), F.lit(False)
    )


def _when_may_contain_key(text: Column, key: str, result: Column) -> Column:
    """Return `result` for a well-formed object that may contain `key`, otherwise null.

    A substring prefilter avoids parsing most rows. Backslashes pass it because escapes can encode any key.
    The guard uses CASE because Spark hoists common subexpressions out of an AND.
    """
    return F.when(
        text.contains(key) | text.contains("\\"), F.when(is_json_object(text), result)
    )


def _contains_key(text: Column, key: str) -> Column:
    return F.array_contains(F.json_object_keys(text), key)


def _get_tagged_field(text: Column, key: str) -> Column:
    """Extract `key` with strings prefixed by `_`, since Spark otherwise reads true and "true" as the same text."""
    tagged = F.regexp_replace(text, f'"({_STRING_BODY})"', '"_$1"')
    return F.from_json(
        tagged, StructType([StructField(f"_{key}", StringType())]), _STRICT_JSON_OPTIONS
    )[f"_{key}"]


def has_key(text: Column, key: str) -> Column:
    """Check whether the object has a top-level `key`, even if its value is JSON null. Never returns null."""
    return _when_may_contain_key(text, key, _contains_key(text, key)).eqNullSafe(True)


def has_string_value(text: Column, key: str, value: str) -> Column:
    """Check whether the top-level `key` holds the JSON string `value`. Never returns null."""
    return _when_may_contain_key(text, key, _get_tagged_field(text, key)).eqNullSafe(
        f"_{value}"
    )


def get_string_field(text: Column, key: str) -> Column:
    """Return the string value of the top-level `key`, '' for a non-string value, or null if the key is missing."""
    string_value = F.coalesce(
        F.regexp_extract(_get_tagged_field(text, key), "(?s)^_(.*)", 1), F.lit("")
    )
    return _when_may_contain_key(
        text, key, F.when(_contains_key(text, key), string_value)
    )


def equals_string_array(text: Column, strings: Column) -> Column:
    """Check whether `text` is a JSON array of exactly `strings` in order, ignoring formatting. Never returns null."""
    expected_json = F.to_json(strings)
    sentinel = F.octet_length(text)
    matches_normalized = F.to_json(
        F.try_parse_json(_wrap_with_sentinel(text, sentinel))
    ) == _wrap_with_sentinel(expected_json, sentinel)
    return F.coalesce((text == expected_json) | matches_normalized, F.lit(False))


def drop_key(text: Column, key: str) -> Column:
    """Remove the top-level `key` from a well-formed JSON object.

    The text is edited directly so the remaining members are preserved verbatim. Parsing and reserializing the
    object would change numbers that don't fit a decimal or a double.
    """
    body = F.regexp_extract(text, r"(?s)^\s*\{(.*)\}\s*$", 1)
    remaining_members = F.filter(
        _members(body),
        lambda member: ~F.array_contains(
            F.json_object_keys(F.concat(F.lit("{"), member, F.lit("}"))), key
        ),
    )
    return F.concat(F.lit("{"), F.array_join(remaining_members, ","), F.lit("}"))


def _members(body: Column) -> Column:
    """Split a JSON object body into members at top-level commas outside string literals."""

    def consume_token(state: Column, token: Column) -> Column:
        depth_delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        end = state["end"] + F.length(token)
        is_separator = (token == ",") & (state["depth"] == 0)
        split_offsets = F.when(
            is_separator, F.array_append(state["cuts"], end)
        ).otherwise(state["cuts"])
        return F.struct(
            (state["depth"] + depth_delta).alias("depth"),
            end.alias("end"),
            split_offsets.alias("cuts"),
        )

    def extract_members(state: Column) -> Column:
        starts = F.array_prepend(state["cuts"], 0)
        ends = F.array_append(state["cuts"], state["end"] + 1)
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(body, start + 1, end - start - 1),
        )

    initial_state = F.expr(
        "named_struct('depth', 0, 'end', 0, 'cuts', CAST(array() AS array<int>))"
    )
    return F.aggregate(
        F.regexp_extract_all(body, F.lit(_TOKEN), 0),
        initial_state,
        consume_token,
        extract_members,
    )
