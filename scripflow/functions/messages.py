"""Parse JSON messages with stricter validation than `from_json` provides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from scripflow.functions.expressions import let
from scripflow.functions.numbers import finite, parse_decimal

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
STRING_MARKER = "~"


def parse_message(body: Column, fields: Sequence[str]) -> Column:
    """Parse `fields` into a struct, or return NULL unless `body` is exactly one valid JSON object.

    `from_json` does not distinguish 12 from "12", so every string is first prefixed with a marker.
    It also ignores trailing content, so the body is wrapped in an array, followed by its own hash
    as a sentinel, and is accepted only if that sentinel is the next element parsed.
    """
    marked = F.regexp_replace(body, JSON_STRING_PATTERN, f'"{STRING_MARKER}$1')
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), marked, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )
    fields_ddl = "".join(f"`{STRING_MARKER}{name}` string, " for name in fields)
    schema = f"items array<struct<{fields_ddl}seal string>>, _corrupt_record string"

    def extract_single_object(parsed: Column) -> Column:
        items = parsed["items"]
        has_sentinel = (F.size(items) == 2) & (F.get(items, 1)["seal"] == sentinel)
        return F.when(parsed["_corrupt_record"].isNull() & has_sentinel, items[0])

    return let(F.from_json(wrapped, schema, STRICT_JSON_OPTIONS), extract_single_object)


def get_string_field(message: Column, name: str) -> Column:
    """Return a field of a `parse_message` result if it is a JSON string, otherwise NULL."""
    value = message[STRING_MARKER + name]
    return F.when(
        value.startswith(STRING_MARKER), F.substr(value, F.lit(len(STRING_MARKER) + 1))
    )


def get_number_field(message: Column, body: Column, name: str, absent: float) -> Column:
    """Return a quoted or unquoted field as a finite number, or `absent` if the key is missing.

    Any other value, including JSON null, returns NULL.
    """
    value = message[STRING_MARKER + name]
    is_absent = value.isNull() & ~F.array_contains(F.json_object_keys(body), name)
    text = F.trim(F.coalesce(get_string_field(message, name), value))
    return F.when(is_absent, absent).otherwise(let(let(text, parse_decimal), finite))
