"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal that the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def remove_substrings(text: Column | str, *substrings: str) -> Column:
    """Remove all occurrences of each substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text
