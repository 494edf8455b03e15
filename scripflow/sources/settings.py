"""Load settings overrides from JSON files and command-line arguments."""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Mapping
from contextlib import suppress
from datetime import date, time
from types import UnionType
from typing import TypeVar, get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from scripflow.errors import InputError

Settings = TypeVar("Settings")


def read_settings(spark: SparkSession, path: str, defaults: Settings) -> Settings:
    """Override `defaults` with the JSON object in a file. Dates and times are ISO 8601 strings."""
    try:
        row = spark.read.text(path, wholetext=True).first()
        overrides = json.loads(row.value if row else "")
    except (AnalysisException, ValueError) as error:
        raise InputError(f"Cannot read the settings file {path}: {error}") from error
    return apply_overrides(defaults, overrides)


def parse_assignment(assignment: str) -> dict:
    """Parse 'model.trees=50' into {'model': {'trees': 50}}. Non-JSON values remain strings."""
    key_path, _, value = assignment.partition("=")
    with suppress(ValueError):
        value = json.loads(value)
    for name in reversed(key_path.split(".")):
        value = {name: value}
    return value


def apply_overrides(settings: Settings, overrides: object) -> Settings:
    """Return a copy of `settings` with `overrides` applied recursively.

    Unknown fields and invalid types raise `InputError`, so a typo cannot silently keep a default.
    """
    hints = get_type_hints(type(settings))
    if not isinstance(overrides, Mapping):
        raise InputError(
            f"Expected an object with some of the settings {', '.join(hints)}."
        )
    if unknown := sorted(set(overrides) - set(hints)):
        raise InputError(
            f"Unknown settings: {', '.join(unknown)}. Known: {', '.join(hints)}."
        )
    fields = {
        name: (
            apply_overrides(getattr(settings, name), value)
            if dataclasses.is_dataclass(hints[name])
            else _coerce_setting(name, value, hints[name])
        )
        for name, value in overrides.items()
    }
    return dataclasses.replace(settings, **fields)


def _coerce_setting(name: str, value: object, hint: type) -> object:
    allowed_types = (
        get_args(hint) if isinstance(hint, UnionType) else (get_origin(hint) or hint,)
    )
    for target_type in allowed_types:
        if target_type in (date, time) and isinstance(value, str):
            with suppress(ValueError):
                return target_type.fromisoformat(value)
        if target_type is float and type(value) is int:
            return float(value)
        if (
            type(value) is target_type
            or target_type is Mapping
            and isinstance(value, Mapping)
        ):
            return value
    raise InputError(
        f"The setting {name} must be {' or '.join(t.__name__ for t in allowed_types)}."
    )
