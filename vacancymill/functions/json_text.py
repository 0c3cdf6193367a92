"""Strict JSON parsing that allows duplicate keys, regardless of session configuration.

Spark's variant parser rejects duplicate keys unless a session setting allows them, so these
expressions serve as a fallback for input it rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'


def parse_json_strict(text: Column, ddl: str) -> Column:
    """Apply ``from_json`` with non-standard syntax disabled. Duplicate keys keep the last value."""
    return F.from_json(text, ddl, _STRICT_JSON_OPTIONS)


def blank_string_values(text: Column) -> Column:
    """Replace every JSON string value with an empty string, leaving keys unchanged.

    This distinguishes the string ``"{}"`` from the object ``{}``, which are equal parsed as text.
    """
    return F.regexp_replace(
        text,
        rf'"(?:({_STRING_CONTENT_PATTERN})"(?=\s*+:)|{_STRING_CONTENT_PATTERN}")',
        '"$1"',
    )
