"""Column expressions for parsing the model's free-text replies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancymill.functions.base import ColumnOrName, let
from vacancymill.functions.json_text import parse_json_strict, blank_string_values
from vacancymill.functions.text import trim_white_space
from vacancymill.rules import OTHER_ROLE, Role

_FIRST_BRACKETED_SPAN = r"\A[^\[]*+(\[[^\]]*+\])"
_QUOTES = "\"'`"


def has_reply() -> Column:
    """Match recorded calls that returned HTTP 200 with a non-null reply."""
    return F.equal_null("http_status", F.lit(200)) & F.isnotnull("reply")


def was_rate_limited() -> Column:
    """Match recorded calls that were rate limited (HTTP 429)."""
    return F.equal_null("http_status", F.lit(429))


def parse_skill_reply(reply: ColumnOrName = "reply") -> Column:
    """Extract the strings from the JSON array spanning the reply's first ``[`` to the next ``]``.

    An empty array is a valid result. Returns null if the reply has no such span or the span is
    not strict JSON. Parsing as a variant avoids coercing numbers and booleans to strings.
    """

    def extract_strings(array_json: Column) -> Column:
        elements = F.try_parse_json(array_json).try_cast("array<variant>")
        string_elements = F.filter(
            elements, lambda element: F.schema_of_variant(element) == "STRING"
        )
        values = parse_json_strict(array_json, "array<string>")
        blanked_values = parse_json_strict(
            blank_string_values(array_json), "array<string>"
        )
        duplicate_key_fallback = F.zip_with(
            values,
            blanked_values,
            lambda value, blanked_value: F.when(blanked_value == "", value),
        )
        return F.coalesce(
            string_elements.cast("array<string>"),
            F.array_compact(duplicate_key_fallback),
        )

    return let(F.regexp_extract(reply, _FIRST_BRACKETED_SPAN, 1), extract_strings)


def normalize_role_reply(reply: ColumnOrName, roles: Sequence[Role]) -> Column:
    """Return the normalized role label, ``other`` if unrecognized, or null if the reply is null."""
    label = F.btrim(F.lower(trim_white_space(reply)), F.lit(_QUOTES))
    is_known_label = label.isin([role.label for role in roles])
    return F.when(is_known_label, label).when(F.isnotnull(reply), OTHER_ROLE)
