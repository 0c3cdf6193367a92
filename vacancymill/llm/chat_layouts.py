"""Normalize chat data from many layouts into canonical turns using schema fingerprinting.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. It selects
a declarative :class:`Layout` that maps the record's fields to turns. Each task resolves the layout
once per fingerprint and caches it for later records with the same schema.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancymill.llm.batches import map_texts

_FINGERPRINT_CACHE_SIZE = 100_000

_TURN_TYPE = pa.struct([("role", pa.string()), ("text", pa.string())])
_CONVERTED_TYPE = pa.struct(
    [
        ("fingerprint", pa.string()),
        ("layout", pa.string()),
        ("turns", pa.list_(_TURN_TYPE)),
    ]
)
_CONVERTED_DDL = (
    "fingerprint string, layout string, turns array<struct<role:string,text:string>>"
)


def get_field_paths(value: object, prefix: str = "") -> set[str]:
    """Return all field paths, including null fields. ``[]`` denotes list elements."""
    if isinstance(value, dict):
        children = [
            (f"{prefix}.{name}" if prefix else name, child)
            for name, child in value.items()
        ]
    elif isinstance(value, list):
        children = [(f"{prefix}[]", child) for child in value]
    else:
        return set()
    return {
        subpath
        for path, child in children
        for subpath in (path, *get_field_paths(child, path))
    }


def get_values_at_path(value: object, path: str) -> list:
    """Return all values at ``path``. An empty path selects ``value`` itself."""
    values = [value]
    for segment in filter(None, path.replace("[]", ".[]").split(".")):
        if segment == "[]":
            values = [
                child for node in values if isinstance(node, list) for child in node
            ]
        else:
            values = [
                node[segment]
                for node in values
                if isinstance(node, dict) and segment in node
            ]
    return values


def _as_text(value: object) -> str:
    """Convert a value to text, concatenating list parts and skipping non-text parts like images."""
    if isinstance(value, list):
        return "".join(map(_as_text, value))
    if isinstance(value, dict):
        return _as_text(value.get("text", value.get("parts")))
    return (
        "" if value is None else value if isinstance(value, str) else json.dumps(value)
    )


@dataclass(frozen=True)
class TurnMapping:
    """Field mapping for one turn. Non-empty values at the ``texts`` paths are joined by blank lines.

    The role is ``role`` if set, otherwise the value at ``role_at`` mapped through ``roles``. An
    ``optional`` turn is skipped if its text is empty.
    """

    texts: tuple[str, ...]
    role: str = ""
    role_at: str = ""
    roles: Mapping[str, str] = field(default_factory=dict)
    optional: bool = False

    def needs(self) -> set[str]:
        return set() if self.optional else {self.texts[0], self.role_at} - {""}

    def turns(self, value: object) -> Iterator[tuple[str, str]]:
        text = "\n\n".join(
            filter(
                None, (_as_text(get_values_at_path(value, path)) for path in self.texts)
            )
        )
        role = self.role or _as_text(get_values_at_path(value, self.role_at))
        if text or not self.optional:
            yield self.roles.get(role, role), text


@dataclass(frozen=True)
class ForEach:
    """Applies ``steps`` to each element of the list at ``path``, which must end in ``[]``."""

    path: str
    steps: tuple[TurnMapping, ...]

    def needs(self) -> set[str]:
        return {
            f"{self.path}.{subpath}" for step in self.steps for subpath in step.needs()
        }

    def turns(self, value: object) -> Iterator[tuple[str, str]]:
        for element, step in product(get_values_at_path(value, self.path), self.steps):
            if element is not None:
                yield from step.turns(element)


@dataclass(frozen=True)
class Layout:
    """A record-to-turns mapping. Matches records that contain every path its steps require."""

    name: str
    steps: tuple[TurnMapping | ForEach, ...]

    def needs(self) -> set[str]:
        return set().union(*(step.needs() for step in self.steps))


def _build_exchange_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    return Layout(
        name,
        (
            _SYSTEM_TURN,
            TurnMapping(prompt_paths, "user"),
            TurnMapping((response_path,), "assistant"),
        ),
    )


def _build_message_list_layout(
    name: str, path: str, role_path: str, text_path: str
) -> Layout:
    message = TurnMapping((text_path,), role_at=role_path, roles=_ROLE_ALIASES)
    return Layout(name, (_SYSTEM_TURN, ForEach(path, (message,))))


# Aliases that public chat datasets use for the user and assistant roles.
_ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
_SYSTEM_TURN = TurnMapping(("system", "system_prompt"), "system", optional=True)
_USER_ASSISTANT_TURNS = (
    TurnMapping(("user",), "user"),
    TurnMapping(("assistant",), "assistant", optional=True),
)

DEFAULT_LAYOUTS = (
    _build_message_list_layout("messages", "messages[]", "role", "content"),
    _build_message_list_layout("message_list", "[]", "role", "content"),
    _build_message_list_layout("speaker_values", "conversations[]", "from", "value"),
    _build_message_list_layout("content_parts", "contents[]", "role", "parts"),
    Layout(
        "paired_history", (_SYSTEM_TURN, ForEach("history[]", _USER_ASSISTANT_TURNS))
    ),
    _build_exchange_layout("instruction_output", ("instruction", "input"), "output"),
    _build_exchange_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _build_exchange_layout("prompt_completion", ("prompt",), "completion"),
    _build_exchange_layout("prompt_response", ("prompt",), "response"),
    _build_exchange_layout("question_answer", ("question",), "answer"),
    _build_exchange_layout("question_response", ("question",), "response"),
    Layout("turn_row", (TurnMapping(("text",), role_at="role"),)),
    Layout("message_row", (TurnMapping(("content",), role_at="role"),)),
    Layout(
        "authored_row",
        (TurnMapping(("message.content",), role_at="message.author.role"),),
    ),
)


def _convert_batch(
    records: pa.Array, layouts: Sequence[Layout], layout_cache: dict
) -> pa.Array:
    def convert(record: str) -> tuple:
        value = json.loads(record)
        paths = get_field_paths(value)
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)))
        if fingerprint not in layout_cache:
            matches = [layout for layout in layouts if layout.needs() <= paths]
            layout_cache[fingerprint] = max(
                matches, key=lambda x: len(x.needs()), default=None
            )
        if (layout := layout_cache[fingerprint]) is None:
            return fingerprint, None, None
        turns = [turn for step in layout.steps for turn in step.turns(value)]
        # JSON can contain unpaired surrogates, which cannot be encoded as UTF-8.
        encoded = [
            tuple(part.encode(errors="replace") for part in turn) for turn in turns
        ]
        return fingerprint, layout.name, encoded

    if len(layout_cache) > _FINGERPRINT_CACHE_SIZE:
        layout_cache.clear()
    converted = []
    for record in records.to_pylist():
        try:
            converted.append(convert(record))
        except (ValueError, RecursionError):
            converted.append((None, None, None))
    return pa.array(converted, _CONVERTED_TYPE)


def to_json_record(*columns: Column | str) -> Column:
    """Serialize columns to a JSON record, keeping null fields so they remain in its schema."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def convert_record(
    record: Column | str, layouts: Sequence[Layout] = DEFAULT_LAYOUTS
) -> Column:
    """Parse a JSON record into a struct of its ``fingerprint``, ``layout`` name and ``turns``.

    Uses the matching layout with the most required paths, or the first of those on a tie. Unmapped
    fields are ignored, and a null role or text becomes an empty string. If no layout matches,
    ``layout`` and ``turns`` are null. For null or invalid JSON, the fingerprint is also null.
    """
    layout_cache: dict[str, Layout | None] = {}
    return map_texts(
        record,
        lambda records: _convert_batch(records, layouts, layout_cache),
        _CONVERTED_DDL,
    )


def canonical_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = DEFAULT_LAYOUTS,
    id_column: str = "conv_id",
    record_column: str = "record",
    order_column: str | None = None,
) -> DataFrame:
    """Explode records into rows of ``conv_id``, ``turn``, ``step``, ``role`` and ``text``.

    A conversation may span several records: ``turn`` is the record's ``order_column`` (0 if unset)
    and ``step`` is the position within the record. Records with no matching layout are dropped; see
    :func:`layout_report`. Records are not deduplicated, and other columns are ignored.
    """
    return records.select(
        F.col(id_column).alias("conv_id"),
        (F.col(order_column) if order_column else F.lit(0)).cast("long").alias("turn"),
        F.posexplode(convert_record(record_column, layouts)["turns"]).alias(
            "step", "said"
        ),
    ).select("conv_id", "turn", "step", "said.role", "said.text")


def layout_report(
    records: DataFrame,
    layouts: Sequence[Layout] = DEFAULT_LAYOUTS,
    record_column: str = "record",
) -> DataFrame:
    """Count records by ``fingerprint`` and ``layout``. The layout is null for unmatched records."""
    converted_df = records.select(
        convert_record(record_column, layouts).alias("converted")
    )
    return converted_df.groupBy("converted.fingerprint", "converted.layout").count()
