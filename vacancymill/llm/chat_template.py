"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_CHARS_PER_BATCH = 4 * 2**20


def _default_role_delimiters() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANS]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens that start a conversation and delimit each role's turns.

    A role not in ``marks`` is rendered as ``other[0]``, role, ``other[1]``, text, ``other[2]``.
    Text is escaped by doubling backslashes and inserting a backslash after the first character of
    each control token. This is reversible and stops a tokenizer from matching control tokens in it.
    """

    opening: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(
        default_factory=_default_role_delimiters
    )
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    trained_roles: frozenset[str] = frozenset({"assistant"})

    def __post_init__(self) -> None:
        tokens = self.control_strings
        reserved_chars = {"\\", *(token[:1] for token in tokens)}
        for token in tokens:
            if (
                len(token) < 2
                or token[0] == "\\"
                or not reserved_chars.isdisjoint(token[1:])
            ):
                raise ValueError(
                    f"{token!r} cannot be escaped, or could overlap another mark"
                )
            if any(other != token and other.startswith(token) for other in tokens):
                raise ValueError(f"{token!r} is the start of another mark")
        start_tokens = [
            self.opening,
            self.other[0],
            *(start for start, _ in self.marks.values()),
        ]
        if len(set(start_tokens)) < len(start_tokens):
            raise ValueError("every role needs an opening mark of its own")

    @property
    def control_strings(self) -> list[str]:
        role_delimiters = (token for pair in self.marks.values() for token in pair)
        return sorted({self.opening, *self.other, *role_delimiters})

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.control_strings))})")

    def escape(self, text: str) -> str:
        escaped = text.replace("\\", "\\\\")
        return self._control.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", escaped
        )

    def unescape(self, text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def enclose(self, role: str) -> tuple[str, str]:
        """Return the prefix and suffix for a turn with the given ``role``."""
        start, separator, end = self.other
        return self.marks.get(role) or (f"{start}{self.escape(role)}{separator}", end)

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation, or one of its parts, into ``(role, text)`` pairs."""
        role_by_token = {start: role for role, (start, _) in self.marks.items()}
        fragments = self._control.split(formatted)
        segments = zip(
            fragments[1::2], map(self.unescape, fragments[2::2]), strict=True
        )
        for token, text in segments:
            if token != self.opening:
                yield (
                    (text, next(segments)[1])
                    if token == self.other[0]
                    else (role_by_token[token], text)
                )
                next(segments)


def _render(
    turns: Iterable[dict], template: ChatTemplate, part_chars: int
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Yield each part's text and loss spans, splitting after the turn that reaches ``part_chars``."""
    fragments = [template.opening]
    spans = []
    length = len(template.opening)
    for turn in turns:
        if length >= part_chars and len(fragments) > 1:
            yield "".join(fragments), spans
            fragments = [template.opening]
            spans = []
            length = len(template.opening)
        (prefix, suffix), text = template.enclose(turn["role"]), template.escape(
            turn["text"]
        )
        start = length + len(prefix)
        if turn["role"] in template.trained_roles:
            spans.append((start, start + len(text)))
        fragments += [prefix, text, suffix]
        length = start + len(text) + len(suffix)
    yield "".join(fragments), spans


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 4096,
    part_chars: int = 8 * 2**20,
) -> DataFrame:
    """Render ``canonical_turns`` output as rows of ``conv_id``, ``section``, ``part``, ``text`` and
    ``loss_spans`` (the code point ranges covering the trained roles' text).

    A conversation normally produces one row. So that it never has to fit in a single task, it is
    partitioned into sections of ``section_turns`` turn numbers, each split into parts of about
    ``part_chars``. Every part starts with the opening token, and no turn is split or dropped.

    Null turn numbers sort last, and ties are broken by step, role and text. Rows are not
    deduplicated. A null role or text becomes an empty string, and null ids form one conversation.
    Other columns are ignored, and empty input returns no rows.
    """
    sorted_df = turns.select(
        "conv_id",
        F.expr(f"nvl(turn DIV {section_turns}, {2**63 - 1}L) AS section"),
        "turn",
        "step",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    sorted_df = sorted_df.repartition("conv_id", "section").sortWithinPartitions(
        sorted_df.columns
    )
    rendered_ddl = (
        "part int, text string, loss_spans array<struct<start: int, end: int>>"
    )
    schema = StructType(
        sorted_df.schema.fields[:2] + StructType.fromDDL(rendered_ddl).fields
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffer, buffered_chars = [], 0
        for key, section in groupby(rows, itemgetter("conv_id", "section")):
            for part, (text, spans) in enumerate(
                _render(section, template, part_chars)
            ):
                buffer.append((*key, part, text, spans))
                buffered_chars += len(text)
                if buffered_chars >= _CHARS_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                    buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return sorted_df.mapInArrow(render_partition, schema)
