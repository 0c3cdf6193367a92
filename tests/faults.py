"""Fault injection for simulating a job crash at a specific commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from vacancymill.schemas import TableSpec
from vacancymill.sources.tables import Table


@contextmanager
def crash_on_publish(
    spec: TableSpec, survive: int = 0, after: bool = False
) -> Iterator[None]:
    """Allow ``survive`` commits to the table, then raise just before (or ``after``) the next."""
    original_publish = Table.publish
    commit_counter = count()

    def failing_publish(table: Table, *batches: object, **options: object) -> None:
        should_crash = table.spec.name == spec.name and next(commit_counter) == survive
        if after or not should_crash:
            original_publish(table, *batches, **options)
        if should_crash:
            raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Table, "publish", failing_publish)
        yield
