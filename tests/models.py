"""Stub models for tests. All responses are synthetic."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from pathlib import Path
from uuid import uuid4

from vacancymill.operators.workers import register_module_by_value
from vacancymill.sources.model import CallPolicy, Model, ModelRequest, ModelResponse

register_module_by_value(__name__)

QUOTA_EXHAUSTED_RESPONSE = ModelResponse(429, retry_after_s=3_600)
SERVER_ERROR_RESPONSE = ModelResponse(500)

_DEFAULT_RESPONSES = {
    "skills": ModelResponse(200, '["SQL", "Rust"]'),
    "role": ModelResponse(200, "devops"),
}


class ExecutorLog:
    """File-backed log that lets tests inspect executor activity."""

    def __init__(self, parent_dir: Path) -> None:
        self.folder = parent_dir / f"journal-{uuid4().hex}"
        self.folder.mkdir()

    def __call__(self, entry: object) -> None:
        (self.folder / uuid4().hex).write_text(str(entry))

    def entries(self) -> list[str]:
        return sorted(path.read_text() for path in self.folder.iterdir())


def make_stub_model(
    responses: Mapping[tuple[str, str], ModelResponse] | None = None,
    on_call: Callable[[str], None] | None = None,
    **policy_overrides: object,
) -> Model:
    """Build a stub that looks up ``responses`` by ``(job_id, task)``, defaulting to a success."""

    def client(request: ModelRequest) -> ModelResponse:
        if on_call:
            on_call(f"{request.job_id} {request.task}")
        return (responses or {}).get(
            (request.job_id, request.task), _DEFAULT_RESPONSES[request.task]
        )

    defaults = {"wait": lambda seconds: None, "stop_when_exhausted": False}
    return Model(lambda: client, CallPolicy(**defaults | policy_overrides))
