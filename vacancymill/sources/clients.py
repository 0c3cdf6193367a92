"""A built-in model client for hosted chat-completions endpoints."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.error import HTTPError
from urllib.request import Request as HttpRequest
from urllib.request import urlopen

from vacancymill.operators.workers import register_module_by_value
from vacancymill.sources.model import (
    CallPolicy,
    Model,
    Quota,
    ModelRequest,
    ModelResponse,
)

register_module_by_value(__name__)

_RETRY_HINT_PATTERN = re.compile(r"try again in ((?:\d+(?:\.\d+)?(?:ms|h|m|s))+)")
_DURATION_PART_PATTERN = re.compile(r"(\d+(?:\.\d+)?)(ms|h|m|s)")
_SECONDS_PER_UNIT = {"ms": 0.001, "s": 1, "m": 60, "h": 3600}

# A single worker, at least three seconds after each successful call, a commit every 200 prompts.
CONSERVATIVE_POLICY = CallPolicy(
    pace_s=3.0, workers=1, prompts_per_commit=200, quota=Quota()
)


def parse_retry_delay(retry_after: str | None, body: str) -> float | None:
    """Parse the delay in seconds from ``Retry-After`` or a body hint like "try again in 1m2.5s"."""
    hint = _RETRY_HINT_PATTERN.fullmatch(
        f"try again in {retry_after}s"
    ) or _RETRY_HINT_PATTERN.search(body)
    if hint is None:
        return None
    return sum(
        float(amount) * _SECONDS_PER_UNIT[unit]
        for amount, unit in _DURATION_PART_PATTERN.findall(hint[1])
    )


@dataclass(frozen=True)
class ChatClient:
    """An HTTP client for any endpoint compatible with the chat-completions JSON format."""

    url: str
    model_name: str
    api_key: str = field(repr=False)
    timeout_s: float = 30.0
    open_url: Callable = urlopen

    def __call__(self, request: ModelRequest) -> ModelResponse:
        message = {"role": "user", "content": request.prompt}
        http_request = HttpRequest(
            self.url,
            json.dumps({"model": self.model_name, "messages": [message]}).encode(),
            {"Content-Type": "application/json"},
        )
        http_request.add_unredirected_header("Authorization", f"Bearer {self.api_key}")
        try:
            with self.open_url(http_request, timeout=self.timeout_s) as response:
                payload = json.load(response)
        except HTTPError as error:
            body = error.read().decode(errors="replace")
            return ModelResponse(
                error.code, None, parse_retry_delay(error.headers["Retry-After"], body)
            )
        except OSError:
            return ModelResponse(None)
        tokens = (payload.get("usage") or {}).get("total_tokens")
        return ModelResponse(
            200, payload["choices"][0]["message"]["content"], None, tokens
        )


def create_hosted_model(
    client: ChatClient, policy: CallPolicy = CONSERVATIVE_POLICY
) -> Model:
    return Model(lambda: client, policy, client.model_name)
