"""The language model interface used by the jobs: client, retry policy and rate limiting."""

from __future__ import annotations

import json
import logging
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from vacancymill.operators.workers import register_module_by_value

register_module_by_value(__name__)

OK = "ok"
ERROR = "error"
EXHAUSTED = "exhausted"

DEFAULT_WAIT_S = 5.0


class ModelRequest(NamedTuple):
    """A single attempt to send a prompt. ``attempt`` is zero-based."""

    job_id: str
    task: str
    prompt: str
    attempt: int = 0


class ModelResponse(NamedTuple):
    """The response to one call. Status 429 means rate limited, and None means no response."""

    http_status: int | None = None
    reply: str | None = None
    retry_after_s: float | None = None
    total_tokens: int | None = None


class PromptResult(NamedTuple):
    """The final result of a prompt after all attempts.

    ``reply`` is only set when the status is ``ok``. ``calls`` is a JSON array of every response
    with its timestamp in ``micros``, if recording is enabled. ``http_status`` is from the last call.
    """

    job_id: str
    task: str
    status: str
    reply: str | None
    attempts: int
    paused_s: float
    calls: str | None
    http_status: int | None


# A client returns None if it could not send the request at all.
ModelClient = Callable[[ModelRequest], ModelResponse | None]


@dataclass(frozen=True)
class Quota:
    """Account-level rate limits, shared by all workers and all runs on the same day."""

    requests_per_day: int = 14_400
    tokens_per_minute: int = 6_000


@dataclass(frozen=True)
class CallPolicy:
    """Retry, throttling and commit settings for model calls.

    A rate-limited call is retried after the suggested delay plus ``wait_margin_s``, for up to
    ``max_attempts`` attempts. A delay over ``max_wait_s`` means the daily quota is used up: the
    prompt is marked ``exhausted`` and, with ``stop_when_exhausted``, no further prompts are sent.

    ``pace_s`` is the delay after each successful call, and ``wait`` is the sleep function.
    ``workers`` limits concurrent clients. Replies are committed every ``prompts_per_commit``
    prompts, which bounds how many an interrupted job has to resend. With ``record_calls``, every
    call is recorded for quota usage reports and replay.
    """

    max_attempts: int = 8
    max_wait_s: float = 60.0
    default_wait_s: float = DEFAULT_WAIT_S
    wait_margin_s: float = 0.5
    pace_s: float = 0.0
    wait: Callable[[float], None] = time.sleep
    stop_when_exhausted: bool = True
    workers: int | None = None
    prompts_per_commit: int = 500
    quota: Quota | None = None
    record_calls: bool = True

    def __post_init__(self) -> None:
        if self.quota and not (self.workers and self.record_calls):
            raise ValueError(
                "sharing a quota takes a fixed number of workers, and record_calls"
            )
        counts = (self.max_attempts, self.workers, self.prompts_per_commit)
        if any(count is not None and count < 1 for count in counts):
            raise ValueError(
                "max_attempts, workers and prompts_per_commit must be positive"
            )

    def pause_after(self, request: ModelRequest, response: ModelResponse) -> float:
        """Return the delay in seconds that keeps a worker within its per-minute token budget."""
        if not self.quota:
            return self.pace_s
        return max(
            self.pace_s,
            60 * _estimate_tokens(request, response) / self.tokens_per_worker,
        )

    @property
    def tokens_per_worker(self) -> float:
        return self.quota.tokens_per_minute / self.workers


def _estimate_tokens(request: ModelRequest, response: ModelResponse) -> float:
    return response.total_tokens or (len(request.prompt) + len(response.reply)) / 4


class TokenRateLimiter:
    """Enforces a worker's token budget over a sliding one-minute window, not just on average.

    Only its own sleeps count as elapsed time, so it throttles conservatively. A call's token usage
    is estimated from its prompt length and the highest tokens-per-character ratio seen so far.
    """

    def __init__(self, policy: CallPolicy) -> None:
        self._policy = policy
        self._clock = 0.0
        self._tokens_per_character = 0.0
        self._counting: deque[tuple[float, float]] = deque()

    def pause(self, seconds: float) -> None:
        if seconds > 0:
            self._policy.wait(seconds)
            self._clock += seconds

    def make_room_for(self, request: ModelRequest) -> None:
        estimate = self._tokens_per_character * max(1, len(request.prompt))
        while self._counting and (
            estimate + sum(tokens for _, tokens in self._counting)
            > self._policy.tokens_per_worker
        ):
            self.pause(self._counting.popleft()[0] + 60 - self._clock)

    def cool_down(self) -> None:
        """Wait until all calls expire from the window, so the next limiter has a full budget."""
        if self._counting:
            self.pause(self._counting[-1][0] + 60 - self._clock)

    def pay_for(self, request: ModelRequest, response: ModelResponse) -> None:
        if self._policy.quota:
            tokens = _estimate_tokens(request, response)
            self._counting.append((self._clock, tokens))
            tokens_per_character = tokens / max(1, len(request.prompt))
            self._tokens_per_character = max(
                self._tokens_per_character, tokens_per_character
            )
        self.pause(self._policy.pause_after(request, response))


@dataclass(frozen=True)
class Model:
    """A caller-supplied model.

    ``connect`` runs once per task on an executor and returns the client. Stored replies are only
    reused for a model with the same ``name``.
    """

    connect: Callable[[], ModelClient]
    policy: CallPolicy = CallPolicy()
    name: str = "model"


def _call(client: ModelClient, request: ModelRequest) -> ModelResponse | None:
    try:
        return client(request)
    except Exception:
        # Don't fail the task: a task retry would resend all earlier prompts and pay for them again.
        logging.getLogger(__name__).exception(
            "model call about %s failed", request.job_id
        )
        return ModelResponse(None)


def _serialize_calls(calls: list[tuple[int, ModelResponse]]) -> str:
    return json.dumps(
        [{"micros": micros, **response._asdict()} for micros, response in calls]
    )


def call_with_retries(
    client: ModelClient,
    request: ModelRequest,
    policy: CallPolicy,
    max_attempts: int,
    rate_limiter: TokenRateLimiter | None = None,
) -> PromptResult:
    """Send a prompt, retrying on rate limits until it succeeds, fails or hits the retry limits."""
    rate_limiter = rate_limiter or TokenRateLimiter(policy)
    rate_limiter.make_room_for(request)
    status = EXHAUSTED
    reply = None
    calls = []
    paused_s = 0.0
    while len(calls) < max_attempts:
        response = _call(client, request._replace(attempt=len(calls)))
        if response is not None:
            calls.append((time.time_ns() // 1_000, response))
        match response:
            case (200, str(reply), _, _):
                status = OK
                rate_limiter.pay_for(request, response)
            case (429, _, retry_after_s, _):
                retry_after_s = (
                    policy.default_wait_s if retry_after_s is None else retry_after_s
                )
                if retry_after_s <= policy.max_wait_s:
                    paused_s += retry_after_s + policy.wait_margin_s
                    rate_limiter.pause(retry_after_s + policy.wait_margin_s)
                    continue
            case _:
                status = ERROR
        break
    calls_json = _serialize_calls(calls) if policy.record_calls else None
    http_status = calls[-1][1].http_status if calls else None
    return PromptResult(
        request.job_id,
        request.task,
        status,
        reply,
        len(calls),
        paused_s,
        calls_json,
        http_status,
    )


def process_requests(
    client: ModelClient,
    requests: Iterable[ModelRequest],
    policy: CallPolicy,
    call_budget: float,
) -> Iterator[PromptResult]:
    """Process one worker's requests in order. Unprocessed prompts yield no result.

    A posting is only started if the remaining call budget covers all of its prompts.
    """
    rate_limiter = TokenRateLimiter(policy)
    for _, posting_requests in groupby(requests, lambda request: request.job_id):
        pending = deque(posting_requests)
        if call_budget < len(pending):
            break
        while pending:
            request = pending.popleft()
            max_attempts = min(policy.max_attempts, call_budget - len(pending))
            result = call_with_retries(
                client, request, policy, max_attempts, rate_limiter
            )
            yield result
            call_budget -= result.attempts
            if result.status == EXHAUSTED and policy.stop_when_exhausted:
                return
    rate_limiter.cool_down()
