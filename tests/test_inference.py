"""Tests for model calls: retries, throttling, the shared quota, reply logs and the HTTP client."""

from __future__ import annotations

import io
import json
from dataclasses import replace
from email.message import Message
from random import Random
from urllib.error import HTTPError

import pytest

from tests.builders import at, call
from vacancymill.schemas import MODEL_CALLS
from vacancymill.sources.clients import ChatClient, parse_retry_delay
from vacancymill.sources.model import (
    CallPolicy,
    Quota,
    ModelRequest,
    ModelResponse,
    call_with_retries,
    process_requests,
)

REQUEST = ModelRequest("1", "role", "a prompt")
OK_RESPONSE = ModelResponse(200, "fine")


def make_rate_limit_response(seconds: float | None) -> ModelResponse:
    return ModelResponse(429, retry_after_s=seconds)


def create_prompts_df(spark, count: int):
    return spark.range(count).selectExpr(
        "string(id) AS job_id", "'role' AS task", "'a prompt' AS prompt", "id AS turn"
    )


@pytest.mark.parametrize(
    ("responses", "status", "attempts", "pauses"),
    [
        ([OK_RESPONSE], "ok", 1, []),
        (
            [
                make_rate_limit_response(2),
                make_rate_limit_response(None),
                make_rate_limit_response(60),
                OK_RESPONSE,
            ],
            "ok",
            4,
            [2.5, 5.5, 60.5],
        ),
        (
            [make_rate_limit_response(1), make_rate_limit_response(60.1), OK_RESPONSE],
            "exhausted",
            2,
            [1.5],
        ),
        ([make_rate_limit_response(0)] * 7 + [OK_RESPONSE], "ok", 8, [0.5] * 7),
        ([make_rate_limit_response(0)] * 8 + [OK_RESPONSE], "exhausted", 8, [0.5] * 8),
        ([ModelResponse(200, None), OK_RESPONSE], "error", 1, []),
        ([ModelResponse(500, "text"), OK_RESPONSE], "error", 1, []),
        ([make_rate_limit_response(1), None], "error", 1, [1.5]),
        ([], "error", 1, []),
    ],
)
def test_retry_policy(responses, status, attempts, pauses):
    recorded_pauses = []
    outcome = call_with_retries(
        lambda request: responses[request.attempt],
        REQUEST,
        CallPolicy(wait=recorded_pauses.append),
        8,
    )
    assert (outcome.status, outcome.reply) == (
        status,
        "fine" if status == "ok" else None,
    )
    assert outcome.attempts == len(json.loads(outcome.calls)) == attempts
    assert (outcome.paused_s, recorded_pauses) == (sum(pauses), pauses)


def test_each_worker_is_throttled_to_its_share_of_token_quota():
    policy = CallPolicy(pace_s=3, workers=4, quota=Quota(tokens_per_minute=6_000))
    assert policy.pause_after(REQUEST, ModelResponse(200, "", total_tokens=500)) == 20
    assert policy.pause_after(REQUEST, ModelResponse(200, "", total_tokens=5)) == 3
    with pytest.raises(ValueError, match="workers"):
        CallPolicy(quota=Quota())


def test_token_usage_across_workers_stays_within_per_minute_quota():
    rng, token_usage = Random(1), []
    for _ in range(8):
        pauses = []
        policy = CallPolicy(
            workers=8, quota=Quota(tokens_per_minute=6_000), wait=pauses.append
        )

        def fake_client(request: ModelRequest, worker_pauses=pauses) -> ModelResponse:
            token_usage.append((sum(worker_pauses), len(request.prompt) // 4))
            return ModelResponse(200, "fine", total_tokens=token_usage[-1][1])

        for _batch in range(3):
            requests = [
                ModelRequest(str(n), "role", "word" * rng.randint(20, 400))
                for n in range(40)
            ]
            assert len(list(process_requests(fake_client, requests, policy, 40))) == 40

    tokens_per_minute = [
        sum(tokens for ts, tokens in token_usage if start <= ts < start + 59.999)
        for start, _ in token_usage
    ]
    assert 4_500 < max(tokens_per_minute) <= 6_000


@pytest.mark.parametrize(
    ("header", "body", "seconds"),
    [
        ("7", "try again in 1s", 7),
        (None, "Please try again in 250ms.", 0.25),
        ("tomorrow", "try again in 1h2m3.5s", 3723.5),
        (None, "slow down", None),
    ],
)
def test_parse_retry_delay(header, body, seconds):
    assert parse_retry_delay(header, body) == seconds


def make_chat_client(open_url) -> ChatClient:
    # The URL and API key are dummy values.
    return ChatClient(
        "https://model.invalid/chat", "small", "made-up-key", open_url=open_url
    )


def test_chat_client_sends_prompt_and_parses_response():
    def open_url(request, timeout):
        assert request.get_header("Authorization") == "Bearer made-up-key"
        assert json.loads(request.data)["messages"] == [
            {"role": "user", "content": "a prompt"}
        ]
        payload = {
            "choices": [{"message": {"content": "devops"}}],
            "usage": {"total_tokens": 9},
        }
        return io.BytesIO(json.dumps(payload).encode())

    assert make_chat_client(open_url)(REQUEST) == ModelResponse(200, "devops", None, 9)
    assert "made-up-key" not in repr(make_chat_client(open_url))


def test_chat_client_reports_rate_limits_and_timeouts():
    def raise_rate_limit(request, timeout):
        raise HTTPError(
            request.full_url, 429, "", Message(), io.BytesIO(b"try again in 2s")
        )

    def raise_timeout(request, timeout):
        raise TimeoutError

    assert make_chat_client(raise_rate_limit)(REQUEST) == make_rate_limit_response(2)
    assert make_chat_client(raise_timeout)(REQUEST) == ModelResponse(None)
