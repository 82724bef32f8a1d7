"""Call an external scorer from Spark executors."""

from __future__ import annotations

import json
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import concat, lit, md5

from touchcredit.operators.phases import DEFAULT_RULES, Rule
from touchcredit.operators.requests import DEFAULT_BATCH_SIZE

HTTP_OK = 200
MAX_ERROR_LENGTH = 2000
# Each task prefetches this many requests per thread so that no thread sits idle.
REQUESTS_PER_THREAD = 2


@dataclass(frozen=True)
class ScoringRequest:
    """A single attempt to score a batch. `attempt` is 1-based."""

    batch_id: int
    attempt: int
    conv_type_id: str
    body: str = field(repr=False)
    api_key: str = field(repr=False)


class HttpRefusal(ConnectionError):
    """Raised when the service responds with an error `status` or an invalid `body`."""

    def __init__(self, status: int, body: str):
        super().__init__(f"status {status}: {body}")
        self.status, self.body = status, body


class ScoringResult(NamedTuple):
    """A batch's result: the response `body` on success, or the last `error` and any error response body (`refusal`)."""

    attempts: int
    http_status: int | None = None
    body: str | None = None
    error: str | None = None
    refusal: str | None = None


SCORING_RESULT_SCHEMA = (
    "attempts int, http_status int, body string, error string, refusal string"
)

# A scorer returns the raw JSON response to a request, or raises if the attempt fails.
Scorer = Callable[[ScoringRequest], str]


@dataclass(frozen=True)
class HttpScorer:
    """HTTP client for a scoring service. Raises `HttpRefusal` on an error status or a non-JSON body."""

    url: str
    timeout: float = 30

    def __post_init__(self) -> None:
        if urllib.parse.urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError("the scorer's URL must start with https:// or http://")

    def __call__(self, request: ScoringRequest) -> str:
        query = urllib.parse.urlencode({"conv_type_id": request.conv_type_id})
        http_request = urllib.request.Request(
            f"{self.url}{'&' if '?' in self.url else '?'}{query}",
            data=request.body.encode(),
            headers={"Content-Type": "application/json"},
        )
        # Avoid leaking the API key to another host on a redirect.
        http_request.add_unredirected_header("x-api-key", request.api_key)
        try:
            with urllib.request.urlopen(http_request, timeout=self.timeout) as response:
                response_body = response.read().decode()
        except urllib.error.HTTPError as http_error:
            with http_error:
                raise HttpRefusal(
                    http_error.code, http_error.read().decode(errors="replace")
                ) from http_error
        try:
            json.loads(response_body)
        except ValueError as parse_error:
            raise HttpRefusal(HTTP_OK, response_body) from parse_error
        return response_body


def last_touch_scorer(request: ScoringRequest) -> str:
    """Assign all credit to each order's converting touch. Requires no service, so it is useful for trial runs."""
    credit = [
        {
            "conversion_id": record["conversion_id"],
            "session_id": record["session_id"],
            "ihc": record["conversion"],
        }
        for record in json.loads(request.body)["customer_journeys"]
    ]
    return json.dumps({"statusCode": 200, "value": credit})


@dataclass(frozen=True)
class ScoringService:
    """A scorer with its credentials, batching and retry policy.

    Each task keeps up to `threads` requests in flight, so the scorer must be thread-safe. `max_parallel`
    caps concurrent requests across all tasks. Responses are saved every `batches_per_save` batches per task.
    """

    scorer: Scorer
    api_key: str = field(default="", repr=False)
    conv_type_id: str = ""
    batch_size: int = DEFAULT_BATCH_SIZE
    whole_journeys: bool = False
    max_attempts: int = 3
    retry_delay: float = 5
    max_parallel: int | None = None
    rules: Mapping[str, Rule] = field(default_factory=DEFAULT_RULES.copy)
    threads: int = 4
    batches_per_save: int = 1000

    def __post_init__(self) -> None:
        limits = (
            self.batch_size,
            self.max_attempts,
            self.max_parallel or 1,
            self.threads,
            self.batches_per_save,
        )
        if min(limits) < 1 or self.retry_delay < 0:
            raise ValueError(
                "sizes, attempts and parallelism must be at least 1, and retry_delay at least 0"
            )

    @property
    def tasks(self) -> int | None:
        """Maximum number of tasks sending requests concurrently, or None if unlimited."""
        return (
            math.ceil(self.max_parallel / self.threads) if self.max_parallel else None
        )

    def request_digest(self) -> Column:
        """Return a `request` column that hashes the scorer's identity, the conversion type and the request body."""
        scorer_id = getattr(self.scorer, "url", None) or getattr(
            self.scorer, "__qualname__", type(self.scorer).__name__
        )
        return md5(
            concat(lit(json.dumps([scorer_id, self.conv_type_id])), "body")
        ).alias("request")

    def send(self, requests: DataFrame) -> DataFrame:
        """Send each request and replace its `body` with the fields of its `ScoringResult`.

        Every action on the result calls the scorer, so materialize it before use. If Spark reruns
        a task, that task's requests are sent again.
        """
        if self.tasks:
            requests = requests.repartition(self.tasks, "batch_id")
        # The RDD API streams a few megabytes at a time to Python; an Arrow batch would hold thousands of large bodies.
        results = requests.rdd.mapPartitions(self._answer_all)
        return results.toDF(
            f"{requests.drop('body').schema.toDDL()}, {SCORING_RESULT_SCHEMA}"
        )

    def answer(self, batch_id: int, body: str) -> ScoringResult:
        """Score one batch, trying up to `max_attempts` times. Redact the API key if the service echoes it."""
        for attempt in range(1, self.max_attempts + 1):
            if attempt > 1:
                time.sleep(self.retry_delay)
            try:
                response = self.scorer(
                    ScoringRequest(
                        batch_id, attempt, self.conv_type_id, body, self.api_key
                    )
                )
                if not isinstance(response, str):
                    raise TypeError(
                        f"the scorer returned {type(response).__name__} instead of text"
                    )
            except Exception as exc:
                last_exc = exc
            else:
                # Skip redaction if the key also appears in the request data, since it would corrupt ids.
                return ScoringResult(
                    attempt,
                    HTTP_OK,
                    response if self.api_key in body else self._masked(response),
                )
        error = self._masked(f"{type(last_exc).__name__}: {last_exc}")[
            :MAX_ERROR_LENGTH
        ]
        if isinstance(last_exc, HttpRefusal):
            return ScoringResult(
                self.max_attempts,
                last_exc.status,
                error=error,
                refusal=self._masked(last_exc.body),
            )
        return ScoringResult(self.max_attempts, error=error)

    def _masked(self, text: str) -> str:
        """Redact the API key from `text` in its raw, JSON-escaped and URL-encoded forms."""
        json_escaped = json.dumps(self.api_key)[1:-1]
        url_encoded = urllib.parse.quote(self.api_key, safe="")
        for key_form in filter(
            None,
            (self.api_key, json_escaped, json_escaped.replace("/", r"\/"), url_encoded),
        ):
            text = text.replace(key_form, "***")
        return text

    def _answer_all(self, requests: Iterable[Row]) -> Iterator[tuple]:
        """Score requests concurrently and yield the results. The queue is bounded, and a slow call blocks no others."""

        def score_request(request: dict) -> tuple:
            result = self.answer(request["batch_id"], request.pop("body"))
            return (*request.values(), *result)

        threads, pending = (
            self.max_parallel // self.tasks if self.tasks else self.threads
        ), set()
        with ThreadPoolExecutor(threads) as pool:
            for request in requests:
                pending.add(pool.submit(score_request, request.asDict()))
                if len(pending) >= REQUESTS_PER_THREAD * threads:
                    done, pending = wait(pending, return_when=FIRST_COMPLETED)
                    yield from (future.result() for future in done)
            yield from (future.result() for future in pending)
