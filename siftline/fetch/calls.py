"""The fetcher interface and a per-task runner with concurrency limits, timeouts and retries."""

import asyncio
import inspect
import json
from collections.abc import Awaitable, Callable, Iterable
from concurrent.futures import Executor
from dataclasses import dataclass
from typing import Any, NamedTuple

from siftline.errors import require_at_least_one

OUTCOME_SCHEMA = "ok boolean, attempts int, body string, error string, reason string, backoff_s double"


class FetchRequest(NamedTuple):
    """A single request for a key. ``number`` is 1-based and continues from the key's prior runs."""

    key: Any
    number: int
    timeout_s: float
    context: Any = None


class FetchOutcome(NamedTuple):
    """The final result for a key: the successful response's ``body``, or the last error."""

    ok: bool
    attempts: int
    body: str | None
    error: str | None
    reason: str | None
    backoff_s: float


Fetcher = Callable[[FetchRequest], Any | Awaitable[Any]]
"""A sync or async callable that returns text or a JSON-serializable value, or raises on failure."""


class FetchError(Exception):
    """A failed request with a short ``kind`` to group by. Other errors use their class name."""

    def __init__(self, kind: str, reason: str):
        super().__init__(reason)
        self.kind = kind


@dataclass(frozen=True)
class FetchPolicy:
    """Cluster-wide concurrency limit, maximum attempts per key, request timeout and backoff."""

    max_concurrent: int = 10
    max_attempts: int = 3
    timeout_s: float = 3.0
    backoff_s: float = 0.2

    def __post_init__(self) -> None:
        require_at_least_one(
            max_concurrent=self.max_concurrent, max_attempts=self.max_attempts
        )
        if self.timeout_s <= 0 or self.backoff_s < 0:
            raise ValueError("timeout_s must be positive and backoff_s not negative")

    def wait_after(self, attempt: int) -> float:
        """Return the exponential backoff delay after a failed attempt."""
        return self.backoff_s * 2 ** (attempt - 1)

    def wait_before(self, attempt: int) -> float:
        """Return the cumulative backoff delay before an attempt."""
        return round(self.wait_after(attempt) - self.backoff_s, 9)


class FetchRunner:
    """Runs one task's requests, with at most ``max_concurrent`` in flight."""

    def __init__(
        self,
        fetcher: Fetcher,
        policy: FetchPolicy,
        max_concurrent: int,
        thread_pool: Executor,
        use_backoff: bool,
    ):
        self._fetcher = fetcher
        self._is_async = any(
            map(inspect.iscoroutinefunction, (fetcher, fetcher.__call__))
        )
        self._policy = policy
        self._slots = asyncio.Semaphore(max_concurrent)
        self._threads = thread_pool
        self._waits = use_backoff

    async def settle_all(
        self, initial_requests: Iterable[FetchRequest]
    ) -> list[FetchOutcome]:
        """Fetch all keys concurrently with retries and return their outcomes in input order."""
        return await asyncio.gather(*map(self._settle, initial_requests))

    async def _settle(self, request: FetchRequest, attempt: int = 1) -> FetchOutcome:
        total_backoff_s = self._policy.wait_before(attempt)
        try:
            return FetchOutcome(
                True,
                attempt,
                _to_utf8_safe_text(await self._make(request)),
                None,
                None,
                total_backoff_s,
            )
        except (Exception, asyncio.CancelledError) as exc:
            if asyncio.current_task().cancelling():
                raise
            if attempt == self._policy.max_attempts:
                return FetchOutcome(
                    False,
                    attempt,
                    None,
                    *_describe_error(exc, request),
                    total_backoff_s,
                )
        if self._waits:
            await asyncio.sleep(self._policy.wait_after(attempt))
        return await self._settle(
            request._replace(number=request.number + 1), attempt + 1
        )

    async def _make(self, request: FetchRequest) -> Any:
        result = (
            self._fetcher(request)
            if self._is_async
            else await self._make_in_thread(request)
        )
        if not inspect.isawaitable(result):
            return result
        async with self._slots:
            return await asyncio.wait_for(result, request.timeout_s)

    async def _make_in_thread(self, request: FetchRequest) -> Any:
        # Threads cannot be cancelled, so a timed-out request holds its slot until it finishes.
        await self._slots.acquire()
        future = asyncio.get_running_loop().run_in_executor(
            self._threads, self._fetcher, request
        )
        future.add_done_callback(lambda _: self._slots.release())
        return await asyncio.wait_for(asyncio.shield(future), request.timeout_s)


def _describe_error(exc: BaseException, request: FetchRequest) -> tuple[str, str]:
    if isinstance(exc, TimeoutError):
        return "timeout", f"no answer within {request.timeout_s:g} s"
    kind = exc.kind if isinstance(exc, FetchError) else type(exc).__name__
    return kind, _to_utf8_safe_text(str(exc) or kind)


def _to_utf8_safe_text(value: Any) -> str:
    """Convert a value to valid UTF-8 text for Arrow; an unpaired surrogate would fail the task."""
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return text.encode(errors="replace").decode()
