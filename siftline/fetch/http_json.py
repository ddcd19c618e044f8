"""Fetch JSON documents with HTTP GET."""

import io
import json
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from http.client import HTTPConnection, HTTPException, HTTPResponse, HTTPSConnection
from socket import socket
from ssl import SSLEOFError
from typing import Any, NoReturn
from urllib.parse import quote, urlsplit, urlunsplit

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace, url_encode

from siftline.fetch.calls import FetchRequest, FetchError, FetchPolicy
from siftline.fetch.service import Service, fetch_keys

_CONNECTIONS = {"http": HTTPConnection, "https": HTTPSConnection}


def decode_json_response(status: int | None, body: str | None) -> Any:
    """Return the parsed body of a 2xx response with valid JSON; raise ``FetchError`` otherwise."""
    if status is None:
        raise FetchError("no_reply", "the service gave no answer")
    if not 200 <= status <= 299:
        raise FetchError("bad_status", f"HTTP status {status}")
    try:
        return json.loads(body or "", parse_constant=_reject_json_constant)
    except (ValueError, RecursionError) as exc:
        raise FetchError("bad_json", f"the body is not JSON: {exc}") from exc


def _reject_json_constant(name: str) -> NoReturn:
    raise ValueError(f"{name} is no JSON value")


class HttpJsonFetcher:
    """Fetches JSON from ``url_template``, replacing ``{key}`` or ``{id}`` with the URL-encoded key.

    Requests within a task share a pool of keep-alive connections. An idle connection closed by the
    server is replaced within the same attempt. The timeout covers the entire response.
    Redirects are not followed.
    """

    def __init__(self, url_template: str, headers: Mapping[str, str] | None = None):
        self.url_template = url_template.replace("{id}", "{key}")
        url = urlsplit(self.url_template)
        self._scheme, self._host = url.scheme, url.netloc
        self._target = urlunsplit(("", "", url.path or "/", url.query, ""))
        if self._scheme not in _CONNECTIONS or "{key}" not in self._target:
            raise ValueError(
                f"need an HTTP URL with {{key}} in its path or query: {url_template}"
            )
        self._headers = {"Accept": "application/json", **(headers or {})}
        self._idle: list[HTTPConnection] = []

    def __call__(self, request: FetchRequest) -> str:
        target = self._target.replace("{key}", quote(str(request.key), safe=""))
        try:
            status, payload = self._get(target, time.monotonic() + request.timeout_s)
        except (OSError, HTTPException) as exc:
            kind = "timeout" if isinstance(exc, TimeoutError) else "no_reply"
            raise FetchError(kind, f"GET {target}: {exc!r}") from exc
        try:
            body = payload.decode()
        except UnicodeDecodeError:
            body = None
        decode_json_response(status, body)
        return body

    def open_connection(self, timeout_s: float) -> HTTPConnection:
        """Create a new connection. Override this to use a proxy or a custom TLS context."""
        return _CONNECTIONS[self._scheme](self._host, timeout=timeout_s)

    def _get(self, target: str, deadline: float) -> tuple[int, bytes]:
        try:
            connection = self._idle.pop()
            response = self._ask(connection, target, deadline)
        except (IndexError, ConnectionError, SSLEOFError):
            connection = self.open_connection(_remaining_timeout(deadline))
            response = self._ask(connection, target, deadline)
        with _close_on_error(connection):
            result = response.status, response.read()
        if not response.will_close:
            self._idle.append(connection)
        return result

    def _ask(
        self, connection: HTTPConnection, target: str, deadline: float
    ) -> HTTPResponse:
        def create_response_with_deadline(sock: socket, **kwargs: Any) -> HTTPResponse:
            response = HTTPResponse(sock, **kwargs)
            response.fp = io.BufferedReader(
                _DeadlineReader(response.fp, sock, deadline)
            )
            return response

        with _close_on_error(connection):
            connection.response_class = create_response_with_deadline
            if connection.sock is not None:
                connection.sock.settimeout(_remaining_timeout(deadline))
            connection.request("GET", target, headers=self._headers)
            return connection.getresponse()


class _DeadlineReader(io.RawIOBase):
    """Limits each read to the remaining time, so a slow response cannot exceed the deadline."""

    def __init__(self, source: io.BufferedIOBase, sock: socket, deadline: float):
        self._source = source
        self._sock = sock
        self._deadline = deadline

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._sock.settimeout(_remaining_timeout(self._deadline))
        return self._source.readinto1(buffer)

    def close(self) -> None:
        self._source.close()
        super().close()


@contextmanager
def _close_on_error(connection: HTTPConnection) -> Iterator[None]:
    try:
        yield
    except BaseException:
        connection.close()
        raise


def _remaining_timeout(deadline: float) -> float:
    if (remaining_s := deadline - time.monotonic()) <= 0:
        raise TimeoutError
    return remaining_s


def fetch_urls(
    df: DataFrame, key: str, service: Service, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Run ``fetch_keys`` on a service with an ``HttpJsonFetcher``, and add each key's ``url``."""
    encoded_key = url_encode(col(key).cast("string"))
    for form_encoding, path_encoding in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded_key = replace(encoded_key, lit(form_encoding), lit(path_encoding))
    url = replace(lit(service.fetcher.url_template), lit("{key}"), encoded_key)
    outcomes = fetch_keys(df, key, service, policy)
    return outcomes.select(key, url.alias("url"), *outcomes.columns[1:])
