"""The ways in which a task gets the answer to one request.

This module is sent to the executors with the tasks, so it imports only the standard library.
"""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

# A status code and a body; both are None if nothing answered.
TransportResponse = tuple[int | None, str | None]
# Takes a request row as a mapping with at least ``url``.
Transport = Callable[[Mapping], TransportResponse]


def _is_retryable(status: int | None) -> bool:
    is_throttled = status == HTTPStatus.TOO_MANY_REQUESTS
    return status is None or is_throttled or status >= HTTPStatus.INTERNAL_SERVER_ERROR


@dataclass(frozen=True)
class HttpTransport:
    """Fetch with GET. Silence, throttling and server errors are retried, after doubling pauses."""

    timeout_seconds: float = 30.0
    retries: int = 2
    pause_seconds: float = 0.5
    headers: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, request: Mapping) -> TransportResponse:
        status, body = self._get(request["url"])
        for retry in range(self.retries):
            if not _is_retryable(status):
                break
            time.sleep(self.pause_seconds * 2**retry)
            status, body = self._get(request["url"])
        return status, body

    def _get(self, url: str) -> TransportResponse:
        try:
            request = Request(url, headers=dict(self.headers))
            with urlopen(request, timeout=self.timeout_seconds) as response:
                status = response.status or int(HTTPStatus.OK)
                content = response.read()
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException, ValueError):
            return None, None
        try:
            return status, content.decode("utf-8-sig")
        except UnicodeDecodeError:
            return status, None


def replay(request: Mapping) -> TransportResponse:
    """Answer a request with the response recorded in its own row, without any network."""
    return request["status_code"], request["body_text"]
