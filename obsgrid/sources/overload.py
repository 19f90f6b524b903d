"""Retry requests to overloaded hosts with backoff, instead of adding load or failing the download."""

import copy
import math
import time
from collections.abc import Mapping
from email.utils import mktime_tz, parsedate_tz
from typing import BinaryIO
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request

from obsgrid.sources.transfers import UrlOpener

# HTTP 429 Too Many Requests and 503 Service Unavailable.
_OVERLOADED = (429, 503)


class RetryingOpener:
    """Per-task URL opener that retries overloaded hosts with exponential backoff.

    A `Retry-After` header is honoured for all URLs on that host. A request fails if its total wait
    would exceed `patience` seconds.
    """

    def __init__(self, open_url: UrlOpener, patience: float) -> None:
        self._open_url = open_url
        self._patience = patience
        self._not_before: dict[str, float] = {}

    def __call__(self, request: Request) -> BinaryIO:
        host = urlsplit(request.full_url).netloc.lower()
        deadline = time.monotonic() + self._patience
        backoff = self._patience / 64
        last_error: OSError = ConnectionError(
            f"{host} is overloaded, and has asked not to be called yet"
        )
        while (retry_at := self._not_before.get(host, -math.inf)) <= deadline:
            time.sleep(max(0.0, retry_at - time.monotonic()))
            try:
                # Copy the request, because the opener mutates it when sending through a proxy.
                return self._open_url(copy.deepcopy(request))
            except HTTPError as error:
                if error.code not in _OVERLOADED:
                    raise
                error.close()
                self._not_before[host] = time.monotonic() + max(
                    backoff, _parse_retry_after(error.headers)
                )
                last_error, backoff = error, min(2 * backoff, self._patience / 2)
        raise last_error


def _parse_retry_after(headers: Mapping[str, str]) -> float:
    """Parse `Retry-After` (seconds or an HTTP date) into a delay in seconds, or 0 if it is missing or invalid."""
    value = headers.get("Retry-After", "").strip()
    try:
        return (
            float(value)
            if value.isdecimal()
            else mktime_tz(parsedate_tz(value)) - time.time()
        )
    except (TypeError, ValueError, OverflowError):
        return 0.0
