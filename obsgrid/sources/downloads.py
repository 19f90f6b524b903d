"""Download a table of URLs in parallel, from the network or from a mirror.

Each result has its body inline in `content` or, if it is large, in the `stored_at` folder.
`transfers.iter_body_blocks` reads either form inside a task.
"""

import base64
import re
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from string import punctuation
from typing import Protocol
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    octet_length,
    pmod,
    substr,
    when,
    xxhash64,
)

from obsgrid.functions.urls import is_safe_name, url_file_name, url_host, url_scheme
from obsgrid.operators.joins import broadcast_if_small
from obsgrid.session import checkpoint
from obsgrid.sources import transfers
from obsgrid.sources.overload import RetryingOpener
from obsgrid.sources.storage import qualify_path
from obsgrid.sources.tables import write_table

# Values of a download's `status` column. The last two mark URLs rejected before any request is sent.
OK = "ok"
NOT_FOUND = "not_found"
REFUSED = "refused"
UNREACHABLE = "unreachable"
UNSAFE_NAME = "unsafe_name"
BAD_SCHEME = "bad_scheme"

WEB_SCHEMES = ("https", "http")

_RESPONSE_DDL = (
    "url string, start long, status string, error string, content binary, stored_at string, "
    "byte_count long, content_md5 string"
)
_RESPONSE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "start": pa.int64(),
        "status": pa.string(),
        "error": pa.string(),
        "content": pa.binary(),
        "stored_at": pa.string(),
        "byte_count": pa.int64(),
        "content_md5": pa.string(),
    }
)
# HTTP statuses unrelated to the file itself: timeouts, overload, and server or gateway errors.
_TRANSIENT_HTTP_CODES = (408, 425, 429, 500, 502, 503, 504)
_STATUS_BY_HTTP_CODE = {404: NOT_FOUND, 410: NOT_FOUND} | dict.fromkeys(
    (None, *_TRANSIENT_HTTP_CODES), UNREACHABLE
)
_METADATA_COLUMNS = ["url", "status", "error", "byte_count", "content_md5"]
_BASE64_MD5_PATTERN = re.compile(r"[A-Za-z0-9+/]{22}==")


class DownloadSource(Protocol):
    """A source of downloads and the URL schemes it allows."""

    schemes: tuple[str, ...]

    def request(self, requests: DataFrame, spool: str | None) -> DataFrame:
        """Request each `url` once, from byte offset `start`. Large bodies are written under `spool`, if given.

        Adds `status`, `error`, `content`, `stored_at`, `byte_count` and `content_md5`.
        """

    def describe(self, urls: DataFrame) -> DataFrame:
        """Return the `status` of each distinct `url`, with its `error` or its `byte_count` and `content_md5`."""


@dataclass(frozen=True)
class NetworkSource:
    """Downloads over the network, with at most `connections` open cluster-wide and `per_host` to any one host.

    A request backs off for up to `patience_seconds` if the host reports overload. `opener` is a factory for
    each task's `urllib` opener, for configuring proxies or credentials.
    """

    connections: int = 32
    per_host: int = 4
    timeout_seconds: float = 60.0
    schemes: tuple[str, ...] = WEB_SCHEMES
    segment_bytes: int = transfers.SEGMENT_BYTES
    opener: Callable[[], urllib.request.OpenerDirector] | None = None
    patience_seconds: float = 60.0

    def request(self, requests: DataFrame, spool: str | None) -> DataFrame:
        fetch = partial(
            transfers.download_with_resume,
            spool=spool,
            segment_bytes=self.segment_bytes,
        )
        return self._in_lanes(requests.select("url", "start"), fetch)

    def describe(self, urls: DataFrame) -> DataFrame:
        """Fetch file metadata. Without a `Content-MD5` header, the body is streamed, hashed and discarded."""
        return self._in_lanes(urls.select("url"), _fetch_metadata).select(
            *_METADATA_COLUMNS
        )

    def _in_lanes(self, requests: DataFrame, fetch: Callable[..., dict]) -> DataFrame:
        """Run requests sequentially within each partition, limiting each host's URLs to `per_host` partitions."""

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            opener = (
                self.opener
                or partial(
                    urllib.request.build_opener, SafeRedirectHandler(self.schemes)
                )
            )()
            open_url = RetryingOpener(
                partial(opener.open, timeout=self.timeout_seconds),
                self.patience_seconds,
            )
            for request in (
                request for batch in batches for request in batch.to_pylist()
            ):
                response = request | try_request(partial(fetch, open_url), **request)
                yield pa.RecordBatch.from_pylist([response], _RESPONSE_SCHEMA)

        salted_host_hash = F.hash(url_host(col("url"))) + pmod(
            xxhash64("url"), lit(self.per_host)
        )
        partitioned = requests.repartitionById(
            self.connections, pmod(salted_host_hash, lit(self.connections)).cast("int")
        )
        return partitioned.mapInArrow(fetch_partition, _RESPONSE_DDL)


@dataclass(frozen=True)
class MirrorSource:
    """Serves downloads from a mirror table with one row per `url`. Null `content` marks a refused URL."""

    files: DataFrame
    schemes: tuple[str, ...] = WEB_SCHEMES

    def request(self, requests: DataFrame, spool: str | None) -> DataFrame:
        # An outer join would shuffle the entire mirror, however few files are requested.
        matched = self.files.select("url", "content").join(
            broadcast_if_small(requests), "url"
        )
        matched = matched.withColumn(
            "status", when(col("content").isNull(), REFUSED).otherwise(OK)
        )
        unmatched = requests.join(self.files, "url", "left_anti").withColumn(
            "status", lit(NOT_FOUND)
        )
        error = when(col("status") == REFUSED, "the mirror has no content for this URL")
        error = error.when(
            col("status") == NOT_FOUND, "the mirror does not know this URL"
        )
        content = substr("content", (col("start") + 1).cast("int"))
        response_columns = {
            "error": error,
            "content": content,
            "stored_at": lit(None).cast("string"),
            "byte_count": octet_length(content).cast("long"),
            "content_md5": md5(content),
        }
        responses = matched.unionByName(unmatched, allowMissingColumns=True)
        return responses.withColumns(response_columns).select(*_RESPONSE_SCHEMA.names)

    def describe(self, urls: DataFrame) -> DataFrame:
        return self.request(urls.select("url", lit(0).alias("start")), None).select(
            *_METADATA_COLUMNS
        )


def download(
    urls: DataFrame,
    source: DownloadSource,
    path: str,
    safe_names_only: bool = True,
    spool: str | None = None,
    start: Column | int = 0,
) -> DataFrame:
    """Download each distinct `url` from byte offset `start`, retry failures once, and persist the results.

    Returns the table written to `path`, so reusing it never triggers another download. It has one row per URL
    and offset, with `file_name` and the columns added by `DownloadSource.request`. Large bodies are written to
    `<path>/_bodies`, or to a shared `spool` folder that lets runs resume each other's interrupted transfers.
    """
    requests = urls.select("url", lit(start).cast("long").alias("start"))
    is_unsafe = lit(safe_names_only) & ~is_safe_name(url_file_name(col("url")))
    return _download_with_retry(
        requests,
        is_unsafe,
        source,
        path,
        qualify_path(urls.sparkSession, spool or f"{path}/_bodies"),
    )


def download_pages(urls: DataFrame, source: DownloadSource, path: str) -> DataFrame:
    """Like `download`, for index pages. Link extraction needs the whole page, so bodies are always in `content`."""
    requests = urls.select("url", lit(0).cast("long").alias("start"))
    return _download_with_retry(requests, lit(False), source, path, spool=None)


def describe(urls: DataFrame, source: DownloadSource, path: str) -> DataFrame:
    """Fetch the size and checksum of each distinct `url` with an allowed scheme, and persist the results."""
    allowed_urls = urls.select("url").filter(
        url_scheme(col("url")).isin(*source.schemes)
    )
    return write_table(source.describe(allowed_urls.distinct()), path)


class SafeRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Follows redirects only to allowed URL schemes; any other redirect is treated as a refused request."""

    def __init__(self, schemes: tuple[str, ...]) -> None:
        self.schemes = schemes

    def redirect_request(self, request, body, code, message, headers, new_url):
        if urlsplit(new_url).scheme not in self.schemes:
            raise urllib.error.HTTPError(
                request.full_url, code, f"redirected to {new_url}", headers, body
            )
        return super().redirect_request(request, body, code, message, headers, new_url)


def try_request(fetch: Callable[..., dict], url: str, **kwargs: int) -> dict:
    """Fetch a URL and return its `status`, with either the response fields or the `error`."""
    if url.startswith("file:") and url.endswith("/"):
        # A locally mounted mirror stores each directory listing in the index file a web server would serve.
        url += "index.html"
    try:
        return {"status": OK, **fetch(quote(url, safe=punctuation), **kwargs)}
    except transfers.TransferError as error:
        return {
            "status": _STATUS_BY_HTTP_CODE.get(
                transfers.get_http_status(error), REFUSED
            ),
            "error": str(error),
        }


def _download_with_retry(
    requests: DataFrame,
    is_unsafe: Column,
    source: DownloadSource,
    path: str,
    spool: str | None,
) -> DataFrame:
    def write_attempt(results: DataFrame, attempt: int) -> DataFrame:
        return write_table(
            results.withColumn("file_name", url_file_name(url)),
            f"{path}/attempt={attempt}",
        )

    url = col("url")
    is_valid = col("status").isNull()
    rejection_status = when(is_unsafe, UNSAFE_NAME).when(
        ~url_scheme(url).isin(*source.schemes), BAD_SCHEME
    )
    validated = checkpoint(requests.distinct().withColumn("status", rejection_status))
    results = source.request(validated.filter(is_valid).drop("status"), spool)
    first_attempt = write_attempt(
        results.unionByName(validated.filter(~is_valid), allowMissingColumns=True), 1
    )

    is_failed = col("status").isin(NOT_FOUND, REFUSED, UNREACHABLE)
    second_attempt = write_attempt(
        source.request(first_attempt.filter(is_failed).select("url", "start"), spool), 2
    )
    return first_attempt.filter(~is_failed).unionByName(second_attempt)


def _fetch_metadata(open_url: transfers.UrlOpener, url: str) -> dict:
    with transfers.open_or_raise(open_url, url, method="HEAD") as response:
        length, checksum = (
            response.headers.get(name, "") for name in ("Content-Length", "Content-MD5")
        )
    if length.isdecimal() and _BASE64_MD5_PATTERN.fullmatch(checksum):
        return {
            "byte_count": int(length),
            "content_md5": base64.b64decode(checksum).hex(),
        }
    return transfers.fetch_size_and_md5(open_url, url)
