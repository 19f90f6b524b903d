"""Stream a response body to shared storage from within a task, without buffering all of it in memory.

A body smaller than `SEGMENT_BYTES` is returned inline in the row's `content` column. A larger one is written
incrementally to segment files named by byte offset, and the row's `stored_at` column holds their directory.
The directory name is derived from the URL and the remote file version, so a later task or run can resume an
earlier download, and bytes from different versions are never mixed.
"""

import hashlib
import http.client
import re
import urllib.error
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.request import Request

from obsgrid.sources.storage import resolve_arrow_path, open_atomic_write

SEGMENT_BYTES = 8 << 20

_BLOCK_BYTES = 1 << 16
_CONTENT_RANGE_PATTERN = re.compile(r"bytes ([0-9]+)-[0-9]+/([0-9]+|\*)")
_NETWORK_ERRORS = (OSError, ValueError, http.client.HTTPException)

UrlOpener = Callable[[Request], BinaryIO]


class TransferError(Exception):
    """A server or network failure, chained to any underlying error. Storage errors propagate unwrapped."""


class FileVersion(NamedTuple):
    """The HTTP validator (ETag or Last-Modified) and length that identify a version of a remote file."""

    validator: str | None
    length: int | None

    @property
    def is_known(self) -> bool:
        """Whether both fields are set, which is required to resume a download on a new connection."""
        return None not in self


def download_with_resume(
    open_url: UrlOpener, url: str, start: int, spool: str | None, segment_bytes: int
) -> dict:
    """Download a URL from offset `start` and return `byte_count`, `content_md5`, and `content` or `stored_at`.

    A dropped connection is resumed with a range request, as long as each attempt makes progress and the file
    version is unchanged. Without a `spool` directory, the body is kept in memory regardless of its size.
    """
    response, range_start, version = _open_range_request(open_url, url, start)
    spool_key = repr((url, start, *version)) if version.is_known else uuid.uuid4().hex
    segment_dir = spool and f"{spool}/{hashlib.sha256(spool_key.encode()).hexdigest()}"
    body = _SpooledBody(segment_dir, segment_bytes)
    if (
        segment_dir
        and version.is_known
        and version.length - start >= segment_bytes
        and body.resume()
    ):
        response.close()
        response = None
    try:
        while response is not None or start + body.size < version.length:
            if response is None:
                response, range_start, new_version = _open_range_request(
                    open_url, url, start + body.size, version.validator
                )
                if new_version != version:
                    response.close()
                    raise TransferError("the file changed during its download")
            previous_size = body.size
            try:
                for block in _iter_response_blocks(
                    response, range_start, start + body.size, version.length
                ):
                    body.add(block)
                break
            except TransferError:
                if body.size == previous_size or not version.is_known:
                    raise
                response = None
    except TransferError:
        body.suspend()
        raise
    return body.finish()


def iter_body_blocks(
    content: bytes | None, stored_at: str | None, byte_count: int
) -> Iterator[bytes]:
    """Yield a downloaded body in blocks of bounded size, from inline content or from segment files."""
    size = 0
    for block in [content] if stored_at is None else _iter_segments(stored_at):
        size += len(block)
        yield block
    if size != byte_count:
        raise OSError(f"{stored_at} holds {size} bytes instead of {byte_count}")


def iter_segment_files(stored_at: str, byte_count: int) -> Iterator[tuple[int, str]]:
    """Yield each segment's offset and path without reading it, so a body can be split across tasks."""
    offset = 0
    while offset != byte_count:
        filesystem, path = resolve_arrow_path(
            segment_uri := f"{stored_at}/{offset:016}"
        )
        if not (size := filesystem.get_file_info(path).size):
            raise OSError(f"{stored_at} holds {offset} bytes instead of {byte_count}")
        yield offset, segment_uri
        offset += size


def fetch_size_and_md5(open_url: UrlOpener, url: str) -> dict:
    """Stream a remote file in full and return its `byte_count` and `content_md5`."""
    response, range_start, version = _open_range_request(open_url, url, 0)
    size, digest = 0, hashlib.md5()
    for block in _iter_response_blocks(response, range_start, 0, version.length):
        size += len(block)
        digest.update(block)
    return {"byte_count": size, "content_md5": digest.hexdigest()}


def open_or_raise(open_url: UrlOpener, url: str, **request_kwargs: object) -> BinaryIO:
    """Send a request and return the response, wrapping network errors in TransferError."""
    try:
        return open_url(Request(url, **request_kwargs))
    except _NETWORK_ERRORS as error:
        raise TransferError(str(error)) from error


def get_http_status(error: TransferError) -> int | None:
    """Return the error's HTTP status code, if any. A missing local file maps to 404."""
    cause = error.__cause__
    if isinstance(cause, urllib.error.HTTPError):
        return cause.code
    return (
        404 if isinstance(getattr(cause, "reason", None), FileNotFoundError) else None
    )


class _SpooledBody:
    """A download buffer that spills full segments to storage and keeps the remainder in memory."""

    def __init__(self, segment_dir: str | None, segment_bytes: int) -> None:
        self.folder = segment_dir
        self.segment_bytes = segment_bytes
        self.size = 0
        self.held = bytearray()
        self.digest = hashlib.md5()

    def resume(self) -> bool:
        """Restore state from previously stored segments and return whether any data was found."""
        for segment in _iter_segments(self.folder):
            self.size += len(segment)
            self.digest.update(segment)
        self.add(_read_if_exists(f"{self.folder}/{self.size:016}.partial"))
        return self.size > 0

    def add(self, block: bytes) -> None:
        self.size += len(block)
        self.held += block
        self.digest.update(block)
        while self.folder and len(self.held) >= self.segment_bytes:
            self._store(self.held[: self.segment_bytes])
            del self.held[: self.segment_bytes]

    def suspend(self) -> None:
        if 0 < len(self.held) < self.size:
            self._store(self.held, ".partial")

    def finish(self) -> dict:
        metadata = {"byte_count": self.size, "content_md5": self.digest.hexdigest()}
        if len(self.held) == self.size:
            return metadata | {"content": bytes(self.held)}
        if self.held:
            self._store(self.held)
        return metadata | {"stored_at": self.folder}

    def _store(self, data: bytearray, suffix: str = "") -> None:
        with open_atomic_write(
            *resolve_arrow_path(
                f"{self.folder}/{self.size - len(self.held):016}{suffix}"
            )
        ) as file:
            file.write(data)


def _open_range_request(
    open_url: UrlOpener, url: str, offset: int, if_range: str | None = None
) -> tuple[BinaryIO, int, FileVersion]:
    """Request bytes from `offset` and return the response, its actual start offset, and the file version."""
    headers = {"Range": f"bytes={offset}-" if offset else None, "If-Range": if_range}
    response = open_or_raise(
        open_url, url, headers={name: value for name, value in headers.items() if value}
    )
    range_match = _CONTENT_RANGE_PATTERN.fullmatch(
        response.headers.get("Content-Range", "")
    )
    range_start, length = (
        range_match.groups()
        if range_match
        else ("0", response.headers.get("Content-Length", ""))
    )
    if int(range_start) > offset:
        response.close()
        raise TransferError(
            f"asked for the bytes from {offset}, but got those from {range_start}"
        )
    etag = response.headers.get("ETag", "W/")
    validator = response.headers.get("Last-Modified") if etag.startswith("W/") else etag
    return (
        response,
        int(range_start),
        FileVersion(validator, int(length) if length.isdecimal() else None),
    )


def _iter_response_blocks(
    response: BinaryIO, offset: int, requested_offset: int, length: int | None
) -> Iterator[bytes]:
    """Yield bytes from `requested_offset` on. The response's `offset` is lower if the server ignores ranges."""
    try:
        with response:
            while block := response.read1(_BLOCK_BYTES):
                yield block[max(0, requested_offset - offset) :]
                offset += len(block)
    except _NETWORK_ERRORS as error:
        raise TransferError(str(error)) from error
    # A prematurely closed connection can look like a normal EOF.
    if length is not None and offset < length:
        raise TransferError(f"the transfer ended at byte {offset} of {length}")


def _iter_segments(segment_dir: str) -> Iterator[bytes]:
    offset = 0
    while segment := _read_if_exists(f"{segment_dir}/{offset:016}"):
        yield segment
        offset += len(segment)


def _read_if_exists(uri: str) -> bytes:
    filesystem, path = resolve_arrow_path(uri)
    try:
        with filesystem.open_input_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return b""
