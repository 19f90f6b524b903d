"""An opener that plays a web host without any network. Its files and failures are made up for the tests."""

import base64
import hashlib
import io
import json
import sys
import time
import uuid
from dataclasses import dataclass, field
from email.message import Message
from pathlib import Path
from urllib.error import HTTPError
from urllib.request import Request

from pyspark import cloudpickle

# Tasks get these classes with the stub, wherever the tests are run from.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class StubHost:
    """Serves `files` by URL, and notes each request in the folder `log`, which tasks share with the test.

    A connection ends after `breaks_after` bytes, and nothing from the offset `dies_at` on is ever sent. The
    first requests get the HTTP statuses in `faults`.
    """

    files: dict[str, bytes]
    log: Path
    breaks_after: int | None = None
    dies_at: int | None = None
    ends_quietly: bool = False
    knows_ranges: bool = True
    withheld_headers: tuple[str, ...] = ()
    claimed: dict[str, bytes] = field(default_factory=dict)
    down: tuple[str, ...] = ()
    faults: tuple[int, ...] = ()
    seconds: float = 0.0

    def __call__(self) -> "StubHost":
        return self

    def open(self, request: Request, timeout: float | None = None) -> io.BytesIO:
        url, began = request.full_url, time.time()
        asked = int(
            request.get_header("Range", "bytes=0-")
            .removeprefix("bytes=")
            .removesuffix("-")
        )
        time.sleep(self.seconds)
        self.log.mkdir(exist_ok=True)
        note = [began, time.time(), request.get_method(), url, asked]
        (self.log / uuid.uuid4().hex).write_text(json.dumps(note))
        if url in self.down:
            raise TimeoutError("timed out")
        if self.faults and (count := len(list(self.log.iterdir()))) <= len(self.faults):
            raise HTTPError(url, self.faults[count - 1], "Try again", Message(), None)
        if url not in self.files:
            raise HTTPError(url, 404, "Not Found", Message(), None)
        content = self.files[url]
        digest = hashlib.md5(self.claimed.get(url, content))
        tag = f'"{digest.hexdigest()}"'
        start = (
            asked
            if self.knows_ranges and request.get_header("If-range", tag) == tag
            else 0
        )
        headers = {
            "ETag": tag,
            "Content-Length": str(len(content) - start),
            "Content-MD5": base64.b64encode(digest.digest()).decode(),
            "Content-Range": (
                f"bytes {start}-{len(content) - 1}/{len(content)}" if start else ""
            ),
        }
        sent = content[start : self.dies_at][: self.breaks_after]
        response = _StubResponse(sent)
        response.fails = len(sent) < len(content) - start and not self.ends_quietly
        response.headers = {
            name: v
            for name, v in headers.items()
            if v and name not in self.withheld_headers
        }
        return response

    def history(self) -> list[list]:
        """Each request as its start, end, method, URL and offset, in order of time."""
        return sorted(json.loads(note.read_text()) for note in self.log.glob("*"))

    def downloads(self) -> list[tuple[str, int]]:
        """The file name and offset of each GET request, in order of time."""
        return [
            (url.rpartition("/")[2], at)
            for _, _, method, url, at in self.history()
            if method == "GET"
        ]


class _StubResponse(io.BytesIO):
    def read1(self, size: int) -> bytes:
        block = super().read1(size)
        if self.fails and not block:
            raise ConnectionResetError("connection reset")
        return block
