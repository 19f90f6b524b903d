"""Split text files of any size into chunks that fit in Spark rows.

In a files DataFrame, a large file spans several rows whose `content` values concatenate to the original bytes.
Chunks end on line boundaries, so a chunk grows to fit a line that exceeds the chunk size. Each row has a `piece`
struct with the metadata needed to parse it independently: its byte `offset`, the number of non-empty
`lines_before` it, the file's `first_line` if that is in an earlier chunk, and an `is_last` flag. `piece` is null
for a file that fits in one row.

A line too large for a row is called overlong. Its bytes are stored in dedicated chunks, with the line's start
offset in `overlong_at`. Readers count it as one line and report it once.
"""

from codecs import BOM_UTF8, iterdecode
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

CHUNK_BYTES = 8 << 20
# Spark rows are limited to 2 GiB, and a reading's row stores its line twice: as raw text and as parsed cells.
MAX_LINE_BYTES = 1_000 << 20

CHUNK_DDL = "struct<offset: long, lines_before: long, first_line: binary, is_last: boolean, overlong_at: long>"
CHUNK_TYPE = pa.struct(
    {
        "offset": pa.int64(),
        "lines_before": pa.int64(),
        "first_line": pa.binary(),
        "is_last": pa.bool_(),
        "overlong_at": pa.int64(),
    }
)


class ChunkOptions(NamedTuple):
    """The target chunk size, and the UTF-8 size above which a line that crosses a chunk boundary is overlong.

    A task needs heap for several copies of a line, so small executors may need a lower `longest_line`.
    """

    piece_bytes: int = CHUNK_BYTES
    longest_line: int = MAX_LINE_BYTES


def is_first_chunk() -> Column:
    """Return whether a row is the first chunk of its file, and can therefore represent the file."""
    return coalesce("piece.offset", lit(0)) == 0


class FileChunker:
    """Splits a file into chunks, tracking the number of complete `lines` so far and the `first_line`."""

    def __init__(
        self,
        options: ChunkOptions = ChunkOptions(),
        lines: int = 0,
        first_line: bytes | None = None,
    ) -> None:
        self.how = options
        self.lines = lines
        self.first_line = first_line

    def pieces(
        self, file: BinaryIO, file_size: int, byte_range: range
    ) -> Iterator[dict]:
        """Yield `content` and `piece` records for the lines that start within `byte_range`."""
        offset = byte_range.start
        if offset:
            file.seek(offset - 1)
            skipped = file.readline(len(byte_range))
            if not skipped.endswith(b"\n"):
                return
            offset += len(skipped) - 1
        while True:
            for content, overlong_at in self._whole_lines(
                file, offset, byte_range.stop
            ):
                is_last = offset + len(content) >= file_size or not content
                is_whole_file = is_last and not offset and overlong_at is None
                metadata = (offset, self.lines, self.first_line, is_last, overlong_at)
                yield {"content": content, "piece": None if is_whole_file else metadata}
                if is_last:
                    return
                if overlong_at is None:
                    self._count(content if offset else content.removeprefix(BOM_UTF8))
                elif overlong_at == offset:
                    self.lines, self.first_line = self.lines + 1, self.first_line or b""
                offset += len(content)
            if offset >= byte_range.stop:
                return

    def _whole_lines(
        self, file: BinaryIO, offset: int, stop: int
    ) -> Iterator[tuple[bytes, int | None]]:
        """Yield one chunk extended to the end of its last line. An overlong line is yielded in separate parts."""
        chunk_bytes, max_line_bytes = self.how
        content = file.read(max(0, min(chunk_bytes, stop - offset)))
        if content.endswith(b"\n"):
            yield content, None
            return
        complete_lines = content[: content.rfind(b"\n") + 1]
        line = content[len(complete_lines) :] + file.readline(max_line_bytes + 1)
        if _is_within_size_limit(line, max_line_bytes):
            yield complete_lines + line, None
            return
        if complete_lines:
            yield complete_lines, None
        while line:
            for start in range(0, len(line), chunk_bytes):
                yield line[start : start + chunk_bytes], offset + len(complete_lines)
            line = b"" if line.endswith(b"\n") else file.readline(chunk_bytes)

    def _count(self, content: bytes) -> None:
        text = content.replace(b"\r\n", b"\n").lstrip(b"\n")
        is_newline = np.frombuffer(text, np.uint8) == ord("\n")
        self.lines += int(np.count_nonzero(is_newline[1:] > is_newline[:-1]))
        if text and self.first_line is None:
            line = text[: text.find(b"\n")]
            # Every valid header contains LATITUDE, so avoid copying any other long first line into every chunk.
            self.first_line = (
                line if len(line) <= CHUNK_BYTES or b"LATITUDE" in line else b""
            )


def _is_within_size_limit(line: bytes, limit: int) -> bool:
    """Return whether a line fits the limit as UTF-8 text, where an invalid byte expands to three bytes."""
    if not limit // 3 < len(line) <= limit:
        return len(line) <= limit
    parts = (
        line[start : start + CHUNK_BYTES] for start in range(0, len(line), CHUNK_BYTES)
    )
    return (
        sum(len(text.encode()) for text in iterdecode(parts, "utf-8", "replace"))
        <= limit
    )
