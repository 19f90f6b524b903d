"""Write downloaded response bodies to zip archives of any size.

Each input row has the archive's `target` path relative to the output folder, a `member` name, and the body:
either inline `content` or a `stored_at` folder, plus its `byte_count`. A row with a null `member` only ensures
that the archive is created. Members are sorted by name, and the output is deterministic.

Small archives are written by one task each. Large archives are compressed in parallel across tasks, and large
bodies segment by segment. Deflate streams can be concatenated if each ends on a byte boundary, so the task that
assembles the archive only writes headers and copies bytes.
"""

import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, tee
from operator import attrgetter
from typing import BinaryIO, NamedTuple
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import DataFrame

from obsgrid.session import checkpoint
from obsgrid.sources.storage import (
    resolve_arrow_path,
    open_in_task,
    open_atomic_write,
    scratch_folder,
    write_files,
)
from obsgrid.sources.transfers import iter_body_blocks, iter_segment_files

# Target number of uncompressed bytes per compression task.
TASK_BYTES = 128 << 20

# The empty final block that terminates a deflate stream, and the CRC-32 polynomial in reflected form.
_END_OF_STREAM = b"\x03\x00"
_CRC_POLYNOMIAL = 0xEDB88320

_PLACE_DDL = "target string, member string, offset long"
_SEGMENT_DDL = f"{_PLACE_DDL}, path string"
_DEFLATED_DDL = (
    f"{_PLACE_DDL}, size long, crc long, part string, start long, length long"
)


class _DeflatedSegment(NamedTuple):
    """A segment of `size` bytes at `offset` in a member, compressed to `length` bytes at `start` in a `part` file."""

    member: str
    offset: int
    size: int
    crc: int
    part: str
    start: int
    length: int


def write_archives(members: DataFrame, folder: str) -> None:
    """Write each archive in a single task, streaming any bodies held in storage."""
    members_df = members.select(
        "target", "member", "content", "stored_at", "byte_count"
    )
    write_files(members_df, folder, ["member"], _write_zip)


def write_large_archives(members: DataFrame, folder: str, tasks: int) -> None:
    """Write the non-empty archives, distributing compression across the given number of `tasks`."""
    bodies_df = members.dropna(subset="member")
    inline_df = bodies_df.filter("stored_at is null").selectExpr(
        "target", "member", "0L as offset", "content"
    )
    stored_df = bodies_df.dropna(subset="stored_at").select(
        "target", "member", "stored_at", "byte_count"
    )
    segments_df = checkpoint(stored_df.mapInArrow(_list_segments, _SEGMENT_DDL))
    # Range partitioning gives each task consecutive segments, so each part file is later read once, sequentially.
    sort_keys = ["target", "member", "offset"]
    ranged_df = inline_df.unionByName(
        segments_df, allowMissingColumns=True
    ).repartitionByRange(tasks, *sort_keys)
    with scratch_folder(members.sparkSession, "deflated") as temp_dir:
        deflated_df = ranged_df.sortWithinPartitions(*sort_keys).mapInArrow(
            partial(_deflate, temp_dir), _DEFLATED_DDL
        )
        write_files(deflated_df, folder, ["member", "offset"], _assemble_zip)


def crc32_combine(first: int, second: int, second_size: int) -> int:
    """Return the CRC-32 of two concatenated byte strings, given their individual CRCs.

    Each appended bit multiplies the first CRC by x.
    """
    x_power = 1 << (31 - 8)
    for bit in reversed(f"{second_size:b}"):
        first = _gf2_multiply(first, x_power) if bit == "1" else first
        x_power = _gf2_multiply(x_power, x_power)
    return first ^ second


def _gf2_multiply(value: int, other: int) -> int:
    """Multiply two polynomials over GF(2), modulo the CRC-32 polynomial."""
    product = 0
    for bit in f"{value:032b}":
        product ^= other if bit == "1" else 0
        other = other >> 1 ^ _CRC_POLYNOMIAL * (other & 1)
    return product


def _make_zip_info(name: str, size: int) -> ZipInfo:
    entry = ZipInfo(name)
    entry.file_size, entry.compress_type, entry.external_attr = (
        size,
        ZIP_DEFLATED,
        0o644 << 16,
    )
    return entry


def _write_zip(file: BinaryIO, members: Iterator[tuple]) -> None:
    with ZipFile(file, "w") as archive:
        for name, content, stored_at, byte_count in members:
            if name is not None:
                with archive.open(_make_zip_info(name, byte_count), "w") as member:
                    member.writelines(iter_body_blocks(content, stored_at, byte_count))


def _list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for body in (body for batch in batches for body in batch.to_pylist()):
        files = iter_segment_files(body.pop("stored_at"), body.pop("byte_count"))
        yield pa.RecordBatch.from_pylist(
            [body | {"offset": offset, "path": path} for offset, path in files]
        )


def _deflate(
    temp_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress a task's segments into one part file. Each attempt writes its own file, so retries are safe."""
    part_path = f"{temp_dir}/{uuid.uuid4().hex}"
    with open_atomic_write(*resolve_arrow_path(part_path)) as file:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                data, path = row.pop("content"), row.pop("path")
                if path is not None:
                    with open_in_task(path) as segment_file:
                        data = segment_file.read()
                compressor, start = zlib.compressobj(wbits=-zlib.MAX_WBITS), file.tell()
                length = file.write(
                    compressor.compress(data) + compressor.flush(zlib.Z_SYNC_FLUSH)
                )
                row.update(
                    size=len(data),
                    crc=zlib.crc32(data),
                    part=part_path,
                    start=start,
                    length=length,
                )
            yield pa.RecordBatch.from_pylist(rows)


def _assemble_zip(file: BinaryIO, records: Iterator[tuple]) -> None:
    segments, segments_to_read = tee(map(_DeflatedSegment._make, records))
    compressed_blocks = _read_parts(segments_to_read)
    entries = []
    for name, (first, *rest) in groupby(segments, attrgetter("member")):
        entry = _make_zip_info(name, first.size)
        entry.header_offset, entry.CRC = file.tell(), first.crc
        entry.compress_size = first.length + len(_END_OF_STREAM)
        for segment in rest:
            entry.CRC = crc32_combine(entry.CRC, segment.crc, segment.size)
            entry.file_size += segment.size
            entry.compress_size += segment.length
        file.write(entry.FileHeader())
        for _ in range(1 + len(rest)):
            file.write(next(compressed_blocks))
        file.write(_END_OF_STREAM)
        entries.append(entry)
    # Closing the archive writes the central directory.
    with ZipFile(file, "w") as archive:
        archive.filelist.extend(entries)


def _read_parts(segments: Iterable[_DeflatedSegment]) -> Iterator[bytes]:
    for path, part_segments in groupby(segments, attrgetter("part")):
        with io.BufferedReader(open_in_task(path), 8 << 20) as part_file:
            for segment in part_segments:
                part_file.seek(segment.start)
                yield part_file.read(segment.length)
