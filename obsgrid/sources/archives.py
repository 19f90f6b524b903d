"""Read zip archives of station files. Archives are opened inside tasks; nothing is extracted to disk.

Opening archives produces a members table: a files table with the name of each data member in `member`.
Large members are split into chunks, so member size is not limited. Data members are the top-level
'*.csv' entries; for duplicate names, the last entry wins. Every row has its archive's entry count in
`entries`. An archive without data members produces a single row with a null `member`. So does an archive
with any corrupt entry, and that row also has an `error`.

Each archive is therefore verified before any member is emitted. Data decompressed during verification is
cached up to a memory limit; only the members that do not fit are decompressed a second time.
"""

import hashlib
import io
import lzma
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from typing import BinaryIO, NamedTuple
from zipfile import ZIP_BZIP2, BadZipFile, ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_extract, when
from pyspark.sql.types import StructType

from obsgrid.schema import RAW_COLUMNS
from obsgrid.session import checkpoint
from obsgrid.sources.listing import (
    SPLIT_BYTES,
    plan_file_splits,
    repartition_splits,
    list_files,
)
from obsgrid.sources.pieces import (
    CHUNK_BYTES,
    CHUNK_DDL,
    CHUNK_TYPE,
    FileChunker,
    ChunkOptions,
)
from obsgrid.sources.station_files import scan_files
from obsgrid.sources.storage import is_parquet_table, open_in_task

UNREADABLE_ARCHIVE = "unreadable_archive"

# Matches the year in the last path segment of the form '2002.zip', '2002/' or 'data_year=2002/'.
_YEAR_IN_PATH_PATTERN = (
    r"^.*((?<![^/])[0-9]{4}(?=\.zip\z|/)|(?<=data_year=)-?[0-9]+(?=/))"
)

_MEMBER_DDL = (
    f"member string, content binary, piece {CHUNK_DDL}, byte_count long, digest string, "
    "entries long, error string, entry_no long"
)
_MEMBER_SCHEMA = pa.schema(
    {
        "member": pa.string(),
        "content": pa.binary(),
        "piece": CHUNK_TYPE,
        "byte_count": pa.int64(),
        "digest": pa.string(),
        "entries": pa.int64(),
        "error": pa.string(),
        "entry_no": pa.int64(),
    }
)

# Exceptions that the zip reader raises for corrupt, encrypted or unsupported archives.
CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    IndexError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class UnpackOptions(NamedTuple):
    """Options for selecting data members and splitting them into chunks.

    If `digest` names a `hashlib` algorithm, each row also has the `byte_count` and `digest` of the whole
    member. If `cutting` is None, each member produces a single row with its `entry_no` instead of content.
    A task caches at most `held_bytes` of an archive's verified members; this does not affect the output.
    """

    suffix: str = ".csv"
    digest: str | None = None
    cutting: ChunkOptions | None = ChunkOptions()
    held_bytes: int = 64 << 20


def open_archives(
    archives: DataFrame, options: UnpackOptions = UnpackOptions()
) -> DataFrame:
    """Unpack each archive's `content` into a members table, passing the other columns through."""
    return _explode_members(
        archives, "content", partial(_read_members_from_bytes, options), options
    )


def read_members(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a members table from the zip files in a folder or glob, or from a Parquet table of archives.

    The result includes each archive's `archive_path` and `data_year`.
    """
    if is_parquet_table(path):
        return open_archives(
            spark.read.parquet(path).select("archive_path", "data_year", "content")
        )
    return open_listed_archives(
        list_files(spark, path, ".zip"), split_bytes=split_bytes
    )


def open_listed_archives(
    listing: DataFrame,
    options: UnpackOptions = UnpackOptions(),
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Unpack listed zip files of any size into a members table. The year is null unless the name contains it.

    For a large file, each task reads the entries that start in its split. All splits are verified first,
    since one corrupt entry invalidates the whole archive. A missing file is reported as unreadable.
    """

    def plan_splits(files: DataFrame) -> DataFrame:
        year = (
            regexp_extract("name", _YEAR_IN_PATH_PATTERN, 1)
            .try_cast("int")
            .alias("data_year")
        )
        return plan_file_splits(files, split_bytes).select(
            col("name").alias("archive_path"), year, "stretch"
        )

    def read_splits(splits: DataFrame, verify: bool, extract: bool) -> DataFrame:
        return _explode_members(
            repartition_splits(splits),
            "stretch",
            partial(_read_members_from_split, options, verify, extract),
            options,
        )

    is_large = col("length") > split_bytes
    small_archive_members = read_splits(
        plan_splits(listing.filter(~is_large)), verify=True, extract=True
    )
    if listing.filter(is_large).isEmpty():
        return small_archive_members
    large_archive_splits = plan_splits(listing.filter(is_large))
    errors = read_splits(large_archive_splits, verify=True, extract=False)
    corrupt_archives = checkpoint(
        errors.groupBy("archive_path", "data_year").agg(F.min("error").alias("error"))
    )
    large_archive_members = read_splits(
        large_archive_splits.join(corrupt_archives, "archive_path", "left_anti"),
        verify=False,
        extract=True,
    )
    return small_archive_members.unionByName(large_archive_members).unionByName(
        corrupt_archives, allowMissingColumns=True
    )


def list_members(listing: DataFrame) -> DataFrame:
    """Return the members table of the listed zip files, with `content_md5` instead of the content."""
    members = open_listed_archives(listing, UnpackOptions(digest="md5", cutting=None))
    return members.withColumnRenamed("digest", "content_md5").drop("entries")


def data_members(members: DataFrame) -> DataFrame:
    """Drop the placeholder rows for archives that are unreadable or have no data members."""
    return members.dropna(subset="member").drop("entries", "error")


def scan_members(members: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Apply `scan_files` to a members table.

    An unreadable archive produces one row of kind `UNREADABLE_ARCHIVE`, with the error in `line`. A readable
    archive without data members produces one row with a null `kind`.
    """
    kind = when(col("error").isNotNull(), UNREADABLE_ARCHIVE)
    kind = kind.when(col("member").isNotNull(), col("kind"))
    lines = scan_files(members, columns)
    return lines.withColumns({"kind": kind, "line": coalesce("error", "line")}).drop(
        "error"
    )


def _explode_members(
    archives: DataFrame,
    source_column: str,
    member_reader: Callable[..., Iterable[dict]],
    options: UnpackOptions,
) -> DataFrame:
    """Explode `source_column` into member rows, emitting each Arrow batch as soon as it is full."""

    def build_batch(passthrough: pa.RecordBatch, members: list[dict]) -> pa.RecordBatch:
        member_batch = pa.RecordBatch.from_pylist(members, _MEMBER_SCHEMA)
        names = passthrough.schema.names + member_batch.schema.names
        return pa.RecordBatch.from_arrays(
            passthrough.columns + member_batch.columns, names
        )

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(source_column)
            row_indices, members, buffered_bytes = [], [], 0
            for row_index, archive in enumerate(batch[source_column]):
                for member in member_reader(archive.as_py()):
                    row_indices.append(row_index)
                    members.append(member)
                    buffered_bytes += len(member.get("content", b""))
                    if buffered_bytes >= CHUNK_BYTES:
                        yield build_batch(passthrough.take(row_indices), members)
                        row_indices, members, buffered_bytes = [], [], 0
            if members:
                yield build_batch(passthrough.take(row_indices), members)

    fields = (
        archives.drop(source_column).schema.fields
        + StructType.fromDDL(_MEMBER_DDL).fields
    )
    members = archives.mapInArrow(unpack_partition, StructType(fields))
    members = (
        members.drop("entry_no")
        if options.cutting
        else members.drop("content", "piece")
    )
    return members if options.digest else members.drop("byte_count", "digest")


def _read_members_from_bytes(options: UnpackOptions, content: bytes) -> Iterable[dict]:
    try:
        archive = ZipFile(io.BytesIO(content))
        cache = _verify_entries(archive, archive.infolist(), options)
    except CORRUPT_ARCHIVE_ERRORS as error:
        return [{"error": repr(error)}]
    return _iter_member_rows(archive, options, range(len(content)), cache)


def _read_members_from_split(
    options: UnpackOptions, verify: bool, extract: bool, stretch: dict
) -> Iterator[dict]:
    offsets = range(stretch["start"], stretch["stop"])
    cache = {}
    with ExitStack() as stack:
        try:
            file = stack.enter_context(open_in_task(stretch["path"]))
            # Fetch a small file in a single request instead of several requests per entry.
            archive = ZipFile(
                io.BytesIO(file.read()) if file.size() <= SPLIT_BYTES else file
            )
            if verify:
                # The modulo ensures that an entry with an out-of-bounds offset is still assigned to a split.
                length = max(1, stretch["length"])
                split_entries = [
                    entry
                    for entry in archive.infolist()
                    if entry.header_offset % length in offsets
                ]
                cache = _verify_entries(
                    archive,
                    split_entries,
                    options if extract else options._replace(held_bytes=0),
                )
        except (FileNotFoundError, *CORRUPT_ARCHIVE_ERRORS) as error:
            yield {"error": repr(error)}
            return
        if extract:
            yield from _iter_member_rows(archive, options, offsets, cache)


def _find_data_entries(archive: ZipFile, suffix: str) -> dict[ZipInfo, int]:
    """Map each data member's entry to its index among all entries in the archive."""
    entries = archive.infolist()
    names = enumerate(archive.namelist())
    last_entry_by_name = {
        name: entry_no
        for entry_no, name in names
        if name.endswith(suffix) and "/" not in name
    }
    return {entries[entry_no]: entry_no for entry_no in last_entry_by_name.values()}


def _verify_entries(
    archive: ZipFile, entries: list[ZipInfo], options: UnpackOptions
) -> dict[ZipInfo, bytes]:
    """Read each entry fully to verify its checksum, and return the data members that fit in the cache."""
    data_entries = _find_data_entries(archive, options.suffix)
    cache = {}
    remaining_bytes = options.held_bytes
    for entry in entries:
        if not 0 <= entry.header_offset < archive.start_dir:
            raise BadZipFile(f"{entry.filename} lies outside the archive")
        try:
            with archive.open(entry) as stream:
                # The reader stops at the entry's declared size, so a wrong size cannot overflow the cache.
                blocks = iter(partial(stream.read, 1 << 20), b"")
                if entry in data_entries and entry.file_size <= remaining_bytes:
                    cache[entry], remaining_bytes = (
                        b"".join(blocks),
                        remaining_bytes - entry.file_size,
                    )
                for _ in blocks:
                    pass
        except OSError as error:
            # Only bzip2 reports corruption as an OSError. File system errors must fail the task instead.
            if entry.compress_type == ZIP_BZIP2:
                raise BadZipFile(f"{entry.filename}: {error}") from error
            raise
    return cache


def _iter_member_rows(
    archive: ZipFile,
    options: UnpackOptions,
    offsets: range,
    cache: Mapping[ZipInfo, bytes],
) -> Iterator[dict]:
    """Yield rows for the data members that start within `offsets`, reusing decompressed data from `cache`."""

    def open_entry(entry: ZipInfo) -> BinaryIO:
        return (
            io.BytesIO(cache[entry])
            if entry in cache
            else io.BufferedReader(archive.open(entry), 1 << 16)
        )

    n_entries = len(archive.infolist())
    data_entries = _find_data_entries(archive, options.suffix)
    if not data_entries and offsets.start == 0:
        yield {"entries": n_entries}
    for entry, entry_no in data_entries.items():
        if entry.header_offset not in offsets:
            continue
        member = {
            "member": entry.filename,
            "entries": n_entries,
            "byte_count": entry.file_size,
        }
        if options.digest:
            with open_entry(entry) as stream:
                member["digest"] = hashlib.file_digest(
                    stream, options.digest
                ).hexdigest()
        if not options.cutting:
            yield member | {"entry_no": entry_no}
            continue
        with open_entry(entry) as stream:
            for chunk in FileChunker(options.cutting).pieces(
                stream, entry.file_size, range(entry.file_size)
            ):
                yield member | chunk
