"""Patch landed zip archives with downloaded bytes. Entries are streamed, so they can be of any size.

A patch is a row that identifies a `member` by its `archive_path` and `entry_no`. The patched member consists of
the first `start` bytes of the existing member followed by a downloaded body (`content`, `stored_at`,
`byte_count`), and is expected to match the checksum `source_md5`.
"""

import hashlib
import warnings
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from zipfile import ZIP_DEFLATED, BadZipFile, ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import DataFrame

from obsgrid.session import checkpoint, get_default_task_count
from obsgrid.sources.archives import CORRUPT_ARCHIVE_ERRORS
from obsgrid.sources.storage import resolve_arrow_path, open_in_task, open_atomic_write
from obsgrid.sources.transfers import iter_body_blocks

PATCH_COLUMNS = [
    "archive_path",
    "entry_no",
    "member",
    "start",
    "content",
    "stored_at",
    "byte_count",
    "source_md5",
]

_BLOCK_BYTES = 1 << 20
_PRESERVED_ATTRIBUTES = ("comment", "create_system", "external_attr")


def filter_valid_patches(patches_df: DataFrame) -> DataFrame:
    """Return the `archive_path` and `entry_no` of patches that pass checksum validation. No archive is modified."""

    def validate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path, group in _group_by_archive(batches):
            try:
                with open_in_task(path) as file, ZipFile(file) as archive:
                    valid_entries = [
                        patch["entry_no"]
                        for patch in group
                        if _matches_checksum(archive, patch)
                    ]
            except (FileNotFoundError, *CORRUPT_ARCHIVE_ERRORS):
                valid_entries = []
            if valid_entries:
                yield pa.record_batch(
                    {
                        "archive_path": [path] * len(valid_entries),
                        "entry_no": valid_entries,
                    }
                )

    partitioned_df = patches_df.select(*PATCH_COLUMNS).repartition(
        get_default_task_count(patches_df.sparkSession), "archive_path", "entry_no"
    )
    sorted_df = partitioned_df.sortWithinPartitions("archive_path", "entry_no")
    return checkpoint(
        sorted_df.mapInArrow(validate_partition, "archive_path string, entry_no long")
    )


def repack(patches_df: DataFrame) -> DataFrame:
    """Rewrite each patched archive in place, and return its `archive_path` with the `error`, if any.

    All other entries are preserved in order. An archive is replaced atomically, and only if every patched member
    matches its checksum. Patching is idempotent, so task retries are safe.
    """

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path, group in _group_by_archive(batches):
            error_message = None
            try:
                _rewrite_archive(path, group)
            except (FileNotFoundError, *CORRUPT_ARCHIVE_ERRORS) as error:
                error_message = repr(error)
            yield pa.record_batch(
                {
                    "archive_path": [path],
                    "error": pa.array([error_message], pa.string()),
                }
            )

    partitioned_df = patches_df.select(*PATCH_COLUMNS).repartition(
        get_default_task_count(patches_df.sparkSession), "archive_path"
    )
    sorted_df = partitioned_df.sortWithinPartitions("archive_path", "entry_no")
    return checkpoint(
        sorted_df.mapInArrow(rewrite_partition, "archive_path string, error string")
    )


def _group_by_archive(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[dict]]]:
    return groupby(
        (patch for batch in batches for patch in batch.to_pylist()),
        itemgetter("archive_path"),
    )


def _matches_checksum(archive: ZipFile, patch: dict) -> bool:
    try:
        for _ in _iter_patched_bytes(archive, patch):
            pass
    except BadZipFile:
        return False
    return True


def _rewrite_archive(path: str, patches: Iterator[dict]) -> None:
    patch = next(patches)
    with (
        warnings.catch_warnings(action="ignore", category=UserWarning),
        open_in_task(path) as input_file,
        ZipFile(input_file) as old_archive,
        open_atomic_write(*resolve_arrow_path(path)) as output_file,
        ZipFile(output_file, "w") as new_archive,
    ):
        new_archive.comment = old_archive.comment
        for entry_no, entry in enumerate(old_archive.infolist()):
            size, blocks = entry.file_size, _read_prefix(
                old_archive, entry, entry.file_size
            )
            if patch and patch["entry_no"] == entry_no:
                size, blocks = patch["start"] + patch[
                    "byte_count"
                ], _iter_patched_bytes(old_archive, patch)
                patch = next(patches, None)
            with new_archive.open(_copy_zip_info(entry, size), "w") as member:
                member.writelines(blocks)
        if patch:
            raise BadZipFile(f"entry {patch['entry_no']} has gone")


def _copy_zip_info(entry: ZipInfo, size: int) -> ZipInfo:
    new_entry = ZipInfo(entry.filename, entry.date_time)
    new_entry.file_size, new_entry.compress_type = size, ZIP_DEFLATED
    for attribute in _PRESERVED_ATTRIBUTES:
        setattr(new_entry, attribute, getattr(entry, attribute))
    return new_entry


def _iter_patched_bytes(archive: ZipFile, patch: dict) -> Iterator[bytes]:
    """Yield the bytes of a patched member, then raise `BadZipFile` on a name or checksum mismatch."""
    entry = archive.infolist()[patch["entry_no"]]
    digest = hashlib.md5()
    prefix_blocks = _read_prefix(archive, entry, patch["start"])
    for blocks in (
        prefix_blocks,
        iter_body_blocks(patch["content"], patch["stored_at"], patch["byte_count"]),
    ):
        for block in blocks:
            digest.update(block)
            yield block
    if (entry.filename, digest.hexdigest()) != (patch["member"], patch["source_md5"]):
        raise BadZipFile(f"{entry.filename} does not have the checksum of its source")


def _read_prefix(archive: ZipFile, entry: ZipInfo, num_bytes: int) -> Iterator[bytes]:
    with archive.open(entry) as stream:
        while block := stream.read(min(num_bytes, _BLOCK_BYTES)):
            num_bytes -= len(block)
            yield block
