"""Test that caching members during archive verification yields the same rows. The corruption is synthetic."""

from collections import Counter
from zipfile import ZIP_STORED, ZipFile

import pytest

from obsgrid.sources import archives
from obsgrid.sources.archives import UnpackOptions, open_archives, open_listed_archives
from obsgrid.sources.listing import list_files
from obsgrid.sources.pieces import ChunkOptions
from tests.builders import make_zip

ENTRIES = [
    ("a.csv", b"superseded\n"),
    ("notes.txt", b"no data"),
    ("a.csv", b"first\n" * 10),
    ("b.csv", b"second\r\n" * 50),
    ("c.csv", b"third"),
    ("empty.csv", b""),
]
CHUNKED_UNPACKING = UnpackOptions(digest="md5", cutting=ChunkOptions(32))


@pytest.mark.parametrize(
    ("held_bytes", "again"),
    [(465, []), (464, ["c.csv"]), (65, ["b.csv"]), (0, ["a.csv", "b.csv", "c.csv"])],
)
def test_only_members_exceeding_cache_budget_are_decompressed_twice(
    monkeypatch, held_bytes, again
):
    content = make_zip(*ENTRIES)
    open_counts = Counter()
    original_open = ZipFile.open

    def counting_open(archive, entry):
        open_counts[entry.filename] += 1
        return original_open(archive, entry)

    monkeypatch.setattr(ZipFile, "open", counting_open)
    rows = archives._read_members_from_bytes(
        UnpackOptions(held_bytes=held_bytes), content
    )
    assert [(row["member"], row["content"]) for row in rows] == ENTRIES[2:]
    assert open_counts == Counter([name for name, _ in ENTRIES] + again)


def test_rows_are_independent_of_cache_budget_and_corrupt_last_entry_rejects_archive(
    spark, tmp_path
):
    corrupt_zip = make_zip(
        *ENTRIES, ("last.txt", b"intact"), method=ZIP_STORED
    ).replace(b"intact", b"broken")
    contents = {"good.zip": make_zip(*ENTRIES), "damaged.zip": corrupt_zip}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    rows = [(f"file:{tmp_path}/{name}", content) for name, content in contents.items()]
    archives_df = spark.createDataFrame(rows, "archive_path string, content binary")

    expected = open_archives(
        archives_df, CHUNKED_UNPACKING._replace(held_bytes=0)
    ).collect()
    assert [
        row.member for row in expected if row.archive_path.endswith("damaged.zip")
    ] == [None]
    listing = list_files(spark, str(tmp_path), ".zip")
    partially_cached_df = open_listed_archives(
        listing, CHUNKED_UNPACKING._replace(held_bytes=65)
    )
    for members_df in (
        open_archives(archives_df, CHUNKED_UNPACKING),
        partially_cached_df.drop("data_year"),
    ):
        assert sorted(map(repr, members_df.collect())) == sorted(map(repr, expected))
