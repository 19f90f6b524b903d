"""Every file is processed exactly once, regardless of name or size. The malformed files are synthetic."""

import hashlib
import io
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, md5, octet_length

from obsgrid.operators.inventory import audit_archives
from obsgrid.plans import loading
from obsgrid.schema import HEADER
from obsgrid.sources.archives import (
    UnpackOptions,
    open_archives,
    open_listed_archives,
    read_members,
    scan_members,
)
from obsgrid.sources.listing import list_files
from obsgrid.sources.pieces import FileChunker, ChunkOptions
from obsgrid.sources.station_files import read_files, read_listed_files, scan_files
from tests import brute_force as brute
from tests.builders import WORKED_EXAMPLE, header_row, row, make_station_csv, make_zip
from tests.compare import assert_rows

VALID_FILE = (
    make_station_csv([*WORKED_EXAMPLE, header_row()])
    + b"\n\xef\xbb\xbfcut,line\r\nlast"
)
FILES = {
    "good.csv": b"\xef\xbb\xbf" + b"\r\n" * 200 + VALID_FILE,
    "_under.csv": VALID_FILE,
    ".dotted.csv": VALID_FILE + b"\n" * 500,
    "_sub/deeper/swapped.csv": make_station_csv(WORKED_EXAMPLE, HEADER[::-1]),
    "zero.csv": b"",
    "blank.csv": b"\r\n" * 300,
}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\n", b"\r\n", b"\r", b"ab", b"\xef\xbb\xbf", b"\xff"])
    ).map(b"".join),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_chunks_reassemble_the_file_and_have_correct_offsets(
    content, split_bytes, chunk_bytes
):
    reassembled = b""
    for chunk in split_into_chunks(content, split_bytes, ChunkOptions(chunk_bytes)):
        offset, lines_before, first_line, is_last, _ = chunk["piece"] or (
            0,
            0,
            None,
            True,
            None,
        )
        assert (offset, lines_before) == (
            len(reassembled),
            len(brute.lines(reassembled)),
        )
        assert brute.lines(reassembled)[:1] == (
            [first_line.decode(errors="replace")] if first_line else []
        )
        reassembled += chunk["content"]
        assert is_last == (reassembled == content)
        assert is_last or reassembled.endswith(b"\n")
    assert reassembled == content


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([b"a", b"x" * 40, b"x" * 25])),
    st.integers(1, 50),
    st.integers(1, 6),
)
def test_only_overlong_lines_are_split_and_no_bytes_are_lost(
    lines, split_bytes, chunk_bytes
):
    content = b"\n".join(lines)
    reassembled = b""
    overlong_indices = []
    for chunk in split_into_chunks(
        content, split_bytes, ChunkOptions(chunk_bytes, longest_line=20)
    ):
        offset, lines_before, _, _, overlong_offset = chunk["piece"] or (
            0,
            0,
            None,
            True,
            None,
        )
        overlong_indices += [lines_before] * (overlong_offset == offset)
        assert (overlong_offset is None) <= (b"x" not in chunk["content"])
        reassembled += chunk["content"]
    assert reassembled == content
    assert overlong_indices == [
        index for index, line in enumerate(lines) if len(line) > 20
    ]


def split_into_chunks(content: bytes, split_bytes: int, options: ChunkOptions):
    chunker = FileChunker(options)
    for start in range(0, max(1, len(content)), split_bytes):
        byte_range = range(start, min(start + split_bytes, len(content)))
        yield from chunker.pieces(io.BytesIO(content), len(content), byte_range)


def make_archive_df(spark, **members: bytes):
    content = make_zip(*((f"{name}.csv", member) for name, member in members.items()))
    return spark.createDataFrame(
        [("a.zip", content)], "archive_path string, content binary"
    )


def test_80_mib_line_is_read_as_one_row(spark, tmp_path):
    long_line = b"x" * (80 << 20)
    last_line = make_station_csv([row()]).splitlines()[1]
    content = make_station_csv([]) + long_line + b"\n" + last_line
    archives_df = make_archive_df(spark, long=content)
    unpacked_df = loading.unpack_archives(archives_df, f"{tmp_path}/unpacked")
    expected = [
        (line_no, *brute.digest(line))
        for line_no, line in enumerate(content.splitlines(), 1)
    ]
    assert_rows(
        unpacked_df.select("line_no", octet_length("line"), md5("line")), expected
    )
    assert_rows(
        audit_archives(archives_df).select("readings", "malformed_lines"), [(1, 1)]
    )

    (tmp_path / "long.csv").write_bytes(content)
    pq.write_table(
        pa.table({"url": ["long.csv"], "content": [content]}), tmp_path / "long.parquet"
    )
    for source in ("long.csv", "long.parquet"):
        report = loading.load_files(
            read_files(spark, f"{tmp_path}/{source}"), f"{tmp_path}/loaded"
        )
        assert_rows(
            report.select("status", "readings", "malformed_lines"), [("good", 1, 1)]
        )


def test_reading_spanning_multiple_splits_is_parsed_intact(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        make_station_csv([row(rem="r" * (70 << 20)), row("B")])
    )
    lines_df = scan_files(read_files(spark, str(tmp_path))).filter("kind = 'reading'")
    assert_rows(
        lines_df.select("line_no", "station", length("rem")),
        [(2, "A", 70 << 20), (3, "B", None)],
    )


def test_overlong_line_is_quarantined_once(spark, tmp_path):
    options, (header, reading) = ChunkOptions(
        500, longest_line=5_000
    ), make_station_csv([row()]).splitlines(True)
    # The second data line is within the limit as raw bytes, but exceeds it once decoded to replacement characters.
    files = {
        "inner": header
        + b"x" * 20_000
        + b"\n"
        + b"\xff" * 2_000
        + b"\n"
        + reading
        + b"y" * 6_000
    }
    files["first"] = b"x" * 20_000 + b"\n" + header + reading
    unpacked_df = loading.unpack_archives(
        make_archive_df(spark, **files), str(tmp_path), UnpackOptions(cutting=options)
    )
    expected = [("inner.csv", 1), ("inner.csv", 4), ("first.csv", 2), ("first.csv", 3)]
    assert_rows(unpacked_df.select("member", "line_no"), expected)
    quarantined_df = spark.read.parquet(f"{tmp_path}/lines/part=quarantine").filter(
        "error = 'overlong_line'"
    )
    assert_rows(quarantined_df.select("line_no"), [(1,), (2,), (3,), (5,)])

    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_bytes(content)
    report = loading.load_files(
        read_files(spark, f"{tmp_path}/*.csv", 3_000, options), str(tmp_path)
    )
    counts_df = report.select("status", "readings", "malformed_lines")
    assert_rows(counts_df, [("good", 1, 3), ("bad_header", 0, 0)])
    quarantined_df = spark.read.parquet(f"{tmp_path}/lines/part=quarantine").select(
        "line_no", "reason"
    )
    assert_rows(
        quarantined_df,
        [(1, "bad_header"), *((line_no, "overlong_line") for line_no in (2, 3, 5))],
    )


@pytest.mark.parametrize(
    ("job", "split_bytes"),
    [(loading.load_files, 177), (loading.load_files_by_header, 4_000)],
)
def test_directory_and_table_inputs_give_same_results(
    spark, tmp_path, job, split_bytes
):
    content_by_path = {
        tmp_path / "files" / name: content for name, content in FILES.items()
    }
    for path, content in content_by_path.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    rows = [(f"file:{path}", content) for path, content in content_by_path.items()]
    files_df = spark.createDataFrame(rows, "url string, content binary")
    columns = ["url", "line_no", "part", "reason", "line", "obs_date"]
    expected = job(files_df, f"{tmp_path}/table").collect()
    assert len(expected) == len(FILES)
    assert_rows(
        job(read_files(spark, f"{tmp_path}/files", split_bytes), f"{tmp_path}/folder"),
        expected,
    )
    folder_lines_df, table_lines_df = (
        spark.read.parquet(f"{tmp_path}/{source}/lines").select(columns)
        for source in ("folder", "table")
    )
    assert_rows(folder_lines_df, table_lines_df.collect())


def test_chunking_archive_members_preserves_lines_and_digest(spark):
    archives_df = spark.createDataFrame([(make_zip(*FILES.items()),)], "content binary")
    chunked_df, unchunked_df = (
        scan_members(
            open_archives(
                archives_df, UnpackOptions(digest="md5", cutting=ChunkOptions(size))
            ),
            ["station"],
        )
        for size in (100, 1 << 20)
    )
    expected = unchunked_df.collect()
    assert all(
        line.digest == hashlib.md5(FILES[line.member]).hexdigest() for line in expected
    )
    assert_rows(chunked_df, expected)


def test_file_deleted_after_listing_is_reported(spark, tmp_path):
    (tmp_path / "a").write_bytes(b"soon gone")
    listing = list_files(spark, str(tmp_path), "")
    (tmp_path / "a").unlink()
    assert_rows(read_listed_files(listing).select("content"), [(None,)])
    assert open_listed_archives(listing).first().error.startswith("FileNotFoundError")


def test_archive_member_over_2_gib_is_read_completely(spark, tmp_path):
    line = b"x" * ((1 << 20) - 1) + b"\n"
    num_lines = 2_100
    with zipfile.ZipFile(
        tmp_path / "2002.zip", "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        archive.writestr("small.csv", b"one line")
        with archive.open("large.csv", "w", force_zip64=True) as member:
            for _ in range(num_lines):
                member.write(line)
    last_line_no = col("piece.lines_before") + length("content") / len(line)
    members_df = read_members(spark, str(tmp_path))
    sizes_df = members_df.groupBy("member").agg(
        F.sum(length("content")), F.max(last_line_no)
    )
    assert_rows(
        sizes_df,
        [("small.csv", 8, None), ("large.csv", num_lines * len(line), num_lines)],
    )
