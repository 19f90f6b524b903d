"""Test that zips compressed in parallel have the same contents as single-task zips. All data is synthetic."""

import random
import zipfile
import zlib
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from obsgrid.plans import acquisition
from obsgrid.sources import packing
from obsgrid.sources.archives import data_members, read_members
from obsgrid.sources.downloads import NetworkSource
from tests.builders import unzip
from tests.compare import assert_rows
from tests.stub_host import StubHost

MEMBERS_SCHEMA = (
    "target string, member string, content binary, stored_at string, byte_count long"
)
NOISE = random.Random(1).randbytes(70_000)
LINES = b"".join(b"%d,40.5,-74.25\n" % n for n in range(9_000))
BODIES = {"B.csv": NOISE, "a.csv": b"", "lines.csv": LINES, "é 🌦.csv": b"x"}


def stored(directory: Path, body: bytes, segment_bytes: int) -> tuple:
    directory.mkdir()
    for offset in range(0, len(body), segment_bytes):
        (directory / f"{offset:016}").write_bytes(body[offset : offset + segment_bytes])
    return None, f"file:{directory}", len(body)


@pytest.fixture
def members(spark, tmp_path):
    rows = [
        ("x/a.zip", name, body, None, len(body))
        for name, body in BODIES.items()
        if body is not LINES
    ]
    rows += [
        ("x/a.zip", "lines.csv", *stored(tmp_path / "lines", LINES, 10_000)),
        ("x/a.zip", *[None] * 4),
    ]
    return spark.createDataFrame(
        [*rows, ("b.zip", "B.csv", *stored(tmp_path / "b", NOISE, 35_000))],
        MEMBERS_SCHEMA,
    )


@given(st.binary(), st.binary(), st.integers(0, 3_000))
def test_crc32_combine_matches_crc32_of_concatenation(first, second, repeats):
    second *= repeats
    combined_crc = packing.crc32_combine(
        zlib.crc32(first), zlib.crc32(second), len(second)
    )
    assert combined_crc == zlib.crc32(first + second)


def test_zip_output_is_independent_of_task_count(spark, members, tmp_path):
    packing.write_archives(members, f"{tmp_path}/alone")
    for num_tasks in (1, 7):
        packing.write_large_archives(members, f"{tmp_path}/{num_tasks}", num_tasks)
    for output_dir in ("alone", "7"):
        assert list(unzip(tmp_path / output_dir / "x/a.zip").items()) == list(
            BODIES.items()
        )
        assert unzip(tmp_path / output_dir / "b.zip") == {"B.csv": NOISE}
    assert (tmp_path / "1/x/a.zip").read_bytes() == (
        tmp_path / "7/x/a.zip"
    ).read_bytes()
    assert (tmp_path / "7/x/a.zip").stat().st_size < len(NOISE) + len(LINES) / 4
    round_trip_df = data_members(
        read_members(spark, f"{tmp_path}/7/x", split_bytes=30_000)
    )
    assert_rows(round_trip_df.select("member", "content"), list(BODIES.items()))


def test_zip_is_complete_after_task_retries(members, tmp_path, monkeypatch):
    original_deflate = packing._deflate

    def fail_first_attempt(scratch, batches):
        for batch in original_deflate(scratch, batches):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")

    monkeypatch.setattr(packing, "_deflate", fail_first_attempt)
    packing.write_large_archives(members, f"{tmp_path}/out", tasks=3)
    assert unzip(tmp_path / "out/x/a.zip") == BODIES


def test_missing_segment_fails_job_and_preserves_existing_zip(members, tmp_path):
    packing.write_archives(members, f"{tmp_path}/out")
    (tmp_path / "lines" / f"{20_000:016}").unlink()
    with pytest.raises(Exception, match=f"holds 20000 bytes instead of {len(LINES)}"):
        packing.write_large_archives(members, f"{tmp_path}/out", tasks=3)
    assert unzip(tmp_path / "out/x/a.zip") == BODIES


def test_large_sizes_and_offsets_use_zip64(tmp_path, monkeypatch):
    compressor = zlib.compressobj(wbits=-15)
    length = (tmp_path / "part").write_bytes(
        compressor.compress(LINES) + compressor.flush(zlib.Z_SYNC_FLUSH)
    )
    segment = (len(LINES), zlib.crc32(LINES), f"file:{tmp_path}/part", 0, length)
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 1_000)
    with (tmp_path / "a.zip").open("wb") as file:
        packing._assemble_zip(
            file, [(name, n * len(LINES), *segment) for name in "ab" for n in range(3)]
        )
    assert b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()
    assert unzip(tmp_path / "a.zip") == {"a": LINES * 3, "b": LINES * 3}


def test_backfill_compresses_only_large_zips_in_parallel(spark, tmp_path, monkeypatch):
    files_by_year = {
        2001: {"a.csv": LINES, "b.csv": NOISE, "c.csv": b"c"},
        2002: {"a.csv": NOISE},
        2003: {},
    }
    pages = []
    host = StubHost({}, tmp_path / "log")
    large_partitions = set()
    for year, files in files_by_year.items():
        pages.append(
            (
                url := f"https://h.example/{year}/",
                year,
                "".join(f"<a href={n}>" for n in files),
            )
        )
        host.files |= {url + name: body for name, body in files.items()}

    def spy_on_write(members, *args, write=packing.write_large_archives):
        large_partitions.update(
            row.target.partition("/")[0] for row in members.select("target").collect()
        )
        write(members, *args)

    monkeypatch.setattr(packing, "TASK_BYTES", 100_000)
    monkeypatch.setattr(packing, "write_large_archives", spy_on_write)
    pages = spark.createDataFrame(pages, "url string, data_year int, html string")
    acquisition.publish_years(
        pages, f"{tmp_path}/out", NetworkSource(2, segment_bytes=50_000, opener=host)
    )
    assert [
        unzip(path) for path in sorted(tmp_path.glob("out/archives/*/*.zip"))
    ] == list(files_by_year.values())
    assert large_partitions == {"data_year=2001"}
