"""Test that releases are plain Parquet, complete and verifiable. The file corruption is synthetic."""

import hashlib
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest

from obsgrid import cli
from obsgrid.plans import publishing, release
from tests.builders import WORKED_EXAMPLE, make_raw_table, row
from tests.compare import assert_rows


@pytest.fixture
def folders(spark, raw, tmp_path) -> tuple[str, str]:
    published_dir = f"{tmp_path}/published"
    release_dir = f"{tmp_path}/release"
    publishing.publish_by_year(raw(WORKED_EXAMPLE), published_dir)
    assert cli.main(["release", published_dir, release_dir]) == 0
    return published_dir, release_dir


def test_interrupted_release_is_incomplete_and_rerun_has_only_current_rows(
    spark, raw, folders, tmp_path
):
    published_dir, release_dir = folders
    publishing.apply_editions(raw([row("A", dry_bulb=1)]), published_dir)
    interrupt_patch = patch.object(
        release, "monthly_means", side_effect=KeyboardInterrupt
    )
    with interrupt_patch, pytest.raises(KeyboardInterrupt):
        release.release(spark, published_dir, release_dir)
    with pytest.raises(ValueError, match="no complete release"):
        release.verify_release(spark, release_dir)

    manifest = release.release(spark, published_dir, release_dir).collect()
    assert release.is_complete(spark, release_dir)
    points = duckdb.sql(
        f"SELECT lat, dry_bulb FROM '{release_dir}/map_points/*.parquet' ORDER BY lat"
    )
    assert points.fetchall() == [(-33.75, 77.5), (40.5, 1), (90, -15)]
    assert duckdb.sql(
        f"SELECT count(*) FROM '{release_dir}/readings/*.parquet'"
    ).fetchall() == [(6,)]
    assert sum(entry.records for entry in manifest) == 6 + 5 + 3
    for entry in manifest:
        content = (tmp_path / "release" / entry.file).read_bytes()
        assert (entry.bytes, entry.sha256) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )


def test_verify_detects_missing_altered_and_extra_files(spark, folders, tmp_path):
    _, release_dir = folders
    assert cli.main(["verify", release_dir]) == 0
    missing, altered = (
        min(tmp_path.glob(f"release/{name}/*.parquet"))
        for name in ("readings", "map_points")
    )
    missing.unlink()
    altered.write_bytes(altered.read_bytes()[::-1])
    (tmp_path / "release/monthly_means/_notes").write_bytes(b"")
    expected = [
        (f"readings/{missing.name}", "missing"),
        (f"map_points/{altered.name}", "altered"),
    ]
    assert_rows(
        release.verify_release(spark, release_dir),
        [*expected, ("monthly_means/_notes", "extra")],
    )
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        release.release(spark, f"{tmp_path}/mistyped", release_dir)
    assert release.is_complete(spark, release_dir)


def test_each_published_file_is_copied_to_a_shard_with_all_columns(spark, tmp_path):
    published_dir = f"{tmp_path}/published"
    release_dir = f"{tmp_path}/release"
    rows = [
        row(data_year=year, rem=text)
        for year in range(1980, 2010)
        for text in (None, "", '"é",\n')
    ]
    pq.write_table(make_raw_table(rows), input_path := f"{tmp_path}/given.parquet")
    publishing.publish_by_year(spark.read.parquet(input_path), published_dir)
    shards_df = release.release(spark, published_dir, release_dir).filter(
        "file like 'readings/%' and records > 0"
    )
    assert_rows(shards_df.select("records"), [(3,)] * 30)
    sort_keys = [("data_year", "ascending"), ("rem", "ascending")]
    assert (
        pq.read_table(f"{release_dir}/readings")
        .sort_by(sort_keys)
        .equals(make_raw_table(rows).sort_by(sort_keys))
    )
