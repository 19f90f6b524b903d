"""Test that table writes are idempotent and atomic when a job is rerun, fails or is interrupted."""

import random
from contextlib import contextmanager
from datetime import datetime
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from obsgrid.plans import publishing
from obsgrid.schema import DRY_BULB
from obsgrid.session import get_shared_dir
from obsgrid.sources import storage
from obsgrid.sources.versions import parse_partition_values
from tests.builders import (
    WORKED_EXAMPLE,
    WORKED_MONTHLY_MEANS,
    header_row,
    make_raw_table,
    row,
)
from tests.compare import assert_rows

LATER = datetime(2004, 1, 1)


def list_data_files(table_dir, partition):
    files = set(table_dir.glob(f"**/{partition}/**/*.parquet"))
    assert files
    return files


@contextmanager
def interrupt_at_commit(just_after: bool = False):
    replace_text = storage.replace_text

    def interrupt(*args):
        if just_after:
            replace_text(*args)
        raise KeyboardInterrupt

    with patch.object(storage, "replace_text", interrupt), pytest.raises(
        KeyboardInterrupt
    ):
        yield


def published(spark, table_dir):
    df = publishing.read_published(spark, str(table_dir))
    return df.select("data_year", "station", "hourlydrybulbtemperature")


@pytest.fixture
def two_years(raw, tmp_path):
    rows = [
        row("A", dry_bulb=1),
        row("A", dry_bulb=2),
        row("B"),
        row("A", data_year=2003),
    ]
    publishing.publish_by_year(raw(rows), str(tmp_path))
    return tmp_path


def test_republishing_year_overwrites_only_its_partition(spark, raw, two_years):
    files_before = list_data_files(two_years, "data_year=2003")
    for rows in ([row("C")], [row("C")], [header_row()]):
        publishing.publish_by_year(raw(rows), str(two_years))
        assert_rows(published(spark, two_years), [(2002, "C", None), (2003, "A", None)])
    assert list_data_files(two_years, "data_year=2003") == files_before


def test_failed_publish_preserves_previous_version(spark, raw, two_years):
    rows_before = published(spark, two_years).collect()
    failing_col = when(col("station") == "D", raise_error("lost input")).cast("string")
    failing_df = raw([row("C"), row("D")]).repartition(2).withColumn("rem", failing_col)
    with pytest.raises(Exception, match="lost input"):
        publishing.publish_by_year(failing_df, str(two_years))
    with interrupt_at_commit():
        publishing.publish_by_year(raw([row("C")]), str(two_years))
    assert_rows(published(spark, two_years), rows_before)


def test_latest_file_version_replaces_all_rows_for_station_year(spark, raw, two_years):
    updates_df = raw(
        [
            row("A", dry_bulb=3),
            row("A", dry_bulb=4, landed_at=LATER),
            row("N"),
            row(None),
        ]
    )
    for _ in range(2):
        publishing.apply_editions(updates_df, str(two_years))
        expected = [
            (2002, "A", "4"),
            (2002, "B", None),
            (2002, "N", None),
            (2003, "A", None),
        ]
        assert_rows(published(spark, two_years), expected)
    assert spark.read.parquet(f"{two_years}/quarantine").count() == 1


def test_station_update_rewrites_only_its_bucket(spark, raw, tmp_path):
    raw_df = raw([row(f"S{n}") for n in range(20)])
    publishing.publish_by_year(
        raw_df, str(tmp_path), publishing.TableLayout(bucket_bytes=400)
    )
    table = publishing.published_table(spark, str(tmp_path))
    dirs_before = set(table.folders())
    publishing.apply_editions(raw([row("S3", dry_bulb=1)]), str(tmp_path))
    (replaced,), (added,) = (
        dirs_before - set(table.folders()),
        set(table.folders()) - dirs_before,
    )
    assert len(dirs_before) > 4 and parse_partition_values(
        replaced
    ) == parse_partition_values(added)
    assert table.superseded() == table.locations([replaced])


def test_only_updates_and_small_files_are_shuffled(spark, raw, tmp_path):
    rng = random.Random(4)
    layout = publishing.TableLayout(small_file_bytes=100_000)
    raw_df = raw([row(f"S{n:02}", rem=rng.randbytes(2_000).hex()) for n in range(60)])
    publishing.publish_by_year(raw_df, str(tmp_path), layout)
    for expected_count, station in enumerate(("S03", "S40"), 1):
        with patch.object(
            publishing, "gathered", wraps=publishing.gathered
        ) as shuffle_spy:
            publishing.apply_editions(
                raw([row(station, dry_bulb=1)]), str(tmp_path), layout
            )
        assert [call.args[0].count() for call in shuffle_spy.call_args_list] == [
            expected_count
        ]
    published_df = published(spark, tmp_path)
    assert_rows(
        published_df,
        [(2002, f"S{n:02}", "1" if n in (3, 40) else None) for n in range(60)],
    )
    stations_per_file = [
        pq.ParquetFile(file).read(["station"])[0].to_pylist()
        for file in published_df.inputFiles()
    ]
    assert len(stations_per_file) == 2 and all(
        stations == sorted(stations) for stations in stations_per_file
    )
    assert publishing.read_station(spark, str(tmp_path), "S03").count() == 1


def test_file_count_depends_on_year_size_not_input_partitions(spark, raw, tmp_path):
    # Each line is 157 bytes, so 2002 needs four buckets and 2003 needs one.
    raw_df = raw([row(f"S{n:03}", data_year=2002 + (n >= 200)) for n in range(220)])
    for num_partitions in (1, 16):
        publishing.publish_by_year(
            raw_df.repartition(num_partitions),
            str(tmp_path),
            publishing.TableLayout(9_000),
        )
        files = publishing.read_published(spark, str(tmp_path)).inputFiles()
        layout = sorted(file.split("/")[-4:-2] for file in files)
        assert layout == [["data_year=2002", "buckets=4"]] * 4 + [
            ["data_year=2003", "buckets=1"]
        ]
    publishing.apply_editions(
        raw([row("S007", data_year=year) for year in (2002, 2004)]), str(tmp_path)
    )
    assert_rows(
        publishing.read_station(spark, str(tmp_path), "S007").select("data_year"),
        [(2002,), (2004,)],
    )


def test_read_station_prunes_buckets_and_row_groups(spark, raw, tmp_path, capsys):
    rng = random.Random(3)
    raw_df = raw(
        [row(f"S{n % 60:02}", rem=rng.randbytes(100).hex()) for n in range(6_000)]
    )
    publishing.publish_by_year(
        raw_df,
        str(tmp_path),
        publishing.TableLayout(row_group_bytes=50_000, few_buckets=2),
    )
    station_df = publishing.read_station(spark, str(tmp_path), "S17").select(
        "station", "rem"
    )
    (file,) = station_df.inputFiles()
    footer = pq.read_metadata(file)
    row_group_stats = [
        footer.row_group(i).column(0).statistics for i in range(footer.num_row_groups)
    ]
    assert (
        len(row_group_stats) > 8
        and sum(stats.min <= "S17" <= stats.max for stats in row_group_stats) <= 2
    )
    station_df.explain("formatted")
    assert (
        "EqualTo(station,S17)" in capsys.readouterr().out and station_df.count() == 100
    )


def test_skewed_station_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    raw_df = session.createDataFrame(
        make_raw_table([row(rem=n) for n in range(2_000)])
    ).repartition(4)
    publishing.publish_by_year(raw_df, str(tmp_path))
    station_df = publishing.read_station(spark, str(tmp_path), "A")
    assert len(station_df.inputFiles()) == 4 and station_df.count() == 2_000


@pytest.mark.parametrize("renamed_by_hadoop", [(), ("file",)])
def test_replace_text_overwrites_pointer_file(
    spark, tmp_path, monkeypatch, renamed_by_hadoop
):
    monkeypatch.setattr(storage, "_HDFS_SCHEMES", renamed_by_hadoop)
    for text in ("first", "second"):
        storage.replace_text(spark, f"{tmp_path}/pointer", text)
        assert storage.read_text(spark, f"{tmp_path}/pointer") == text
    assert [path.name for path in tmp_path.iterdir() if path.suffix != ".crc"] == [
        "pointer"
    ]


def test_upserting_corrections_is_idempotent(raw, tmp_path):
    def upsert(rows, is_reissue):
        return publishing.upsert_readings(raw(rows), str(tmp_path), is_reissue)

    upsert(
        [row("A", dry_bulb=9), row("B", dry_bulb=9, landed_at=LATER)], is_reissue=False
    )
    for _ in range(2):
        corrections = [
            row("A", lat=1),
            row("B", lat=2, dry_bulb=1),
            row("C", dry_bulb=1),
        ]
        current_df = upsert(corrections, is_reissue=True)
        expected = [("A", 1, None, True), ("B", 40.5, 9, True), ("C", 40.5, 1, False)]
        assert_rows(
            current_df.select("station", "lat", "dry_bulb", "has_original"), expected
        )


def read_stored_means(spark, table_dir):
    return publishing.read_monthly_means(spark, str(table_dir)).drop(
        "deliveries", "last_delivery"
    )


def test_merge_is_idempotent_and_rewrites_only_affected_months(spark, raw, tmp_path):
    first_df = raw(WORKED_EXAMPLE[:6])
    second_df = raw(WORKED_EXAMPLE[6:])
    publishing.merge_delivery(first_df, 1, str(tmp_path))
    january_files = list_data_files(tmp_path, "month=2002-01")
    for batch_id, batch_df in ((2, second_df), (2, second_df), (1, first_df)):
        publishing.merge_delivery(batch_df, batch_id, str(tmp_path))
    assert_rows(read_stored_means(spark, tmp_path), WORKED_MONTHLY_MEANS)
    assert list_data_files(tmp_path, "month=2002-01") == january_files


def test_merge_rejects_batch_with_mismatched_measures(spark, raw, tmp_path):
    publishing.merge_delivery(raw(WORKED_EXAMPLE), 1, str(tmp_path))
    with pytest.raises(ValueError, match="other columns"):
        publishing.merge_delivery(raw(WORKED_EXAMPLE), 2, str(tmp_path), [DRY_BULB])
    assert_rows(read_stored_means(spark, tmp_path), WORKED_MONTHLY_MEANS)


@pytest.mark.parametrize("just_after", [True, False])
def test_merge_interrupted_at_commit_is_applied_exactly_once_on_replay(
    spark, raw, tmp_path, just_after
):
    publishing.merge_delivery(raw(WORKED_EXAMPLE[:6]), 1, str(tmp_path))
    with interrupt_at_commit(just_after):
        publishing.merge_delivery(raw(WORKED_EXAMPLE[6:8]), 2, str(tmp_path))
    assert read_stored_means(spark, tmp_path).agg(F.sum("readings")).first()[0] == (
        8 if just_after else 6
    )
    publishing.merge_delivery(raw(WORKED_EXAMPLE[6:8]), 2, str(tmp_path))
    publishing.merge_delivery(raw(WORKED_EXAMPLE[8:]), 3, str(tmp_path))
    assert_rows(read_stored_means(spark, tmp_path), WORKED_MONTHLY_MEANS)


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_session(conf):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_dir(make_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session({}))
