"""Compaction changes a table's file layout without changing its rows."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import count_distinct

from obsgrid import cli
from obsgrid.plans import compaction
from obsgrid.sources.versions import VersionedTable
from tests.builders import header_row, row
from tests.compare import assert_rows

STORED_REMARKS = [(2002, None)] * 2 + [(2002, ""), (2003, "alone")]


@pytest.fixture
def path(raw, tmp_path):
    first_rows = [row(), header_row(), row(rem="alone", data_year=2003)]
    for delivery, rows in (
        ("first", first_rows),
        ("second", [row(), row(rem="")]),
        ("first", first_rows),
    ):
        compaction.append_readings(raw(rows).coalesce(1), str(tmp_path), delivery)
    return str(tmp_path)


def read_remarks(spark, path):
    return compaction.read_appended_readings(spark, path).select("data_year", "rem")


def test_concurrent_append_is_preserved_and_compacted_years_are_skipped(
    spark, raw, path, monkeypatch
):
    def append_and_commit(*args, **kwargs):
        monkeypatch.undo()
        compaction.append_readings(raw([row(rem="late")]), path, "third")
        VersionedTable.commit(*args, **kwargs)

    monkeypatch.setattr(VersionedTable, "commit", append_and_commit)
    report = compaction.compact_readings(spark, path)
    assert_rows(
        report.select("data_year", "files_before", "files_after"),
        [(2002, 2, 1), (2003, 1, 1)],
    )
    assert cli.main(["compact", path]) == 0
    assert_rows(read_remarks(spark, path), [*STORED_REMARKS, (2002, "late")])

    files = set(read_remarks(spark, path).inputFiles())
    compaction.compact_readings(spark, path)
    assert len(files) == 2 and set(read_remarks(spark, path).inputFiles()) == files
    assert spark.read.parquet(f"{path}/compactions").count() == 2


def test_output_that_differs_from_source_is_not_committed(spark, path, monkeypatch):
    original_write = VersionedTable.write
    monkeypatch.setattr(
        VersionedTable,
        "write",
        lambda table, df: original_write(table, df.fillna("", "rem")),
    )
    with pytest.raises(RuntimeError, match="differs"):
        compaction.compact_readings(spark, path)
    assert_rows(read_remarks(spark, path), STORED_REMARKS)


def test_compaction_avoids_shuffle_and_sort(spark, path, monkeypatch, capsys):
    original_write = VersionedTable.write
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"

    def explain_and_write(table, df):
        df.explain()
        assert int(spark.conf.get(max_writers_key)) > 1
        return original_write(table, df)

    monkeypatch.setattr(VersionedTable, "write", explain_and_write)
    compaction.compact_readings(spark, path)
    plan = capsys.readouterr().out
    assert (
        "FileScan" in plan
        and "Exchange" not in plan
        and spark.conf.get(max_writers_key) == "0"
    )
    assert_rows(read_remarks(spark, path), STORED_REMARKS)


def test_oversized_file_is_split(spark, raw, tmp_path):
    rng = random.Random(6)
    df = raw([row(rem=rng.randbytes(2_000).hex()) for _ in range(300)]).coalesce(1)
    compaction.append_readings(df, str(tmp_path), "only")
    year_stats = compaction.compact_readings(
        spark, str(tmp_path), target_bytes=400_000
    ).first()
    assert (year_stats.files_before, year_stats.files_after) == (1, 4)
    assert (
        read_remarks(spark, str(tmp_path)).agg(count_distinct("rem")).first()[0] == 300
    )


def test_output_outside_file_size_bounds_is_not_committed(spark, path):
    files = set(read_remarks(spark, path).inputFiles())
    with pytest.raises(RuntimeError, match="no files of about 10000 bytes"):
        compaction.compact_readings(spark, path, target_bytes=10_000, attempts=2)
    assert set(read_remarks(spark, path).inputFiles()) == files


def test_uncommitted_delivery_is_ignored_until_retried(spark, raw, path):
    Path(path, "deliveries/delivery=second/_SUCCESS").unlink()
    assert_rows(read_remarks(spark, path), [(2002, None), (2003, "alone")])
    compaction.append_readings(raw([row(), row(rem="")]), path, "second")
    assert_rows(read_remarks(spark, path), STORED_REMARKS)
