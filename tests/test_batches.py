"""Batch tables store only changes and return the same rows after replays, interrupted writes and compaction."""

import pytest
from pyspark.sql.functions import lit

from obsgrid.sources import batches
from tests.compare import assert_rows

MERGE_LATEST = batches.keep_latest_by(["id"])


@pytest.fixture
def table(tmp_path) -> str:
    return str(tmp_path)


def change(spark, ids: range, value: int | None):
    return spark.range(ids.start, ids.stop).withColumn("value", lit(value).cast("int"))


def tally(spark, table):
    return (
        MERGE_LATEST(batches.read_batches(spark, table, "id long, value int"))
        .groupBy("value")
        .count()
    )


def test_small_batches_do_not_rewrite_existing_files(spark, table):
    assert (
        tally(spark, table).isEmpty()
        and batches.compact_batches(spark, table, MERGE_LATEST) == 0
    )
    batches.append_batch(change(spark, range(50_000), 0), table)
    initial_files = set(spark.read.parquet(table).inputFiles())
    for batch_id in (1, 9, 10):
        batches.write_batch(
            spark,
            change(spark, range(batch_id, batch_id + 2), batch_id),
            table,
            batch_id,
        )
    stored_df = spark.read.parquet(table)
    assert initial_files < set(stored_df.inputFiles()) and stored_df.count() == 50_006
    assert_rows(tally(spark, table), [(0, 49_995), (1, 2), (9, 1), (10, 2)])


def test_compaction_preserves_results_and_later_batches_take_precedence(spark, table):
    for value in (1, 2, 3):
        batches.append_batch(change(spark, range(value, 5), value), table)
    for _ in range(2):
        assert batches.compact_batches(spark, table, MERGE_LATEST) == 3
        assert_rows(tally(spark, table), [(1, 1), (2, 1), (3, 2)])
        assert len(tally(spark, table).inputFiles()) == 1
    batches.append_batch(change(spark, range(4, 6), None), table)
    assert_rows(tally(spark, table), [(1, 1), (2, 1), (3, 1), (None, 2)])


def test_replay_rewrites_only_uncommitted_batches(spark, table, tmp_path):
    for batch_id in (0, 1):
        batches.write_batch(spark, change(spark, range(3), batch_id), table, batch_id)
    (tmp_path / "batch=1/_SUCCESS").unlink()
    assert_rows(tally(spark, table), [(0, 3)])
    for batch_id in (0, 1):
        batches.write_batch(spark, change(spark, range(2), 7), table, batch_id)
    assert_rows(tally(spark, table), [(0, 1), (7, 2)])


def test_partitioned_batches_may_be_empty(spark, table):
    for ids in (range(0), range(2), range(0)):
        batches.append_batch(change(spark, ids, 1), table, ["value"])
        batches.compact_batches(spark, table, MERGE_LATEST, ["value"])
    assert_rows(tally(spark, table), [(1, 2)])
