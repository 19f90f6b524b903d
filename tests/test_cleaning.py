"""Quality check results are applied to the raw rows without shuffling them, regardless of the fault count."""

import pytest
from pyspark.sql.functions import raise_error

from obsgrid.plans import cleaning, loading
from obsgrid.sources.tables import write_in_turns
from tests.builders import row
from tests.compare import assert_rows


def test_faults_exceeding_broadcast_limit_are_applied_in_batches(
    spark, raw, tmp_path, monkeypatch, capsys
):
    def explain_and_write(batch_dfs, *args):
        assert len(batch_dfs) == 3
        for batch_df in batch_dfs:
            batch_df.explain()
        return write_in_turns(batch_dfs, *args)

    monkeypatch.setattr(cleaning, "write_in_turns", explain_and_write)
    rows = [row(f"S{n}", dry_bulb=value) for n in range(6) for value in (30, 31)]
    cleaning.clean_temperatures(raw(rows), str(tmp_path), faults_at_once=2)
    assert "hashpartitioning" not in capsys.readouterr().out
    stored_df = spark.read.parquet(f"{tmp_path}/readings").select(
        "station", "dry_bulb", "reason"
    )
    assert_rows(
        stored_df,
        [
            (f"S{n}", *outcome)
            for n in range(6)
            for outcome in ((30, "duplicate"), (31, None))
        ],
    )


def test_batched_write_commits_after_last_batch_and_rerun_is_idempotent(
    spark, tmp_path
):
    failing_df = spark.range(1).select(
        raise_error("lost input").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="lost input"):
        write_in_turns([spark.range(2), failing_df], str(tmp_path))
    assert not (tmp_path / "_SUCCESS").exists()
    assert_rows(
        write_in_turns([spark.range(2), spark.range(2, 3)], str(tmp_path)),
        [(0,), (1,), (2,)],
    )
    assert (tmp_path / "_SUCCESS").exists()


def test_partitioned_write_uses_concurrent_writers_instead_of_sorting(
    spark, raw, tmp_path, monkeypatch
):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    write_table = loading.write_table

    def check_and_write(*args):
        assert int(spark.conf.get(max_writers_key)) > 2
        return write_table(*args)

    monkeypatch.setattr(loading, "write_table", check_and_write)
    loading.validate_readings(
        raw([row(wind_speed=n) for n in (1, -1, 2, -2)]).coalesce(1), str(tmp_path)
    )
    stored_df = spark.read.parquet(f"{tmp_path}/readings").select(
        "part", "hourlywindspeed"
    )
    assert_rows(
        stored_df,
        [
            ("checked", "1"),
            ("checked", "2"),
            ("quarantine", "-1"),
            ("quarantine", "-2"),
        ],
    )
    assert spark.conf.get(max_writers_key) == "0"
