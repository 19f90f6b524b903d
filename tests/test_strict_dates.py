"""Test that strict mode fails the job on an invalid date without a separate validation pass."""

import pyarrow.parquet as pq
import pytest

from obsgrid import cli
from obsgrid.operators.readings import parse_dated_readings, translate_bad_date_errors
from obsgrid.plans import analysis, loading
from tests.builders import WORKED_EXAMPLE, header_row, row, make_station_csv
from tests.compare import assert_rows


@pytest.mark.parametrize("cell", ["2002-02-30T00:00:00", "2002-01-05", "", None])
def test_strict_count_raises_on_invalid_date(raw, cell):
    error_pattern = (
        f"^station B reports the bad date '{'null' if cell is None else cell}'$"
    )
    with pytest.raises(ValueError, match=error_pattern), translate_bad_date_errors():
        parse_dated_readings(raw([row(), row("B", cell)]), strict=True).count()


def test_strict_load_scans_input_once_and_keeps_existing_table_on_failure(
    spark, raw, tmp_path
):
    raw_df = raw([*WORKED_EXAMPLE, header_row()])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    stored_df = loading.load_typed_readings(
        raw_df.mapInArrow(count_rows, raw_df.schema), str(tmp_path), strict=True
    )
    assert rows_read.value == len(WORKED_EXAMPLE) + 1
    with pytest.raises(ValueError, match="bad date 'never'"):
        loading.load_typed_readings(
            raw([row(), row(when="never")]), str(tmp_path), strict=True
        )
    assert_rows(
        stored_df, loading.load_typed_readings(raw_df, f"{tmp_path}/lenient").collect()
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").isEmpty()


def test_series_command_fails_on_invalid_date_only_in_strict_mode(
    spark, tmp_path, capsys
):
    args = ["series", f"{tmp_path}/a.csv", f"{tmp_path}/out"]
    (tmp_path / "a.csv").write_bytes(make_station_csv([row(), row(when="never")]))
    assert cli.main(args) == 0
    assert cli.main([*args, "--strict"]) == 1
    assert "bad date 'never'" in capsys.readouterr().err
    assert analysis.read_series(spark, f"{tmp_path}/out/series", "json").count() == 1
