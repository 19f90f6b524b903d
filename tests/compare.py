"""Order-insensitive assertions for comparing DataFrames with expected rows."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in the data directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    _assert_tables_equal(actual, expected, 1e-9)


def assert_rows(
    result_df: DataFrame, expected_rows: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = result_df.toArrow()
    records = [
        dict(zip(actual.column_names, row, strict=True)) for row in expected_rows
    ]
    _assert_tables_equal(
        actual, pa.Table.from_pylist(records, actual.schema), tolerance
    )


def _assert_tables_equal(
    actual: pa.Table, expected: pa.Table, tolerance: float
) -> None:
    assert actual.num_rows == expected.num_rows
    # Compare null counts separately because pandas does not distinguish null from NaN.
    assert [c.null_count for c in actual.columns] == [
        c.null_count for c in expected.columns
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(expected),
        rtol=1e-9,
        atol=tolerance,
    )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas, sorting by non-float columns first so rounding errors cannot change the order."""
    pdf = table.to_pandas()
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    rounded_pdf = pdf.round({f.name: 7 for f in fields if pa.types.is_floating(f.type)})
    sort_columns = [field.name for field in fields]
    # Use the unrounded values as the final tiebreaker.
    sort_keys = rounded_pdf[sort_columns].join(
        pdf.select_dtypes("float").add_suffix(" unrounded")
    )
    sorted_index = sort_keys.sort_values(list(sort_keys.columns)).index
    return pdf.loc[sorted_index].reset_index(drop=True)
