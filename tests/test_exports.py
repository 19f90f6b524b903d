"""Statistics for exported files are the same regardless of which parser reads them back."""

import pytest
from pyspark.sql.functions import lit, substring_index

from obsgrid.functions.lines import to_quoted_csv_line
from obsgrid.sources.station_files import compute_file_stats, write_station_files
from tests.builders import row
from tests.compare import assert_rows


@pytest.mark.parametrize("split_bytes", [1, 1 << 20])
def test_only_large_files_use_the_row_parser(spark, raw, tmp_path, split_bytes):
    # Synthetic remarks that cover CSV edge cases.
    remarks = [None, "", '"', ' a,""b" ', "é😀\0", "two\nlines", "NULL", "back\\"]
    raw_df = raw([row("A", None, None, None, rem=remark) for remark in remarks])
    lines_df = raw_df.select(
        lit("a%20b.csv").alias("target"), to_quoted_csv_line().alias("line")
    )
    multiline = write_station_files(lines_df, str(tmp_path))
    stats_df = compute_file_stats(spark, str(tmp_path), multiline, split_bytes)
    assert len(stats_df.inputFiles()) == (split_bytes == 1)
    actual_df = stats_df.withColumn("path", substring_index("path", "/", -1))
    assert_rows(
        actual_df,
        [("a%20b.csv", 8, 8 + 6, 8 + sum(len(remark or "") for remark in remarks))],
    )
