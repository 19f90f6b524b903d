"""Tests for the CLI commands that take a table of raw rows as input."""

import pyarrow.parquet as pq

from obsgrid import cli
from obsgrid.plans.publishing import read_published
from tests.builders import WORKED_EXAMPLE, make_raw_table, row


def test_publish_reissue_tiles_and_trends_run_end_to_end(spark, tmp_path, capsys):
    rows_path, reissues_path, output_dir = (
        f"{tmp_path}/{name}" for name in ("rows", "reissues", "out")
    )
    pq.write_table(make_raw_table(WORKED_EXAMPLE), rows_path)
    pq.write_table(make_raw_table([row("A")]), reissues_path)
    assert (
        cli.main(["publish", rows_path, output_dir])
        == cli.main(["publish", reissues_path, output_dir, "--reissues"])
        == 0
    )
    assert read_published(spark, output_dir).count() == 6

    assert (
        cli.main(
            [
                "tiles",
                rows_path,
                output_dir,
                "--fields=WindSpeed",
                "--min-zoom=2",
                "--max-zoom=3",
            ]
        )
        == 0
    )
    assert {tile.parts[-4:-2] for tile in tmp_path.rglob("*.png")} == {
        ("WindSpeed", "2"),
        ("WindSpeed", "3"),
    }
    assert cli.main(["trends", rows_path, output_dir]) == 0
    assert capsys.readouterr().out.endswith(": 2 trends\n")
