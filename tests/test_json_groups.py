"""JSON lines of any length can be read back from their files. The file corruption is synthetic."""

import json

import pytest

from obsgrid.operators.ordering import unnest
from obsgrid.plans import analysis
from tests.builders import row
from tests.compare import assert_rows

TEXTS = [f'{n:02}"}},{{"seq":]é\n' for n in range(25)]


@pytest.fixture
def stored(raw, tmp_path):
    df = raw(
        [row(lat=lat, dry_bulb=text) for lat in (1, None) for text in TEXTS]
        + [row(lat=2)]
    )
    return unnest(analysis.store_histories(df, str(tmp_path), per_range=4), "readings")


def test_location_spanning_multiple_ranges_round_trips_as_one_line(
    spark, stored, tmp_path
):
    files = tmp_path.glob("readings/*.json")
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    file_rows = [
        (record["lat"], r["seq"], r["dry_bulb_text"])
        for record in records
        for r in record["readings"]
    ]
    expected = [(lat, *item) for lat in (1, None) for item in enumerate(TEXTS, 1)] + [
        (2, 1, None)
    ]
    assert (
        len(records) == 3
        and sorted(file_rows, key=lambda file_row: [1, None, 2].index(file_row[0]))
        == expected
    )
    assert_rows(stored.select("lat", "seq", "dry_bulb_text"), expected)
    projected_df = unnest(
        analysis.read_histories(spark, str(tmp_path), "drybulb"), "readings"
    )
    assert_rows(projected_df.drop("lon", "ts"), expected)


def test_read_reflects_file_contents_and_detects_corruption(spark, stored, tmp_path):
    file = min(tmp_path.glob("readings/part-long-*"))
    original = file.read_bytes()
    file.write_bytes(original.replace(b'"17', b'"XY'))
    assert stored.filter("dry_bulb_text like 'XY%'").count() == 1
    corrupt_cases = {
        original[:-1]: "does not match its index",
        original[:-3] + b"}}\n": "does not match its index",
        original.replace(b'"seq":17,', b'"seq":17;'): "MALFORMED_RECORD",
    }
    for content, expected_error in corrupt_cases.items():
        file.write_bytes(content)
        with pytest.raises(Exception, match=expected_error):
            analysis.read_histories(spark, str(tmp_path)).collect()
    (tmp_path / "readings/_index/ranges/_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="not written to its end"):
        analysis.read_histories(spark, str(tmp_path))


def test_rerun_removes_stale_long_line_files(raw, stored, tmp_path):
    assert analysis.store_histories(raw([row()]), str(tmp_path)).count() == 1
    assert not list(tmp_path.glob("readings/part-long-*"))
