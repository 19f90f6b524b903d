"""Example-based and property-based tests for column expressions."""

import math
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, size, when

from obsgrid.functions import cells, fields, geo, lines, times, urls
from obsgrid.schema import RAW_COLUMNS, DEFAULT_MEASURES, HEADER, MEASURES
from tests import brute_force as brute
from tests.builders import format_csv_line

# Each Hypothesis example is a list of cases, so a single Spark job checks many inputs.
few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def text_lists(alphabet: str, longest: int = 8) -> st.SearchStrategy:
    return st.lists(st.text(alphabet, max_size=longest), min_size=150, max_size=200)


def evaluate_column_function(spark, function, values, arrow_type=pa.string()) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(values, arrow_type)}))
    return [result for (result,) in df.select(function(col("value"))).collect()]


def check(spark, function, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, list(cases))))
        == cases
    )


def test_measures_match_hourly_header_columns():
    assert len(HEADER) == len(set(RAW_COLUMNS)) == 125
    assert [m.header for m in MEASURES] == [
        name for name in HEADER if "hourly" in name.lower()
    ]


def test_coerce_numeric_accepts_only_plain_finite_decimals(spark):
    valid = {
        "12": 12,
        "-3.5": -3.5,
        "+0.02": 0.02,
        ".5": 0.5,
        "3.": 3,
        "1e2": 100,
        "  7 ": 7,
    }
    invalid = [
        "",
        "T",
        "45s",
        "12d",
        "0x1p3",
        "1_000",
        "NaN",
        "inf",
        "1e999",
        "7\n",
        "\t7",
        None,
    ]
    check(spark, cells.coerce_numeric, valid | dict.fromkeys(invalid))


def test_coerce_numeric_normalizes_negative_zero(spark):
    assert (
        math.copysign(
            1, *evaluate_column_function(spark, cells.coerce_numeric, ["-0.0"])
        )
        == 1
    )


@few_large_examples
@given(text_lists("0123456789+-.eE d"))
def test_coerce_numeric_matches_python_reference(spark, values):
    assert evaluate_column_function(spark, cells.coerce_numeric, values) == list(
        map(brute.number, values)
    )


def test_parse_flagged_number(spark):
    cases = {
        "45s": 45,
        " 2.50V ": 2.5,
        "45": None,
        "45 s": None,
        "45ss": None,
        "45S": None,
        "s": None,
    }
    check(spark, cells.parse_flagged_number, cases)


def test_nan_becomes_null(spark):
    assert evaluate_column_function(
        spark, cells.nan_to_null, [1.0, math.nan, None], pa.float64()
    ) == [1, None, None]


def test_parse_timestamp_rejects_incomplete_or_invalid_values(spark):
    valid = {
        "2002-1-5T3:04:5": datetime(2002, 1, 5, 3, 4, 5),
        "2004-02-29T0:0:0": datetime(2004, 2, 29),
    }
    invalid = [
        "2002-01-05",
        "2002-02-29T00:00:00",
        "2002-01-05 03:04:05",
        "2002-01-05T03:04:05Z",
    ]
    invalid += [
        "2002-01-05T23:59:60",
        "0000-01-01T00:00:00",
        " 2002-01-05T03:04:05",
        "",
    ]
    check(spark, times.parse_timestamp, valid | dict.fromkeys(invalid))


def test_month_key_uses_four_digit_years(spark):
    cases = {"0001-1-1T0:0:0": "0001-01", "9999-12-31T23:59:59": "9999-12"}
    check(spark, lambda cell: times.month_key(times.parse_timestamp(cell)), cases)


def test_hour_start_handles_dst_gap_and_pre_epoch_timestamps(spark):
    cases = {
        "2002-04-07T02:30:00": datetime(2002, 4, 7, 2),
        "1969-12-31T23:59:59": datetime(1969, 12, 31, 23),
    }
    check(spark, lambda cell: times.hour_start(times.parse_timestamp(cell)), cases)


REQUESTS = {
    "WindSpeed, BulbTemperature": [10, 20, 23],
    "pressure": [13, 14, 17, 18],
    "Wind, Speed": [21, 22, 23],
    " WINDSPEED ,": [23],
    "Sunrise": [],
    "Wind.*": [],
    " , ": [],
    "s\N{KELVIN SIGN}y": [],
}


def test_requested_headers_resolves_request_column(spark):
    expected = {
        request: [HEADER[i] for i in indices] for request, indices in REQUESTS.items()
    }
    check(spark, fields.requested_headers, expected)


@pytest.mark.parametrize(("text", "places"), REQUESTS.items())
def test_select_measures_resolves_request_string(text, places):
    if places:
        assert [
            HEADER.index(measure.header) for measure in fields.select_measures(text)
        ] == places
    else:
        with pytest.raises(ValueError, match="selects no hourly measure"):
            fields.select_measures(text)


def test_default_request_selects_default_measures():
    assert fields.select_measures() == DEFAULT_MEASURES


def test_extract_hrefs(spark):
    cases = {
        """<a href="1">x</a><A class=f HREF = '2'><a\nhref=3><a href="1">""": [
            "1",
            "2",
            "3",
            "1",
        ],
        """<a href=""><a href=><a href="a&amp;b&lt;"><a href="'q'">""": [
            "",
            "",
            "a&b&lt;",
            "'q'",
        ],
        """<a name="top"><a data-href="no"><abbr href="no"><link href="no">""": [],
        """<a title="x > y, href='no'" download href="yes" href="second">""": ["yes"],
        """<img alt="<a href='no'>"> 1 < 2 <a href="yes">""": ["yes"],
        """<!-- <a href="no"> --><SCRIPT>"<a href='no'><!--"</script><a href="yes">""": [
            "yes"
        ],
        """<style>/* <a href="no"> */</style><a href="yes"><!-- <a href="no">""": [
            "yes"
        ],
        None: None,
    }
    check(spark, urls.extract_hrefs, cases)


def test_long_pages_and_long_cells_do_not_overflow_the_stack(spark):
    page = (
        "<!--"
        + "x" * 200_000
        + "--><a "
        + "b=c " * 50_000
        + "href=yes>"
        + "<a href=z>" * 20_000
    )
    assert evaluate_column_function(
        spark, lambda html: size(urls.extract_hrefs(html)), [page]
    ) == [20_001]
    cell = 'x"' * 100_000
    assert evaluate_column_function(
        spark, lines.split_cells, [format_csv_line([cell, "y"])]
    ) == [[cell, "y"]]


def test_url_file_name(spark):
    cases = {
        "http://h/a+b%20c.csv": "a+b c.csv",
        "http://h/100%.csv": "100%.csv",
        "http://h/%C3%A9%zz%2541%FF": "é%zz%41\N{REPLACEMENT CHARACTER}",
        "http://h/..%2Fx.csv": "../x.csv",
        "http://h/": "",
    }
    check(spark, urls.url_file_name, cases)


def test_is_safe_name(spark):
    unsafe = dict.fromkeys(["", ".", "..", "a/b", "a\\b", "a\tb", "a\0"], False)
    check(
        spark,
        urls.is_safe_name,
        unsafe | dict.fromkeys(["a b.csv", "...", ".a", "é"], True),
    )


def test_safe_relative_path_prevents_path_traversal(spark):
    cases = {
        "team b/x": "team b/x/f",
        "/abs//./x/": "%/abs/%/%2E/x/%/f",
        "../x": "%2E%2E/x/f",
        "%2E%2E": "%252E%252E/f",
        "_records/2002.zip": "%5Frecords/2002%2Ezip/f",
        "": "%/f",
        "%": "%25/f",
    }
    check(spark, lambda folder: urls.safe_relative_path(folder, lit("f")), cases)


def test_safe_file_stems_are_unique_and_length_limited(spark):
    stems = evaluate_column_function(
        spark, urls.safe_file_stem, ["a b", "a+b", "_a", "é" * 300, "é" * 301]
    )
    assert len(set(stems)) == 5
    assert all(len(stem) < 240 and not stem.startswith("_") for stem in stems)


@few_large_examples
@given(
    st.lists(
        st.lists(st.sampled_from(b"\r\na\xef\xbb\xbf\xe2\xed\xa0\xf0")).map(bytes),
        min_size=99,
    )
)
def test_decode_lines_matches_python_reference(spark, contents):
    assert evaluate_column_function(
        spark, lines.decode_lines, contents, pa.binary()
    ) == list(map(brute.lines, contents))


@few_large_examples
@given(text_lists('",a \r'))
def test_split_cells_matches_python_reference(spark, values):
    actual = evaluate_column_function(
        spark, lambda v: when(lines.is_well_formed(v), lines.split_cells(v)), values
    )
    assert actual == list(map(brute.cells, values))


@few_large_examples
@given(text_lists('",a \\#\r\t\0é', longest=4))
def test_parse_cells_preserves_well_formed_cells(spark, values):
    rows = list(zip(values, values[1:], values[2:]))
    csv_lines = [format_csv_line(row) for row in rows] + [",".join(row) for row in rows]
    csv_lines = [line for line in csv_lines if len(brute.cells(line) or ()) == 3]
    parsed = evaluate_column_function(
        spark, lambda line: lines.parse_cells(line, RAW_COLUMNS[:3]), csv_lines
    )
    assert list(map(list, parsed)) == list(map(brute.cells, csv_lines))


def test_distance_across_antimeridian_and_between_antipodes(spark):
    def distance_from_antimeridian(lon):
        return geo.distance_km(lit(0.0), lit(180.0), lit(0.0), lon)

    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    distances = evaluate_column_function(
        spark, distance_from_antimeridian, [-179.0, 0.0], pa.float64()
    )
    assert distances == pytest.approx([km_per_degree, 180 * km_per_degree])
