"""Sketch- and sample-based estimates stay within their stated error bounds."""

import math

import numpy as np
import pytest

from obsgrid.queries import models
from obsgrid.queries.common import WITH_MEANS, WITH_READINGS, unpivot_sql
from obsgrid.schema import MEASURES
from tests.builders import row, write_data_dir
from tests.compare import assert_rows, run_sql


def query_exact_values(
    sql: str, data_dir: str, num_key_columns: int
) -> dict[tuple, tuple]:
    rows = [tuple(record.values()) for record in run_sql(sql, data_dir).to_pylist()]
    return {values[:num_key_columns]: values[num_key_columns:] for values in rows}


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory):
    """400 stations with mostly distinct values, plus one reading duplicated 20,000 times."""
    values = np.random.default_rng(6).lognormal(3, 1, 40_000)
    rows = [row(f"S{n % 400}", dry_bulb=value) for n, value in enumerate(values)]
    duplicates = [row(wind_speed=5)] * 20_000
    return write_data_dir(
        tmp_path_factory.mktemp("dense"), observations=rows + duplicates
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "dense_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_colour_break_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""{WITH_READINGS} SELECT data_year, field, list(number ORDER BY number)
        FROM ({unpivot_sql("reading", MEASURES)}) WHERE number IS NOT NULL GROUP BY ALL"""
    exact = query_exact_values(sql, data_dir, 2)
    breaks = models.approx_colour_breaks(spark, data_dir).collect()
    assert len(breaks) == 5 * len(exact)
    for year, field, percentile, count, value in breaks:
        (sorted_values,) = exact[year, field]
        assert count == len(sorted_values) and value in sorted_values
        assert (
            np.searchsorted(sorted_values, value, "left")
            <= (percentile / 100 + 0.005) * count
        )
        assert (
            np.searchsorted(sorted_values, value, "right")
            >= (percentile / 100 - 0.005) * count
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"""{WITH_READINGS}
        SELECT period, count(*), count(DISTINCT station),
               count(DISTINCT (station, date_trunc('hour', ts)))
        FROM (SELECT *, unnest([month, month[:4], 'all']) AS period FROM stationed)
        WHERE dry_bulb IS NOT NULL GROUP BY ALL"""
    exact = query_exact_values(sql, data_dir, 1)
    estimates = models.approx_network_coverage(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for period, num_readings, *distinct_counts in estimates:
        assert num_readings == exact[period,][0]
        assert distinct_counts == pytest.approx(exact[period,][1:], rel=0.05, abs=2)


def test_ten_percent_sample_is_unbiased_and_deterministic(spark, data_dir):
    sql = f"""{WITH_MEANS} SELECT month, field, count(*), avg(number), stddev_pop(number)
        FROM numbers WHERE number IS NOT NULL GROUP BY ALL"""
    exact = query_exact_values(sql, data_dir, 2)
    estimates = models.sampled_monthly_means(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for month, field, num_values, sample_size, estimate in estimates:
        count, mean, stddev = exact[month, field]
        assert (
            num_values == count
            and abs(sample_size - count / 10) <= 2 * math.sqrt(count) + 2
        )
        assert (estimate is None) == (sample_size == 0)
        assert sample_size < 100 or abs(estimate - mean) <= 6 * stddev / math.sqrt(
            sample_size
        )
    assert_rows(models.sampled_monthly_means(spark, data_dir), estimates)


def test_bootstrap_approximates_standard_error_of_the_mean(spark, data_dir):
    sql = f"""{WITH_READINGS} SELECT month, count(*), avg(mean), stddev_pop(mean) / sqrt(count(*))
        FROM (SELECT station, month, avg(dry_bulb) AS mean FROM stationed GROUP BY ALL)
        WHERE mean IS NOT NULL GROUP BY ALL"""
    exact = query_exact_values(sql, data_dir, 1)
    estimates = models.station_sampling_error(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for month, num_stations, value, standard_error, low, high in estimates:
        count, mean, exact_error = exact[month,]
        assert (num_stations, value) == (count, pytest.approx(mean)) and low <= high
        if count >= 30:
            assert standard_error == pytest.approx(exact_error, rel=0.35)
            assert (
                0.8 * exact_error <= value - low <= 4 * exact_error
                and 0.8 * exact_error <= high - value <= 4 * exact_error
            )
    assert_rows(models.station_sampling_error(spark, data_dir), estimates)
