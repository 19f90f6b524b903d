"""Operators that split a skewed group across tasks return the same results as a single task."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, size

from obsgrid.operators import distributions, ordering, series
from obsgrid.operators.components import label_components
from obsgrid.operators.joins import broadcast_if_small
from obsgrid.session import checkpoint_to_parquet, checkpoint
from tests import brute_force as brute
from tests.compare import assert_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Prevent AQE from coalescing the small partitions in these tests into one."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="module")
def skewed():
    """(key, value) pairs with one hot key, many duplicate rows, and a null key."""
    rng = random.Random(1)
    keys = ["hot"] * 600 + [None] * 50 + [f"k{rng.randrange(30)}" for _ in range(300)]
    return [(key, round(rng.paretovariate(1.5), 2)) for key in keys] + [
        ("hot", 2.0)
    ] * 400


@pytest.fixture
def values(spark, skewed):
    return spark.createDataFrame(skewed, "key string, value double")


def groups(pairs) -> dict:
    return {
        k: sorted(v for _, v in rows)
        for k, rows in brute.group(pairs, lambda p: p[0]).items()
    }


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(100, False), (100_000, True)])
def test_broadcasts_only_within_size_limit(values, capsys, max_bytes, is_broadcast):
    broadcast_if_small(values, max_bytes).explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast


def test_uses_skew_join_above_broadcast_limit(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(0, 20_000, numPartitions=8).withColumn(
        "key", least("id", lit(100))
    )
    joined_df = df.join(
        broadcast_if_small(df.groupBy("key").count(), max_bytes=0), "key"
    )
    assert joined_df.toArrow().num_rows == 20_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_rows_are_numbered_across_range_partitions(values, skewed):
    expected = [
        (k, v, seq)
        for k, vs in groups(skewed).items()
        for seq, v in enumerate(vs, start=1)
    ]
    assert_rows(ordering.number_rows(values, ["key"], ["value"]), expected)


def test_nested_rows_are_numbered_across_records_and_range_partitions(values, skewed):
    nested_df = ordering.sort_and_nest(
        values, ["key"], "items", per_record=70, least_range=10
    )
    expected = [
        (k, seq, v)
        for k, vs in groups(skewed).items()
        for seq, v in enumerate(vs, start=1)
    ]
    assert_rows(ordering.unnest(nested_df, "items"), expected)
    assert nested_df.agg(F.max(size("items"))).first()[0] == 70


def test_nesting_shuffles_once_without_python_udfs_and_splits_only_large_groups(
    values, monkeypatch, capsys
):
    def explain_and_checkpoint(df):
        df.explain()
        return checkpoint(df)

    monkeypatch.setattr(ordering, "checkpoint", explain_and_checkpoint)
    records = ordering.sort_and_nest(
        values, ["key"], "items", per_record=600, least_range=10
    ).collect()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    records_by_key = brute.group(records, lambda record: record.key)
    hot_records = sorted(
        records_by_key.pop("hot"), key=lambda record: record.items[0].seq
    )
    assert [record.part for record in hot_records] == list(range(len(hot_records)))
    assert (
        len(hot_records) >= 4 and max(len(record.items) for record in hot_records) < 400
    )
    assert all(
        [record.part for record in group] == [0] for group in records_by_key.values()
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(500).select(lit(None).cast("int").alias("key"), "id")
    expected = [(None, n, n * (n - 1) // 2, sum(range(500))) for n in range(500)]
    assert_rows(ordering.with_running_totals(df, ["key"], ["id"], "id"), expected)


@pytest.mark.parametrize("values_per_task", [20, 10_000])
def test_percentiles_are_exact(values, skewed, values_per_task):
    percents = (0, 10, 50, 90, 100)
    expected = [
        (key, len(vs), *np.percentile(vs, percents))
        for key, vs in groups(skewed).items()
    ]
    assert_rows(
        distributions.percentiles(values, ["key"], percents, values_per_task), expected
    )


@pytest.mark.parametrize("values_per_task", [20, 10_000])
def test_sigma_clipping_matches_reference_within_and_across_tasks(
    values, skewed, values_per_task
):
    def sigma_clip(numbers, passes=0):
        mean = statistics.fmean(numbers)
        threshold = 3 * statistics.pstdev(numbers) + 1e-9
        inliers = [number for number in numbers if abs(number - mean) <= threshold]
        return (
            (len(inliers), passes, mean)
            if inliers == numbers
            else sigma_clip(inliers, passes + 1)
        )

    expected = []
    for key, numbers in groups(skewed).items():
        num_inliers, passes, mean = sigma_clip(numbers)
        expected.append((key, num_inliers, len(numbers) - num_inliers, passes, mean))
    assert max(passes for *_, passes, _ in expected) > 3
    assert_rows(
        distributions.sigma_clipped_means(values, ["key"], 3.0, values_per_task),
        expected,
    )


@pytest.fixture(scope="module")
def timeline():
    """(timestamp, value) pairs over about two years, with runs ranging from one point to many weeks."""
    rng = random.Random(2)
    ts = datetime(1969, 6, 1)
    value = 0.0
    points = []
    for _ in range(1500):
        ts += timedelta(hours=rng.choices([1, 6, 24, 25, 500], [60, 60, 60, 1, 1])[0])
        value = rng.choice([0.0, 1.0]) if rng.random() < rng.choice([0, 0.2]) else value
        points.append((ts, value))
    return points


@pytest.fixture
def points(spark, timeline):
    return spark.createDataFrame(timeline, "ts timestamp_ntz, value double").withColumn(
        "key", lit(1)
    )


@pytest.mark.parametrize(("max_gap_hours", "min_points"), [(None, 1), (24, 8)])
def test_runs_are_merged_across_block_boundaries(
    points, timeline, max_gap_hours, min_points
):
    run_ids = [0]
    timestamps = [ts for ts, _ in timeline] + [None]
    for (prev_ts, prev_value), (ts, value) in zip(timeline, timeline[1:]):
        exceeds_gap = max_gap_hours is not None and ts - prev_ts > timedelta(
            hours=max_gap_hours
        )
        run_ids.append(run_ids[-1] + (prev_value != value or exceeds_gap))
    runs = [
        list(indices)
        for _, indices in groupby(range(len(timeline)), run_ids.__getitem__)
    ]
    expected = [
        (
            1,
            timeline[run[0]][1],
            timestamps[run[0]],
            timestamps[run[-1]],
            len(run),
            timestamps[run[-1] + 1],
        )
        for run in runs
        if len(run) >= min_points
    ]
    max_gap_seconds = max_gap_hours and max_gap_hours * 3600
    assert_rows(
        series.runs(points, ["key"], ["value"], max_gap_seconds, min_points), expected
    )


def test_rolling_24h_window_excludes_lower_bound(points, timeline):
    expected = []
    for window_end, _ in timeline:
        window = [
            value
            for ts, value in timeline
            if window_end - timedelta(days=1) < ts <= window_end
        ]
        expected.append(
            (
                1,
                window_end,
                2 * len(window),
                brute.mean(window),
                min(window),
                max(window),
            )
        )
    assert_rows(
        series.rolling_24h_stats(points.union(points), ["key"], "value"), expected
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(200, 400))]
    components_df = label_components(
        spark.range(401).toDF("node"), spark.createDataFrame(edges)
    )
    expected = [
        (node, node // 200 * 200, 200 if node < 400 else 1) for node in range(401)
    ]
    assert_rows(components_df.select("node", "component", "members"), expected)


def test_parquet_checkpoint_keeps_size_estimates_accurate_across_iterative_joins(
    spark, capsys
):
    state_df = spark.range(1_000)
    for _ in range(4):
        state_df = checkpoint_to_parquet(state_df.join(state_df.select("id"), "id"))
    state_df.explain("cost")
    assert " KiB" in capsys.readouterr().out and state_df.count() == 1_000
    assert checkpoint_to_parquet(state_df.filter("id < 0")).collect() == []
