"""Detection and correction of artificial breakpoints in monthly station temperatures.

Nearby stations see the same weather, so their difference series is stable until one is relocated or gets a
new instrument. A step detected against most neighbours is attributed to the station itself.
This follows Menne and Williams, "Homogenization of Temperature Series via Pairwise Comparisons" (2009),
with a sliding-window two-sample test to detect the steps. Slow drift or differing seasonal cycles can also
pass that test, so a step must be significant between the days immediately before and after it as well.

Records have gaps, so a step may have started before the month in which it is detected. It is dated by least
squares on the days shared with all reference series, including those too short for the test. A step with an
ambiguous date is not corrected, since that would bias the months in between. Nor is a step that those days
do not support, which is an artefact of breakpoints in a few of the reference series.

Each reference series (counted in the `witnesses` column) comes from a panel, a group of stations in one
spatial cell. In sparse cells each station is its own panel. In dense cells stations are assigned round-robin
to a fixed number of panels, each represented by its daily composite. Every neighbour therefore contributes,
while the number of references per station stays bounded.

There can still be hundreds of references, so pairs are never materialised as rows. Each task compares a block
of nearby stations with the surrounding composites and emits only per-station results.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    unix_date,
)

from obsgrid.functions.geo import has_valid_coordinates
from obsgrid.functions.times import to_day, month_key, month_index
from obsgrid.operators.ordering import number_rows
from obsgrid.operators.spatial import (
    CUBE_COLUMNS,
    pairwise_distances_km,
    map_neighbourhoods,
    with_cube,
    with_position,
)
from obsgrid.schema import LOCATION_COLUMNS
from obsgrid.session import checkpoint_to_parquet, checkpoint

# Maximum and minimum number of overlapping months compared on each side of a breakpoint.
_WINDOW_MONTHS = 12
_FEWEST_MONTHS = 3
# Overlapping days on each side used to confirm a breakpoint.
_NEAR_DAYS = 20
# The best date must outscore all dates more than this many months away by this many daily variances: the 95%
# critical value of the likelihood ratio in Hansen, "Sample Splitting and Threshold Estimation" (2000).
_DATING_MONTHS = 1
_DATING_MARGIN = 7.35
# Minimum fraction of references, weighted by day count, that must show at least half the step at its date.
_SUPPORT = 0.6

# Clip daily differences to this many degrees around their monthly median to limit spikes and stuck sensors.
_OUTLIER = 6.0
# Noise floor for a daily difference, in degrees, applied however low the sample variance is.
_DAILY_NOISE = 0.5
_FEWEST_WITNESSES = 2
_SITES_PER_RADIUS = 4
_PANELS_PER_SITE = 6
_LEVELLING_PASSES = 3
_BLOCK_STATIONS = 512

_VERDICT = "station string, number int, witnesses int, shift double"


class _SegmentStats(NamedTuple):
    """Day count, mean difference and sum of squared deviations on one side of each candidate breakpoint."""

    days: np.ndarray
    mean: np.ndarray
    squares: np.ndarray


class _CandidateBreakpoints(NamedTuple):
    """A station's candidate breakpoints, one per reference and pair of successive overlapping months.

    `step` is the change in mean difference between the month indexes `since` and `month`. `weight` is its
    inverse variance, in units of the daily variance `noise`. `is_testable` is true if there are enough months
    on both sides. `scores` holds two t-statistics: the first compares the months before and after, weighted
    by day count, and the second compares the nearest days.
    """

    month: np.ndarray
    since: np.ndarray
    step: np.ndarray
    weight: np.ndarray
    noise: np.ndarray
    is_testable: np.ndarray
    scores: np.ndarray


def homogenize_series(
    readings: DataFrame, radius_km: float = 600.0, threshold: float = 4.0
) -> DataFrame:
    """Return each station's monthly `dry_bulb` and its value `adjusted` to the most recent segment's level.

    `shift` is the step size in the month where a step starts, `adjustment` is the sum of all later
    steps, and `witnesses` is the number of panels the month could be tested against. A step is
    significant against a panel if it reaches `threshold` standard errors in both the monthly and daily tests.
    It is corrected only if it can be dated to within a month.
    """
    daily_totals = checkpoint(
        readings.groupBy(
            "station", to_day(col("ts")).alias("day"), *LOCATION_COLUMNS
        ).agg(F.sum("dry_bulb").alias("total"), F.count("dry_bulb").alias("numbers"))
    ).filter(col("numbers") > 0)
    total = F.sum("total").alias("total")
    count = F.sum("numbers").alias("numbers")
    days = daily_totals.groupBy("station", "day").agg(
        total, count, (total / count).alias("value")
    )
    series = days.groupBy("station", _month_column()).agg(
        (total / count).alias("dry_bulb")
    )
    members = _assign_panels(daily_totals, radius_km)
    records, panels = _records(_align_to_panel_level(days, members), members)
    detect = partial(_detect_block_breakpoints, radius_km, threshold)
    detections = map_neighbourhoods(
        records, panels, radius_km, _BLOCK_STATIONS, detect, _VERDICT
    )

    latest_first = Window.partitionBy("station").orderBy(desc("month"))
    later_shift_sum = F.sum("shift").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        series.withColumn("number", month_index(col("month")))
        .join(checkpoint(detections), ["station", "number"], "left")
        .drop("number")
        .withColumn("adjustment", coalesce(later_shift_sum, lit(0.0)))
        .withColumn("adjusted", col("dry_bulb") + col("adjustment"))
        .fillna({"witnesses": 0})
    )


def _month_column() -> Column:
    return month_key(col("day")).alias("month")


def _assign_panels(daily_totals: DataFrame, radius_km: float) -> DataFrame:
    """Return the latest location, record length (`days`) and `panel` of each station with valid coordinates."""
    stations = (
        daily_totals.filter(has_valid_coordinates(col("lat"), col("lon")))
        .groupBy("station")
        .agg(
            F.count("*").alias("days"),
            F.max(struct("day", *LOCATION_COLUMNS)).alias("home"),
        )
        .select("station", "days", "home.lat", "home.lon")
    )
    binned = with_cube(with_position(stations), radius_km / _SITES_PER_RADIUS)
    panel = struct(
        *CUBE_COLUMNS, (col("seq") % _PANELS_PER_SITE).alias("number")
    ).alias("panel")
    return checkpoint(
        number_rows(binned, CUBE_COLUMNS, ["days", "station"]).select(
            *stations.columns, panel
        )
    )


def _align_to_panel_level(days: DataFrame, members: DataFrame) -> DataFrame:
    """Offset each station's daily `value` by a constant to match the level of its panel.

    Otherwise the composite would jump whenever a warmer or colder member starts or stops reporting.
    """
    values = checkpoint(
        days.join(members, "station").select("station", "panel", "day", "value")
    )
    for _ in range(_LEVELLING_PASSES):
        composites = values.groupBy("panel", "day").agg(
            avg("value").alias("composite"), F.count("*").alias("voices")
        )
        shared_days = checkpoint(composites.filter(col("voices") > 1))
        if shared_days.isEmpty():
            break
        bias = avg(col("value") - col("composite")).alias("excess")
        station_biases = checkpoint(
            values.join(shared_days, ["panel", "day"]).groupBy("station").agg(bias)
        )
        corrected_value = col("value") - coalesce("excess", lit(0.0))
        aligned = values.join(station_biases, "station", "left").withColumn(
            "value", corrected_value
        )
        values = checkpoint_to_parquet(aligned.drop("excess"))
    return values


def _records(values: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the stations with enough months to test, and all panels, each with a position and `days` array.

    A panel takes the location of its member with the longest record.
    """
    day = unix_date("day").alias("day")
    month = month_index(_month_column()).alias("month")
    station_days = sort_array(collect_list(struct(day, month, "value"))).alias("days")
    records = (
        values.groupBy("station")
        .agg(station_days)
        .join(members.drop("days"), "station")
    )
    records = records.filter(size(array_distinct("days.month")) >= 2 * _FEWEST_MONTHS)
    sums = values.groupBy("panel", "day").agg(
        F.sum("value").alias("total"), F.count("*").alias("voices")
    )
    composites = sums.groupBy("panel").agg(
        collect_list(struct(day, "total", "voices")).alias("days")
    )
    locations = members.groupBy("panel").agg(
        F.max(struct("days", *LOCATION_COLUMNS)).alias("longest")
    )
    panels = composites.join(
        locations.select("panel", "longest.lat", "longest.lon"), "panel"
    )
    records, panels = (
        with_position(df).withColumn("panel", to_json("panel"))
        for df in (records, panels)
    )
    return checkpoint(records), panels


def _detect_block_breakpoints(
    radius_km: float,
    threshold: float,
    records: pa.StructArray,
    neighbours: Iterator[pa.StructArray],
) -> pa.RecordBatch:
    """Return the reference count (`witnesses`) and `shift` per station in a block and month index (`number`).

    Only days reported by both the station and the reference are compared, so that weather cancels out. A
    station is excluded from its own panel's composite.
    """
    panels = pa.concat_arrays(list(neighbours))
    days, months, values = (
        column.to_numpy() for column in records.field("days").flatten().flatten()
    )
    panel_days, totals, member_counts = (
        column.to_numpy() for column in panels.field("days").flatten().flatten()
    )
    calendar, columns = np.unique(days, return_inverse=True)
    panel_idx = np.repeat(
        np.arange(len(panels)), panels.field("days").value_lengths().to_numpy()
    )
    overlap_idx = np.flatnonzero(np.isin(panel_days, calendar))
    entry_lookup = np.full((len(panels), len(calendar)), -1, np.int32)
    entry_lookup[
        panel_idx[overlap_idx], np.searchsorted(calendar, panel_days[overlap_idx])
    ] = overlap_idx
    index_by_panel = {
        panel: i for i, panel in enumerate(panels.field("panel").to_pylist())
    }
    offsets = np.append(0, np.cumsum(records.field("days").value_lengths().to_numpy()))

    results = []
    for index, distances_km in enumerate(pairwise_distances_km(records, panels)):
        station_rows = slice(*offsets[index : index + 2])
        nearby = np.flatnonzero(distances_km <= radius_km)
        nearby_entries = entry_lookup[np.ix_(nearby, columns[station_rows])]
        reference, day = matched = np.nonzero(nearby_entries >= 0)
        entry = nearby_entries[matched]
        value = values[station_rows][day]
        is_own_panel = nearby[reference] == index_by_panel.get(
            records.field("panel")[index].as_py(), -1
        )
        peer_counts = member_counts[entry] - is_own_panel
        diffs = value - (totals[entry] - is_own_panel * value) / np.maximum(
            peer_counts, 1
        )
        valid = peer_counts > 0
        series = np.unique(months[station_rows])
        reference_counts = np.zeros(len(series), np.int32)
        shifts = np.full(len(series), np.nan)
        if valid.any():
            candidates = _find_candidate_breakpoints(
                reference[valid], months[station_rows][day[valid]], diffs[valid]
            )
            reference_counts[:], strengths = _score_breakpoints(
                candidates, series, threshold
            )
            for peak_month in _find_peak_months(series, strengths):
                for month, shift in _locate_breakpoints(candidates, series, peak_month):
                    shifts[series == month] = shift
        results.append((np.full(len(series), index), series, reference_counts, shifts))
    indices, month_idx, reference_counts, shifts = map(np.concatenate, zip(*results))
    output = {
        "number": month_idx,
        "witnesses": reference_counts,
        "shift": pa.array(shifts, mask=np.isnan(shifts)),
    }
    return pa.record_batch(
        {"station": records.field("station").take(indices), **output}
    )


def _find_candidate_breakpoints(
    reference: np.ndarray, month: np.ndarray, diffs: np.ndarray
) -> _CandidateBreakpoints:
    """Find candidate breakpoints in a station's daily differences, which must be sorted by reference and day."""
    starts = np.flatnonzero(np.diff(reference, prepend=-1) | np.diff(month, prepend=-1))
    offsets = np.append(starts, len(diffs))
    reference = reference[starts]
    month = month[starts]
    days = np.diff(offsets)
    sorted_diffs = diffs[np.lexsort((diffs, np.repeat(starts, days)))]
    median = np.repeat(sorted_diffs[starts + days // 2], days)
    diffs = np.clip(diffs, median - _OUTLIER, median + _OUTLIER)
    totals = np.add.reduceat(diffs, starts)

    split = np.flatnonzero(reference[1:] == reference[:-1]) + 1
    first = np.maximum(
        split - _WINDOW_MONTHS, np.searchsorted(reference, reference[split])
    )
    stop = np.minimum(
        split + _WINDOW_MONTHS, np.searchsorted(reference, reference[split], "right")
    )
    before, after = (
        _compute_segment_stats(
            totals, totals**2 / days, low, high, offsets[high] - offsets[low]
        )
        for low, high in ((first, split), (split, stop))
    )
    split_day = offsets[split]
    n_pre = np.minimum(before.days, _NEAR_DAYS)
    n_post = np.minimum(after.days, _NEAR_DAYS)
    pre = _compute_segment_stats(diffs, diffs**2, split_day - n_pre, split_day, n_pre)
    post = _compute_segment_stats(
        diffs, diffs**2, split_day, split_day + n_post, n_post
    )
    noise = np.maximum(
        (pre.squares + post.squares) / np.maximum(n_pre + n_post - 2, 1),
        _DAILY_NOISE**2,
    )
    pooled_var = np.maximum(
        (before.squares + after.squares) / np.maximum(stop - first - 2, 1), noise
    )
    return _CandidateBreakpoints(
        month=month[split],
        since=month[split - 1],
        step=after.mean - before.mean,
        weight=before.days * after.days / (before.days + after.days),
        noise=noise,
        is_testable=np.minimum(split - first, stop - split) >= _FEWEST_MONTHS,
        scores=np.stack(
            [
                _compute_t_statistics(before, after, pooled_var),
                _compute_t_statistics(pre, post, noise),
            ]
        ),
    )


def _compute_segment_stats(
    totals: np.ndarray,
    squares: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    days: np.ndarray,
) -> _SegmentStats:
    """Sum each segment separately, since one extreme value would corrupt a cumulative sum for all later ones."""
    bounds = np.column_stack([starts, stops]).ravel()
    total, sum_squares = (
        np.add.reduceat(np.append(terms, 0.0), bounds)[::2]
        for terms in (totals, squares)
    )
    return _SegmentStats(days, total / days, sum_squares - total**2 / days)


def _compute_t_statistics(
    before: _SegmentStats, after: _SegmentStats, variance: np.ndarray
) -> np.ndarray:
    return (after.mean - before.mean) / np.sqrt(
        variance * (1 / before.days + 1 / after.days)
    )


def _score_breakpoints(
    candidates: _CandidateBreakpoints, series: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each month's reference count and step strength. The strength is NaN unless most references agree."""
    bins = np.searchsorted(series, candidates.month[candidates.is_testable])
    scores = candidates.scores[:, candidates.is_testable]
    bin_weights = (
        None,
        scores.min(axis=0) >= threshold,
        scores.max(axis=0) <= -threshold,
        scores.sum(axis=0),
    )
    reference_counts, up_votes, down_votes, total = (
        np.bincount(bins, weights, len(series)) for weights in bin_weights
    )
    agreeing_votes = np.maximum(up_votes, down_votes)
    has_majority = (agreeing_votes >= _FEWEST_WITNESSES) & (
        2 * agreeing_votes > reference_counts
    )
    strength = np.round(np.abs(total) / np.sqrt(np.maximum(reference_counts, 1)), 6)
    return reference_counts, np.where(has_majority, strength, np.nan)


def _find_peak_months(series: np.ndarray, strengths: np.ndarray) -> list[int]:
    """Return the months whose step strength is the maximum within `_WINDOW_MONTHS` on either side."""
    steps = [(strengths[i], series[i]) for i in np.flatnonzero(~np.isnan(strengths))]
    return [
        month
        for strength, month in steps
        if (strength, month)
        == max(step for step in steps if abs(step[1] - month) <= _WINDOW_MONTHS)
    ]


def _locate_breakpoints(
    candidates: _CandidateBreakpoints, series: np.ndarray, seen: int
) -> Iterator[tuple[int, float]]:
    """Yield the best-fitting month and shift for the step detected in month `seen`, if unambiguous and supported.

    A candidate applies to every month in the gap it spans. The square of a month's `fit` is the reduction in
    the sum of squared daily differences from fitting a common step there.
    """
    at_peak = candidates.is_testable & (candidates.month == seen)
    step_size = np.median(candidates.step[at_peak])
    noise = np.median(candidates.noise[at_peak])
    months = series[np.abs(series - seen) <= _WINDOW_MONTHS]
    spans = (candidates.since < months[:, None]) & (months[:, None] <= candidates.month)
    months, spans = months[spans.any(axis=1)], spans[spans.any(axis=1)]
    fit = np.array(
        [
            candidates.weight[span]
            @ candidates.step[span]
            / np.sqrt(candidates.weight[span].sum())
            for span in spans
        ]
    )
    gain = np.round(np.maximum(np.sign(step_size) * fit, 0) ** 2, 6)
    best = np.lexsort((months, gain))[-1]
    margin = gain[best] - gain[np.abs(months - months[best]) > _DATING_MONTHS].max(
        initial=0
    )
    step = candidates.step[spans[best]]
    weight = candidates.weight[spans[best]]
    support = (
        weight[2 * np.sign(step_size) * step > abs(step_size)].sum() / weight.sum()
    )
    if margin >= _DATING_MARGIN * noise and round(support, 6) >= _SUPPORT:
        yield months[best], np.median(np.repeat(step, np.ceil(weight).astype(int)))
