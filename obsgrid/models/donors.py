"""Imputation of missing daily temperatures from nearby donor locations.

Each donor is bias-corrected by its mean difference from the target location, so the cost grows with the number
of location pairs within the radius. Pairs are never materialised as rows: each task holds a block of targets,
streams the nearby donors in batches, and accumulates their contributions with a few matrix products.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    unix_date,
)

from obsgrid.functions.times import to_day
from obsgrid.operators.spatial import (
    pairwise_distances_km,
    map_neighbourhoods,
    with_position,
)
from obsgrid.schema import LOCATION_COLUMNS
from obsgrid.session import checkpoint

_IMPUTED_SCHEMA = "lat double, lon double, day date, dry_bulb double, donors long"
# Approximate limit on locations x days per block. A task keeps a few numbers in memory for each cell.
_MAX_BLOCK_CELLS = 2_000_000
_MAX_BLOCK_LOCATIONS = 4_096
_DONOR_BATCH_SIZE = 256


def impute_missing_days(
    readings: DataFrame,
    radius_km: float = 250.0,
    min_shared_days: int = 3,
    block_locations: int = 0,
) -> DataFrame:
    """Return the daily mean `dry_bulb` per mapped location, imputing interior gaps where possible.

    A donor is another location within the radius with at least `min_shared_days` overlapping days. An imputed
    value is the weighted mean of the donors' values for that day, each offset by the pair's mean difference.
    Weights are inverse squared distances, with distances floored at 1 km. `donors` is the donor count, or 0 on
    observed days. A task processes about `block_locations` locations at a time; by default the block size is
    derived from the number of distinct days.
    """
    day = to_day(col("ts")).alias("day")
    observed = readings.groupBy(*LOCATION_COLUMNS, day).agg(
        avg("dry_bulb").alias("dry_bulb")
    )
    observed = checkpoint(observed.dropna(subset="dry_bulb"))
    epoch_day = unix_date("day")
    records = observed.groupBy(*LOCATION_COLUMNS).agg(
        sort_array(collect_list(struct(epoch_day.alias("day"), "dry_bulb"))).alias(
            "days"
        ),
        (F.max(epoch_day) - F.min(epoch_day) >= count("*")).alias("has_gaps"),
    )
    records = checkpoint(with_position(records.filter(size("days") >= min_shared_days)))
    days = np.sort(observed.select(epoch_day).distinct().toArrow()[0].to_numpy())
    block_size = block_locations or min(
        _MAX_BLOCK_CELLS // max(len(days), 1) + 1, _MAX_BLOCK_LOCATIONS
    )
    impute = partial(_impute_block, radius_km, min_shared_days, days)
    imputed = map_neighbourhoods(
        records.filter("has_gaps"),
        records,
        radius_km,
        block_size,
        impute,
        _IMPUTED_SCHEMA,
    )
    return observed.withColumn("donors", lit(0).cast("long")).unionByName(imputed)


def _impute_block(
    radius_km: float,
    min_shared_days: int,
    days: np.ndarray,
    targets: pa.StructArray,
    neighbours: Iterator[pa.StructArray],
) -> pa.RecordBatch:
    """Impute gaps for a block of targets. Self-pairs are harmless: a target has no values on its missing days."""
    target_values, target_mask, in_range = _build_daily_matrices(targets, days)
    weighted_sum, weight_sum, donor_counts = np.zeros((3, *target_values.shape))
    batch_size = min(_DONOR_BATCH_SIZE, _MAX_BLOCK_CELLS // len(days) + 1)
    for donors in (
        batch[i : i + batch_size]
        for batch in neighbours
        for i in range(0, len(batch), batch_size)
    ):
        donor_values, donor_mask, _ = _build_daily_matrices(donors, days)
        distances_km = pairwise_distances_km(targets, donors)
        shared_days = target_mask @ donor_mask.T
        offsets = (
            target_values @ donor_mask.T - target_mask @ donor_values.T
        ) / np.maximum(shared_days, 1)
        is_donor = (distances_km <= radius_km) & (shared_days >= min_shared_days)
        weights = is_donor / np.maximum(distances_km, 1) ** 2
        weighted_sum += weights @ donor_values + (weights * offsets) @ donor_mask
        weight_sum += weights @ donor_mask
        donor_counts += is_donor @ donor_mask
    rows, columns = gaps = np.nonzero(
        in_range & (target_mask == 0) & (donor_counts > 0)
    )
    return pa.record_batch(
        {
            **{name: targets.field(name).take(rows) for name in LOCATION_COLUMNS},
            "day": pa.array(days[columns], pa.date32()),
            "dry_bulb": weighted_sum[gaps] / weight_sum[gaps],
            "donors": donor_counts[gaps].astype(np.int64),
        }
    )


def _build_daily_matrices(
    records: pa.StructArray, days: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return location-by-day matrices of values (0 if missing), 0/1 presence, and days inside the record's range."""
    day_lists = records.field("days")
    record_days, values = (
        column.to_numpy() for column in day_lists.flatten().flatten()
    )
    lengths = day_lists.value_lengths().to_numpy()
    in_calendar = np.isin(record_days, days)
    cells = np.repeat(np.arange(len(records)), lengths)[in_calendar], np.searchsorted(
        days, record_days[in_calendar]
    )
    matrix, mask = np.zeros((2, len(records), len(days)))
    matrix[cells], mask[cells] = values[in_calendar], 1
    ends = np.cumsum(lengths)
    return (
        matrix,
        mask,
        (record_days[ends - lengths, None] < days)
        & (days < record_days[ends - 1, None]),
    )
