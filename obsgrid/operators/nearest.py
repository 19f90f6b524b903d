"""Exact k-nearest-neighbour search over locations, with no maximum distance.

A location's neighbours along a Z-order curve give an upper bound on the distance to its k nearest. The search
probes cubic grid cells of about that size, so cells are small in dense regions and large in sparse ones. A cell
with few probes is joined to them directly, at a cost proportional to its size. A dense cell with many probes
contributes only its first few locations in tie-break order as candidates. It is subdivided and probed again
only for the locations whose results it could still improve.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    floor,
    get,
    getbit,
    greatest,
    lag,
    least,
    lit,
    log2,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
)

from obsgrid.functions.geo import EARTH_RADIUS_KM, chord_to_arc_km
from obsgrid.operators import boxes
from obsgrid.operators.boxes import AXES, TOLERANCE_KM
from obsgrid.operators.joins import broadcast_if_small
from obsgrid.operators.spatial import (
    CUBE_COLUMNS,
    ROOT_SIDE_KM,
    great_circle_km,
    with_cube,
    explode_cubes_in_radius,
    with_position,
)
from obsgrid.schema import LOCATION_COLUMNS
from obsgrid.session import checkpoint_to_parquet, checkpoint

_CURVE_BITS = 30
# Covers the distances that tie when rounded to whole metres.
_TIE_TOLERANCE_KM = 0.0011
# Location counts above which a cell is dense: on the first pass, and after subdividing a dense cell.
_CROWD, _INNER_CROWD = 256, 16


def find_nearest_locations(
    locations: DataFrame, k: int = 3, few_probes: int = 512
) -> DataFrame:
    """Find the `k` nearest neighbours of each distinct location with valid coordinates.

    Neighbours are ranked by distance in whole metres, with ties broken by location. A cell probed by at most
    `few_probes` locations is joined directly; this threshold does not affect the result.
    """
    bounded_df = checkpoint(
        _with_search_bounds(checkpoint(with_position(locations)), k)
    )
    levels = [level for (level,) in bounded_df.select("level").distinct().collect()]
    probes = _with_cell(
        explode_cubes_in_radius(bounded_df, col("reach"), _cube_side_km())
    )
    probes = probes.select(
        *LOCATION_COLUMNS, *AXES, "limit", col("cell").alias("parent")
    )
    members = bounded_df.select(
        *LOCATION_COLUMNS, *AXES, explode(lit(levels or [0])).alias("level")
    )
    members = _with_cell(with_cube(members, _cube_side_km())).withColumn(
        "parent", col("cell")
    )

    candidate_dfs, dense_threshold = [], _CROWD
    while True:
        hot_cells = checkpoint(
            probes.groupBy("parent")
            .count()
            .filter(col("count") > few_probes)
            .drop("count")
        )
        candidate_dfs.append(
            _rank_candidates(
                _join_cell_members(
                    probes.join(hot_cells, "parent", "left_anti"), members
                )
            )
        )
        if hot_cells.isEmpty():
            break
        members = members.join(broadcast_if_small(hot_cells), "parent", "left_semi")
        cells = checkpoint(_summarise_cells(members, k, max(dense_threshold, k + 1)))
        probe_cells = probes.join(cells, "parent").withColumn(
            "best_case", _rank_lower_bound()
        )
        probe_cells = probe_cells.filter(col("best_case") <= col("limit"))
        candidate_dfs.append(
            _rank_candidates(probe_cells.withColumn("other", explode("offered")))
        )
        top_k_df = checkpoint(_select_top_k(candidate_dfs, k))
        candidate_dfs = [top_k_df.drop("seq")]
        if (probes := _get_unresolved_probes(probe_cells, top_k_df, k)).isEmpty():
            break
        members = _subdivide_cells(members, cells, probes)
        dense_threshold = _INNER_CROWD
    neighbour_cols = (
        col("rank")[name].alias(f"neighbour_{name}") for name in LOCATION_COLUMNS
    )
    return _select_top_k(candidate_dfs, k).select(
        *LOCATION_COLUMNS, "seq", *neighbour_cols, "distance_km"
    )


def _with_search_bounds(positions: DataFrame, k: int) -> DataFrame:
    """Add an upper bound on the neighbours' rank keys (`limit`), the search radius (`reach`) and the grid `level`."""
    x, y, z = (floor(col(axis) / ROOT_SIDE_KM * 2**_CURVE_BITS) for axis in AXES)
    octants = transform(
        sequence(lit(_CURVE_BITS - 1), lit(0)),
        lambda bit: (4 * getbit(x, bit) + 2 * getbit(y, bit) + getbit(z, bit)).cast(
            "string"
        ),
    )
    curve_df = positions.withColumn(
        "curve", array_join(octants, "")
    ).repartitionByRange("curve", *LOCATION_COLUMNS)
    curve_window = Window.partitionBy("range").orderBy("curve", *LOCATION_COLUMNS)
    location = struct(*LOCATION_COLUMNS)
    adjacent = [
        lag(location, offset).over(curve_window)
        for offset in range(-k, k + 1)
        if offset
    ]
    adjacent = curve_df.withColumn("range", spark_partition_id()).withColumn(
        "beside", array(*adjacent)
    )
    distances = sort_array(
        transform(
            array_compact("beside"), lambda other: great_circle_km(location, other)
        )
    )
    bounded_df = adjacent.withColumn(
        "km", coalesce(get(distances, k - 1), lit(4 * EARTH_RADIUS_KM))
    )
    search_radius = least(col("km") + _TIE_TOLERANCE_KM, lit(ROOT_SIDE_KM))
    max_location = struct(lit(90.0).alias("lat"), lit(180.0).alias("lon"))
    return bounded_df.select(
        *LOCATION_COLUMNS,
        *AXES,
        _rank_key(col("km"), max_location).alias("limit"),
        search_radius.alias("reach"),
        _level_for_distance(search_radius).alias("level"),
    )


def _summarise_cells(members: DataFrame, k: int, dense_threshold: int) -> DataFrame:
    """Compute each cell's location count (`held`), bounding `box` and candidate locations (`offered`)."""
    keys = ["parent", "cell"]
    numbered_df = members.withColumn(
        "seq", row_number().over(Window.partitionBy(*keys).orderBy(*LOCATION_COLUMNS))
    )
    sorted_locations = sort_array(collect_list(struct(*LOCATION_COLUMNS))).alias(
        "offered"
    )
    cell_candidates = (
        numbered_df.filter(col("seq") <= dense_threshold)
        .groupBy(*keys)
        .agg(sorted_locations)
    )
    cell_stats = members.groupBy(*keys).agg(
        count("*").alias("held"), boxes.bounding_box().alias("box")
    )
    candidates = F.slice(
        "offered",
        1,
        when(col("held") <= dense_threshold, dense_threshold).otherwise(k + 1),
    )
    return cell_stats.join(cell_candidates, keys).withColumn("offered", candidates)


def _join_cell_members(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Join each probe to every `other` location in its cell whose chord distance is within the probe's limit."""
    candidates = members.select(
        "parent", struct(*LOCATION_COLUMNS).alias("other"), struct(*AXES).alias("at")
    )
    dx, dy, dz = (col(axis) - col("at")[axis] for axis in AXES)
    is_within_limit = (
        sqrt(dx * dx + dy * dy + dz * dz)
        <= col("limit.metres") / 1000 + _TIE_TOLERANCE_KM
    )
    return candidates.join(broadcast_if_small(probes), "parent").filter(is_within_limit)


def _rank_candidates(candidates: DataFrame) -> DataFrame:
    location = struct(*LOCATION_COLUMNS)
    other = col("other")
    pairs = candidates.select(*LOCATION_COLUMNS, "limit", "other").filter(
        location != other
    )
    pairs = pairs.withColumn("distance_km", great_circle_km(location, other))
    ranked_df = pairs.withColumn("rank", _rank_key(col("distance_km"), other))
    return ranked_df.filter(col("rank") <= col("limit")).select(
        *LOCATION_COLUMNS, "rank", "distance_km"
    )


def _select_top_k(candidate_dfs: list[DataFrame], k: int) -> DataFrame:
    seq = dense_rank().over(Window.partitionBy(*LOCATION_COLUMNS).orderBy("rank"))
    ranked_df = reduce(DataFrame.union, candidate_dfs).withColumn("seq", seq)
    return ranked_df.filter(col("seq") <= k).distinct()


def _get_unresolved_probes(
    probe_cells: DataFrame, top_k_df: DataFrame, k: int
) -> DataFrame:
    """Return the probes that need another pass.

    A cell whose locations all tie on distance is skipped, since it has already contributed its best candidates.
    """
    box = col("box")
    max_metres = _round_to_metres(
        chord_to_arc_km(boxes.km_to_far_corner(box) + TOLERANCE_KM)
    )
    distances_vary = (max_metres > col("best_case.metres")) & (
        boxes.longest_side(box) > TOLERANCE_KM
    )
    kth_ranks = top_k_df.filter(col("seq") == k).select(*LOCATION_COLUMNS, "rank")
    bounded_df = probe_cells.filter(_has_more_members() & distances_vary).join(
        kth_ranks, list(LOCATION_COLUMNS), "left"
    )
    bounded_df = bounded_df.withColumn("limit", coalesce("rank", "limit"))
    unresolved_df = bounded_df.filter(col("best_case") <= col("limit"))
    return checkpoint_to_parquet(
        unresolved_df.select(
            *LOCATION_COLUMNS, *AXES, "limit", col("cell").alias("parent")
        )
    )


def _subdivide_cells(
    members: DataFrame, cells: DataFrame, probes: DataFrame
) -> DataFrame:
    """Reassign the members of each probed cell to cubes a quarter to half the size of its bounding box."""
    probed_cells = cells.join(
        probes.select(col("parent").alias("cell")).distinct(), "cell", "left_semi"
    )
    child_level = (_level_for_distance(boxes.longest_side(col("box"))) + 2).alias(
        "level"
    )
    # Deduplicate, since a cell may have been reached from several parents.
    unique_cells = checkpoint(
        probed_cells.groupBy("cell", child_level).agg(F.min("parent").alias("parent"))
    )
    probed_members = members.join(unique_cells, ["parent", "cell"]).withColumn(
        "parent", col("cell")
    )
    return checkpoint_to_parquet(_with_cell(with_cube(probed_members, _cube_side_km())))


def _with_cell(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", struct("level", *CUBE_COLUMNS)).drop(
        "level", *CUBE_COLUMNS
    )


def _cube_side_km() -> Column:
    """Return the cube side length at `level`. Level 0 contains the whole Earth, and each level halves the side."""
    return ROOT_SIDE_KM / F.pow(lit(2.0), "level")


def _level_for_distance(km: Column) -> Column:
    return floor(log2(ROOT_SIDE_KM / greatest(km, lit(TOLERANCE_KM)))).cast("int")


def _has_more_members() -> Column:
    return col("held") > size("offered")


def _rank_lower_bound() -> Column:
    return _rank_key(
        chord_to_arc_km(boxes.km_to_box(col("box")) - TOLERANCE_KM), col("offered")[0]
    )


def _rank_key(km: Column, location: Column) -> Column:
    return struct(
        _round_to_metres(km).alias("metres"),
        *(location[name].alias(name) for name in LOCATION_COLUMNS),
    )


def _round_to_metres(km: Column) -> Column:
    return floor(km * 1000 + 0.5)
