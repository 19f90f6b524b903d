"""Check spatial searches in dense clusters, at the poles and across the date line against all-pairs SQL."""

import random

import pytest

from obsgrid.models.donors import impute_missing_days
from obsgrid.operators.nearest import find_nearest_locations
from obsgrid.operators.stations import distinct_valid_locations
from obsgrid.queries import climate, common, maps, quality, stations
from tests import awkward
from tests.builders import row, write_data_dir
from tests.compare import assert_matches_sql, assert_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng = random.Random(5)

    def sample_cluster(lat, lon, stddev, count):
        return [(rng.gauss(lat, stddev), rng.gauss(lon, stddev)) for _ in range(count)]

    locations = [
        *sample_cluster(48, 11, 0.01, 900),
        *sample_cluster(48, 11, 0.4, 500),
        *sample_cluster(-30, 20, 0.000002, 40),
        *sample_cluster(-35, 25, 0.000004, 400),
        # Three dense lines of points just over 10 km apart. One extra location links the first two.
        *(
            (lat, 40 + step / 10_000)
            for lat in (20, 20.0901, 20.1802)
            for step in range(300)
        ),
        (20.0002, 40.02),
        *(
            (lat, (lon + 180) % 360 - 180)
            for lat, lon in sample_cluster(5, 180, 0.2, 80)
        ),
        *((rng.uniform(89.7, 90), rng.uniform(-180, 180)) for _ in range(60)),
        *((90, lon) for lon in range(-180, 181, 30)),
        *((-60 + step * 0.085, 100) for step in range(60)),
        *((rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)),
    ]
    rows = [
        row(lat=lat, lon=lon, dry_bulb=rng.randrange(300)) for lat, lon in locations
    ]
    input_dir = tmp_path_factory.mktemp("crowded")
    return write_data_dir(
        input_dir, observations=rows, land_shapes=awkward.tables()["land_shapes"]
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            stations.nearest_locations, stations.NEAREST_LOCATIONS_SQL, id="nearest"
        ),
        pytest.param(stations.site_clusters, stations.SITE_CLUSTERS_SQL, id="sites"),
        pytest.param(
            quality.neighbour_check, quality.NEIGHBOUR_CHECK_SQL, id="neighbours"
        ),
        pytest.param(
            maps.interpolated_heatmap, maps.INTERPOLATED_HEATMAP_SQL, id="surface"
        ),
        pytest.param(maps.land_means, maps.LAND_MEANS_SQL, id="land"),
    ],
)
def test_queries_match_sql_for_dense_clusters_poles_and_date_line(
    spark, crowded_dir, query, sql
):
    assert_matches_sql(query(spark, crowded_dir), sql, crowded_dir)


@pytest.mark.parametrize("few_probes", [0, 40])
def test_subdividing_grid_cells_preserves_nearest_locations(
    spark, crowded_dir, few_probes
):
    locations_df = distinct_valid_locations(common.observations(spark, crowded_dir))
    nearest_df = find_nearest_locations(locations_df, few_probes=few_probes)
    assert_matches_sql(nearest_df, stations.NEAREST_LOCATIONS_SQL, crowded_dir)


def test_imputes_missing_days_in_dense_cluster_across_date_line(spark, tmp_path):
    rng = random.Random(7)
    locations = [
        (rng.gauss(60, 1), (rng.gauss(0, 2) + 360) % 360 - 180) for _ in range(200)
    ]
    rows = [
        row("A", f"2002-01-{day}T00:00:00", *location, dry_bulb=rng.randrange(90))
        for location in locations
        for day in rng.sample(range(1, 13), rng.randint(1, 8))
    ]
    input_dir = write_data_dir(tmp_path, observations=rows)
    imputed_df = climate.fill_days_from_neighbours(spark, input_dir)
    assert_matches_sql(imputed_df, climate.FILL_DAYS_FROM_NEIGHBOURS_SQL, input_dir)


def test_imputation_needs_no_final_shuffle_when_donors_span_arrow_batches(
    spark, tmp_path, capsys
):
    rng = random.Random(8)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    rows = [
        row("A", f"2002-01-{day}T00:00:00", 48 + n / 20, 11, dry_bulb=rng.randrange(90))
        for n in range(60)
        for day in rng.sample(range(1, 13), 7)
    ]
    input_dir = write_data_dir(tmp_path, observations=rows)
    imputed_df = impute_missing_days(
        common.dated(session, input_dir), block_locations=8
    )
    imputed_df.explain()
    assert "Exchange" not in capsys.readouterr().out.partition("MapInArrow")[0]
    assert_matches_sql(imputed_df, climate.FILL_DAYS_FROM_NEIGHBOURS_SQL, input_dir)


def test_antipodes_are_each_others_only_neighbour(spark):
    poles_df = spark.createDataFrame(
        [(90.0, 0.0), (-90.0, 0.0)], "lat double, lon double"
    )
    nearest_df = find_nearest_locations(poles_df).select("lat", "seq", "neighbour_lat")
    assert_rows(nearest_df, [(90, 1, -90), (-90, 1, 90)])
    assert find_nearest_locations(poles_df.limit(1)).isEmpty()
