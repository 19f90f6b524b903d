"""Jobs that write maps or model results under an output folder and return the main table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    explode,
    floor,
    format_string,
    lit,
    sequence,
    when,
)

from obsgrid.functions.cells import coerce_numeric
from obsgrid.functions.fields import layer_title, select_measures
from obsgrid.functions.urls import safe_file_stem
from obsgrid.models.donors import impute_missing_days
from obsgrid.models.kriging import fit_kriging, predict_kriging_grid
from obsgrid.models.patterns import compute_anomaly_patterns
from obsgrid.operators.heatmaps import heatmap_points, with_heatmap_scale
from obsgrid.operators.joins import null_safe_join
from obsgrid.operators.means import monthly_field_means, monthly_means, unpivot_fields
from obsgrid.operators.raster import marker_pixels, rasterize_outlines
from obsgrid.operators.readings import parse_dated_readings, filter_valid_coordinates
from obsgrid.operators.trends import seasonal_trends
from obsgrid.schema import DEFAULT_REQUEST, DRY_BULB, LOCATION_COLUMNS
from obsgrid.session import checkpoint
from obsgrid.sources.images import HEIGHT, WIDTH, write_images
from obsgrid.sources.tables import gathered, write_table

# Valid elevations range from the Dead Sea to the highest summits; other values are missing-data sentinels.
_ELEVATION_LIMITS_M = (-500, 9_000)


def store_monthly_frames(
    rows: DataFrame, output: str, request: str = DEFAULT_REQUEST
) -> DataFrame:
    """Write a map layer per field and month to `frames`, using the same colour scale for all months."""
    measures = select_measures(request)
    monthly = monthly_means(parse_dated_readings(rows, measures), measures)
    frames = with_heatmap_scale(
        heatmap_points(unpivot_fields(monthly, [*LOCATION_COLUMNS, "month"], measures))
    )
    return write_table(
        gathered(frames, "field", "month"), f"{output}/frames", ["field", "month"]
    )


def store_trend_maps(
    rows: DataFrame, output: str, request: str = DEFAULT_REQUEST
) -> DataFrame:
    """Write each measure's trend slope and significance per location to `trends`, partitioned by field."""
    measures = select_measures(request)
    trends = seasonal_trends(
        monthly_field_means(
            filter_valid_coordinates(parse_dated_readings(rows, measures)), measures
        )
    )
    return write_table(trends, f"{output}/trends", ["field"])


def render_maps(
    layers: DataFrame, output: str, shapes: DataFrame | None = None, zoom: int = 1
) -> DataFrame:
    """Render each scaled layer over the land `shapes`, and return one row per image written.

    Images are written to `images/<field>_heatmap_<row>_<column>.png`, in a folder per `data_year` if the
    layers have that column. At `zoom` 1 each layer is a single image of the world.
    """
    keys = [key for key in ("data_year", "field") if key in layers.columns]
    scales = checkpoint(layers.groupBy(*keys).agg(F.min("value"), F.max("value")))
    scales = scales.toDF(*keys, "vmin", "vmax")
    tile_indices = explode(sequence(lit(0), lit(zoom - 1)))
    tile_keys = ["tile_row", "tile_col"]
    range_label = when(
        col("vmin").isNotNull(), format_string("(%.1f to %.1f)", "vmin", "vmax")
    )
    title = concat_ws(" ", layer_title(col("field")), range_label)
    stem = concat_ws("/", *(safe_file_stem(col(key).cast("string")) for key in keys))
    target = format_string("%s_heatmap_%d_%d.png", stem, *tile_keys)
    images = scales.withColumn("tile_row", tile_indices).withColumn(
        "tile_col", tile_indices
    )
    images = images.withColumns({"title": title, "target": target})

    tile_exprs = {
        "tile_row": floor(col("py") / HEIGHT),
        "tile_col": floor(col("px") / WIDTH),
    }
    markers = checkpoint(marker_pixels(layers, keys, zoom).withColumns(tile_exprs))
    pixels = null_safe_join(markers, images, [*keys, *tile_keys])
    if shapes is not None:
        pixels = pixels.unionByName(
            rasterize_outlines(shapes, zoom)
            .withColumns(tile_exprs)
            .join(images, tile_keys)
        )
    write_images(pixels, images, f"{output}/images")

    pixel_counts = markers.groupBy(*keys, *tile_keys).agg(
        count("*").alias("marker_pixels")
    )
    report = null_safe_join(images, pixel_counts, [*keys, *tile_keys], "left").fillna(
        {"marker_pixels": 0}
    )
    return report.withColumnRenamed("target", "path")


def store_filled_days(rows: DataFrame, output: str) -> DataFrame:
    """Write daily temperatures per location to `days`; `is_filled` flags values imputed from neighbours."""
    days = impute_missing_days(
        filter_valid_coordinates(parse_dated_readings(rows, [DRY_BULB]))
    )
    return write_table(
        days.withColumn("is_filled", col("donors") > 0), f"{output}/days"
    )


def store_anomaly_patterns(rows: DataFrame, output: str) -> DataFrame:
    """Write the leading anomaly patterns to `loadings`, and a map layer per pattern to `scores`."""
    patterns = compute_anomaly_patterns(
        monthly_means(
            filter_valid_coordinates(parse_dated_readings(rows, [DRY_BULB])), [DRY_BULB]
        )
    )
    write_table(heatmap_points(patterns.scores), f"{output}/scores", ["pattern"])
    return write_table(patterns.loadings, f"{output}/loadings")


def store_kriged_maps(
    rows: DataFrame, output: str, request: str = DEFAULT_REQUEST
) -> DataFrame:
    """Write the fitted kriging parameters to `parameters`, and a global prediction grid per field to `grid`."""
    measures = select_measures(request)
    elevation_m = coerce_numeric(col("elevation"))
    elevation = when(elevation_m.between(*_ELEVATION_LIMITS_M), elevation_m).alias(
        "elevation"
    )
    mean_exprs = [
        avg(name).alias(name) for name in ["elevation", *(m.name for m in measures)]
    ]
    monthly = (
        parse_dated_readings(rows, measures, [elevation])
        .groupBy(*LOCATION_COLUMNS, "month")
        .agg(*mean_exprs)
    )
    location_means = monthly.groupBy(*LOCATION_COLUMNS).agg(*mean_exprs)
    model = fit_kriging(
        unpivot_fields(location_means, [*LOCATION_COLUMNS, "elevation"], measures)
    )
    write_table(model.parameters, f"{output}/parameters")
    return write_table(predict_kriging_grid(model), f"{output}/grid", ["field"])
