"""Multi-year trend estimates robust to seasonality, gaps and outliers (Hirsch, Slack and Smith, 1982)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    median,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
)

from obsgrid.schema import LOCATION_COLUMNS

# Slopes within this tolerance of zero count as neither rising nor falling.
_ZERO_SLOPE_TOLERANCE = 1e-9


def seasonal_trends(field_means: DataFrame) -> DataFrame:
    """Compute the seasonal Sen slope and Kendall score of the monthly means, per field and location.

    Each of the `pairs` compares the same calendar month in two years and gives a slope per year.
    `trend_per_year` is the exact median slope. `z_score` is `rising` minus `falling`, divided by its standard
    deviation under the null hypothesis, with no tie correction. Groups with no pairs are omitted.

    The number of years bounds the pairs per location. Pairs are aggregated within their partition and never shuffled.
    """
    keys = ["field", *LOCATION_COLUMNS]
    year = substring("month", 1, 4).cast("int").alias("year")
    means = field_means.dropna(subset="value").repartition(*keys)
    seasons = means.groupBy(*keys, substring("month", 6, 2)).agg(
        sort_array(collect_list(struct(year, "value"))).alias("years")
    )
    exploded_df = seasons.select(
        *keys, "years", posexplode("years").alias("at", "earlier")
    )
    later = explode(F.slice("years", col("at") + 2, size("years"))).alias("later")
    pairs = exploded_df.select(*keys, size("years").alias("n"), "earlier", later)

    slope = expr("(later.value - earlier.value) / (later.year - earlier.year)")
    rising_count = count_if(slope > _ZERO_SLOPE_TOLERANCE)
    falling_count = count_if(slope < -_ZERO_SLOPE_TOLERANCE)
    # A calendar month with n means has n(n - 1) / 2 pairs, and adds n(n - 1)(2n + 5) / 18 to the variance.
    variance = F.sum(2 * col("n") + 5) / 9
    return pairs.groupBy(*keys).agg(
        count("*").alias("pairs"),
        median(slope).alias("trend_per_year"),
        rising_count.alias("rising"),
        falling_count.alias("falling"),
        ((rising_count - falling_count) / sqrt(variance)).alias("z_score"),
    )
