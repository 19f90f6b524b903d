"""Build the download manifest from index pages and sample files from it."""

import random

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    pandas_udf,
    posexplode,
    row_number,
    sha2,
)

from obsgrid.functions.urls import (
    extract_hrefs,
    file_url,
    index_url,
    is_data_link,
    is_safe_name,
    url_file_name,
)
from obsgrid.operators.ordering import number_rows
from obsgrid.session import checkpoint

# The range of years that hosts publish, and defaults for omitted request parameters.
FIRST_YEAR = 1901
LAST_YEAR = 2024
DEFAULT_YEAR = 2002
DEFAULT_FILE_COUNT = 2
DEFAULT_ARCHIVE_FOLDER = "archives"


def is_published_year(year: Column) -> Column:
    """Check whether the year is in the range that hosts publish."""
    return year.between(FIRST_YEAR, LAST_YEAR)


def with_year_index_urls(requests: DataFrame) -> DataFrame:
    """Fill in each request's default `data_year`, and add its `index_url` and `year_is_valid`."""
    year = coalesce("data_year", lit(DEFAULT_YEAR))
    return requests.withColumns(
        {
            "data_year": year,
            "index_url": index_url(col("base_url"), year),
            "year_is_valid": is_published_year(year),
        }
    )


def extract_links(pages: DataFrame) -> DataFrame:
    """Return one row per anchor: `page_url`, the page's other columns, a 1-based `seq` and `href`."""
    pages = pages.withColumnRenamed("url", "page_url")
    links = pages.select(
        "*", posexplode(extract_hrefs(col("html"))).alias("seq", "href")
    )
    return links.withColumn("seq", col("seq") + 1).drop("html")


def filter_station_links(links: DataFrame) -> DataFrame:
    """Keep the links to station files, including duplicates."""
    return links.where(is_data_link(col("href")))


def extract_file_urls(pages: DataFrame) -> DataFrame:
    """Extract the links to station files and resolve each to a full `url`."""
    links = filter_station_links(extract_links(pages))
    return links.withColumn("url", file_url(col("page_url"), col("href")))


def build_file_manifest(pages: DataFrame) -> DataFrame:
    """Return one row per page and distinct file URL, with its destination file name."""
    url_counts = (
        extract_file_urls(pages).groupBy("page_url", "url", "data_year").count()
    )
    file_name = url_file_name(col("url"))
    return url_counts.select(
        "page_url",
        "url",
        "data_year",
        file_name.alias("file_name"),
        col("count").alias("times_listed"),
        is_safe_name(file_name).alias("is_safe"),
    )


def sample_files(
    pages: DataFrame,
    sample_size: int = DEFAULT_FILE_COUNT,
    seed: int = 0,
    strict: bool = False,
) -> DataFrame:
    """Sample `sample_size` of the listed files per year, uniformly and without replacement.

    Selects the URLs with the lowest seeded hashes, so the result is independent of input order and
    partitioning. If a year has too few files, returns all of them, or raises `ValueError` if `strict`.
    """
    if sample_size < 0:
        raise ValueError("cannot draw a negative number of files")
    urls = checkpoint(extract_file_urls(pages).select("data_year", "url").distinct())
    file_counts = urls.groupBy("data_year").agg(count("*").alias("candidates"))
    if strict:
        years = (
            pages.select("data_year")
            .distinct()
            .join(file_counts, "data_year", "left")
            .fillna(0)
        )
        if undersized := years.where(col("candidates") < sample_size).first():
            raise ValueError(
                f"{undersized.data_year} lists {undersized.candidates} files, fewer than {sample_size}"
            )

    url_hash = sha2(concat_ws(":", lit(seed), "data_year", "url"), 256)
    hashed_urls = urls.withColumn("lot", url_hash)
    pushdown_threshold = int(
        urls.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if sample_size <= pushdown_threshold:
        # With the window group limit pushed down, each task shuffles only its lowest hashes per year.
        year_window = Window.partitionBy("data_year").orderBy("lot")
        ranked_urls = hashed_urls.withColumn("seq", row_number().over(year_window))
    else:
        ranked_urls = number_rows(hashed_urls, ["data_year"], ["lot"])
    sampled_urls = ranked_urls.where(col("seq") <= sample_size).join(
        file_counts, "data_year"
    )
    return sampled_urls.select(
        "data_year", col("seq").cast("int").alias("pick"), "url", "candidates"
    )


def sample_indices(
    seed: Column, population_size: Column, sample_size: Column
) -> Column:
    """Return an array of `sample_size` distinct indices below `population_size`, determined by a string seed.

    Sampling indices rather than files lets many requests sample one large listing at a cost
    proportional to their sample sizes, without a cross join of requests and files.
    """

    @pandas_udf("array<int>")
    def sample_udf(
        seeds: pd.Series, population_sizes: pd.Series, sample_sizes: pd.Series
    ) -> pd.Series:
        params = zip(seeds, population_sizes, sample_sizes)
        return pd.Series(
            [random.Random(s).sample(range(n), k) for s, n, k in params], dtype=object
        )

    return sample_udf(seed, population_size, sample_size)
