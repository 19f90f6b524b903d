"""Queries for resolving requested fields and for parsing and profiling raw cell values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, explode_outer, lit, split

from obsgrid.functions import cells, fields, times
from obsgrid.operators import profiling
from obsgrid.operators.means import aggregate_fields
from obsgrid.operators.readings import drop_header_rows
from obsgrid.queries import common
from obsgrid.queries.common import (
    NUMBER_PATTERN,
    WITH_READINGS,
    unpivot_sql,
    parse_number_sql,
)
from obsgrid.schema import (
    RAW_COLUMNS,
    DEFAULT_MEASURES,
    DEFAULT_REQUEST,
    HEADER,
    MEASURES,
)
from obsgrid.sources.tables import load_table


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures selected by each analysis request, or one row of nulls if none match."""
    headers = fields.requested_headers(col("required_fields"))
    runs_df = load_table(spark, data_dir, "analysis_runs")
    header_name = col("header_name")
    column_index = (
        array_position(split(lit(",".join(HEADER)), ","), header_name).cast("int") - 1
    )
    return runs_df.withColumn("header_name", explode_outer(headers)).select(
        "run_id",
        column_index.alias("column_index"),
        header_name,
        fields.field_label(header_name).alias("field"),
    )


SELECT_FIELDS_SQL = f"""
WITH header AS (
    SELECT unnest({list(HEADER)}) AS header_name, CAST(unnest(range(125)) AS INT) AS column_index),
token AS (
    SELECT run_id,
           trim(unnest(string_split(coalesce(required_fields, '{DEFAULT_REQUEST}'), ',')), ' ') AS t
    FROM analysis_runs),
chosen AS (
    SELECT DISTINCT run_id, column_index, header_name FROM token, header
    WHERE regexp_full_match(t, '[A-Za-z]+') AND contains(lower(header_name), lower(t))
      AND header_name LIKE 'Hourly%')
SELECT run_id, column_index, header_name, replace(header_name, 'Hourly', '') AS field
FROM analysis_runs LEFT JOIN chosen USING (run_id)"""


def field_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, map title and run count for each requested measure."""
    selected_df = select_fields(spark, data_dir).dropna()
    title = fields.layer_title(col("field")).alias("title")
    return selected_df.groupBy("header_name", "field", title).agg(
        count("*").alias("runs")
    )


FIELD_LABEL_SQL = f"""
SELECT header_name, field, field || ' Heatmap' AS title, count(*) AS runs
FROM ({SELECT_FIELDS_SQL}) WHERE field IS NOT NULL GROUP BY ALL"""


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct `obs_date` into a timestamp and month; both are null for invalid dates."""
    grouped_by_date = drop_header_rows(common.observations(spark, data_dir)).groupBy(
        "obs_date"
    )
    ts = times.parse_timestamp(col("obs_date"))
    return grouped_by_date.agg(
        ts.alias("ts"), times.month_key(ts).alias("month"), count("*").alias("readings")
    )


MONTH_KEY_SQL = f"""{WITH_READINGS}
SELECT obs_date, ts, month, count(*) AS readings FROM reading GROUP BY ALL"""


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw value of the default measures as a number, or null if invalid."""
    measure_cols = [
        col(measure.cell).alias(measure.field) for measure in DEFAULT_MEASURES
    ]
    unpivoted_df = drop_header_rows(common.observations(spark, data_dir)).unpivot(
        [], measure_cols, "field", "cell"
    )
    return unpivoted_df.groupBy("field", "cell").agg(
        cells.coerce_numeric(col("cell")).alias("number"), count("*").alias("readings")
    )


COERCE_NUMERIC_SQL = f"""{WITH_READINGS}
SELECT field, cell, number, count(*) AS readings FROM ({unpivot_sql("reading")}) GROUP BY ALL"""


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values per station and field that `try_cast` parses as NaN, which would corrupt a mean."""
    cast_exprs = {m.name: col(m.cell).try_cast("double") for m in DEFAULT_MEASURES}
    return aggregate_fields(
        drop_header_rows(common.observations(spark, data_dir)).withColumns(cast_exprs),
        ["station"],
        DEFAULT_MEASURES,
        nans=lambda value: count(value) - count(cells.nan_to_null(value)),
    )


NAN_TO_NULL_SQL = f"""{WITH_READINGS}
SELECT station, field, count(*) FILTER (isnan(TRY_CAST(cell AS DOUBLE))) AS nans
FROM ({unpivot_sql("reading")}) GROUP BY ALL"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the blank, numeric and non-numeric values in each of the 125 raw columns by year."""
    return profiling.profile_columns(common.observations(spark, data_dir))


COLUMN_PROFILE_SQL = f"""{WITH_READINGS},
cells AS (
    SELECT data_year, unnest({list(RAW_COLUMNS)}) AS column_name, unnest([{", ".join(RAW_COLUMNS)}]) AS cell
    FROM reading),
kinds AS (
    SELECT *, coalesce(trim(cell, ' '), '') = '' AS blank, {parse_number_sql("cell")} AS number FROM cells)
SELECT data_year, column_name, count(*) FILTER (blank) AS blanks, count(number) AS numbers,
       count(*) FILTER (NOT blank AND number IS NULL) AS others,
       min(number) AS min_number, max(number) AS max_number,
       CAST(max(coalesce(length(cell), 0)) AS INT) AS max_length
FROM kinds GROUP BY ALL"""


def discarded_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the values discarded by numeric parsing, per station and measure."""
    return profiling.audit_discarded_cells(common.observations(spark, data_dir))


DISCARDED_CELL_AUDIT_SQL = f"""{WITH_READINGS},
kinds AS (
    SELECT station, field, number, coalesce(trim(cell, ' '), '') AS text,
           CASE WHEN regexp_full_match(text, '{NUMBER_PATTERN}[sV]')
                THEN {parse_number_sql("text[:-2]")} END AS flag,
           CASE WHEN text = '' THEN 'blank' WHEN text IN ('T', 'M', '*', 'VRB') THEN 'coded'
                WHEN coalesce(number, flag) IS NULL THEN 'junk' END AS kind
    FROM ({unpivot_sql("reading", MEASURES)}))
SELECT station, field, count(*) FILTER (kind = 'blank') AS blanks, count(number) AS numbers,
       count(flag) AS flagged, count(*) FILTER (kind = 'coded') AS coded,
       count(*) FILTER (kind = 'junk') AS junk, avg(number) AS value,
       avg(coalesce(number, flag)) AS value_with_flagged
FROM kinds GROUP BY ALL"""
