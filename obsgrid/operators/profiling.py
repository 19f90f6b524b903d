"""Profile raw columns and audit the values discarded by numeric coercion."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    split,
    trim,
)

from obsgrid.functions.cells import (
    CODES,
    coerce_numeric,
    parse_flagged_number,
    is_blank,
)
from obsgrid.operators.readings import drop_header_rows
from obsgrid.schema import RAW_COLUMNS, MEASURES, Measure

# Spark uses whole-stage codegen and vectorised reads only for scans of at most 100 columns. The table
# is columnar, so several narrower scans read no more bytes than one wide scan.
_COLUMNS_PER_SCAN = 32


def profile_columns(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Count blank, numeric and other cells per `data_year` and column, with the numeric range and max length."""
    readings = drop_header_rows(df)
    num_scans = -(-len(columns) // _COLUMNS_PER_SCAN)
    cells = reduce(
        DataFrame.union,
        (
            readings.unpivot(
                "data_year", list(columns[start::num_scans]), "column_name", "cell"
            )
            for start in range(num_scans)
        ),
    )
    # Most cells are null, so filter them out here and derive their count from the row count.
    non_null_stats = (
        cells.filter(col("cell").isNotNull())
        .withColumn("number", coerce_numeric(col("cell")))
        .groupBy("data_year", "column_name")
        .agg(
            count_if(~is_blank(col("cell"))).alias("filled"),
            count("number").alias("numbers"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.max(length("cell")).alias("max_length"),
        )
    )
    column_names = split(lit(",".join(columns)), ",")
    row_counts = (
        readings.groupBy("data_year")
        .count()
        .withColumn("column_name", explode(column_names))
    )
    profile = row_counts.join(non_null_stats, ["data_year", "column_name"], "left")
    return profile.fillna(0, ["filled", "numbers", "max_length"]).select(
        "data_year",
        "column_name",
        (col("count") - col("filled")).alias("blanks"),
        "numbers",
        (col("filled") - col("numbers")).alias("others"),
        "min_number",
        "max_number",
        "max_length",
    )


def audit_discarded_cells(
    df: DataFrame, measures: Sequence[Measure] = MEASURES
) -> DataFrame:
    """Count cells by category per station and field, and compute the mean with and without flagged numbers."""
    value_cols = [col(measure.cell).alias(measure.field) for measure in measures]
    cell = col("cell")
    cells = (
        drop_header_rows(df)
        .unpivot("station", value_cols, "field", "cell")
        .withColumn("number", coerce_numeric(cell))
        .withColumn("rescued", coalesce("number", parse_flagged_number(cell)))
    )
    num_blank = count_if(is_blank(cell))
    num_coded = count_if(trim(cell).isin(*CODES))
    return cells.groupBy("station", "field").agg(
        num_blank.alias("blanks"),
        count("number").alias("numbers"),
        (count("rescued") - count("number")).alias("flagged"),
        num_coded.alias("coded"),
        (count("*") - num_blank - num_coded - count("rescued")).alias("junk"),
        avg("number").alias("value"),
        avg("rescued").alias("value_with_flagged"),
    )
