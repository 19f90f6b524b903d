"""Write and read nested records as JSON Lines, with one line per group regardless of its size.

Spark reads each line whole in a single task, which does not scale to large groups. Each oversized line is
written to its own file, `part-long-<digest>.json`, and the Parquet table `_index/ranges` records the byte
offsets where it can be split between array items. Tasks then read and parse these byte ranges in parallel.
All files remain standard JSON Lines for other tools.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    format_string,
    from_json,
    left,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from obsgrid.functions.cells import prevent_filter_pushdown
from obsgrid.operators.joins import broadcast_if_small, null_safe_join
from obsgrid.session import checkpoint, get_default_task_count
from obsgrid.sources.joined_files import write_multipart_files
from obsgrid.sources.storage import exists, open_in_task, qualify_path
from obsgrid.sources.tables import empty_table, read_table, write_table

_JSON_OPTIONS = {"ignoreNullFields": "false"}
_LINE_SUFFIX = b"]}\n"
# The first `head_bytes` bytes of a line hold its keys. Each range [`start`, `stop`) holds complete array items.
_INDEX_SCHEMA = "file string, file_bytes long, head_bytes long, start long, stop long"


def write_json_groups(records: DataFrame, array_column: str, path: str) -> DataFrame:
    """Write one line per group, and return the output as read back by `read_json_groups`.

    `records` has the grouping keys, `array_column`, and a `part` column that numbers each group's records from 0.
    """
    spark = records.sparkSession
    keys = records.drop("part", array_column).columns
    records = checkpoint(records)
    multipart_keys = broadcast_if_small(records.filter(col("part") == 1).select(*keys))
    single_part, multipart = (
        null_safe_join(records, multipart_keys, keys, how) for how in ("anti", "semi")
    )
    write_table(single_part.drop("part"), path, form="json")
    index = (
        empty_table(spark, _INDEX_SCHEMA)
        if multipart_keys.isEmpty()
        else _write_multipart_lines(multipart, array_column, path)
    )
    write_table(index, f"{path}/_index/ranges")
    return read_json_groups(spark, path, records.drop("part").schema)


def read_json_groups(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read all records. A multipart line produces one record per byte range, each with the line's keys.

    Raises if the write did not complete. Reading fails if a line is malformed or its length has changed.
    """
    if not exists(spark, f"{path}/_index/ranges/_SUCCESS"):
        raise FileNotFoundError(
            f"{path} has no index, so it was not written to its end"
        )
    single_part = spark.read.schema(schema).json(
        path, mode="FAILFAST", pathGlobFilter="part-[0-9]*"
    )
    ranges = read_table(spark, f"{path}/_index/ranges", _INDEX_SCHEMA)
    partitioned = ranges.repartition(get_default_task_count(spark), "file", "start")
    raw_records = partitioned.mapInArrow(
        partial(_read_ranges, qualify_path(spark, path)), "record binary"
    )
    parsed = from_json(col("record").cast("string"), schema, {"mode": "FAILFAST"})
    return single_part.unionByName(
        raw_records.select(prevent_filter_pushdown(parsed).alias("record")).select(
            "record.*"
        )
    )


def _write_multipart_lines(
    records: DataFrame, array_column: str, path: str
) -> DataFrame:
    """Write each group's line by concatenating its parts, and return the byte-range index."""
    key_json = to_json(
        struct(*records.drop("part", array_column).columns), _JSON_OPTIONS
    )
    parts = checkpoint(
        records.select(
            format_string("part-long-%s.json", sha2(key_json, 256)).alias("target"),
            "part",
            concat(
                left(key_json, length(key_json) - 1), lit(f',"{array_column}":[')
            ).alias("head"),
            btrim(to_json(array_column, _JSON_OPTIONS), lit("[]")).alias("items"),
        )
    )
    data = concat(when(col("part") == 0, col("head")).otherwise(","), "items")
    write_multipart_files(
        parts.select("target", "part", data.cast("binary").alias("data")),
        path,
        tail=_LINE_SUFFIX,
    )

    text_columns = {"data": data, "head": col("head"), "items": col("items")}
    sizes = parts.withColumns(
        {
            column: octet_length(text).cast("long")
            for column, text in text_columns.items()
        }
    )
    file_window = Window.partitionBy("target")
    stop = F.sum("data").over(file_window.orderBy("part"))
    return sizes.select(
        col("target").alias("file"),
        (F.sum("data").over(file_window) + len(_LINE_SUFFIX)).alias("file_bytes"),
        col("head").alias("head_bytes"),
        (stop - col("items")).alias("start"),
        stop.alias("stop"),
    )


def _read_ranges(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each byte range as a standalone JSON record, wrapped in its line's prefix and suffix."""
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        file_name, file_bytes, head_bytes, start, stop = entry.values()
        delimiter = _LINE_SUFFIX if stop + len(_LINE_SUFFIX) == file_bytes else b","
        with open_in_task(f"{folder}/{file_name}") as file:
            items = (
                file.read_at(stop - start + len(delimiter), start)
                if file.size() == file_bytes
                else b""
            )
            if not items.endswith(delimiter):
                raise ValueError(f"{folder}/{file_name} does not match its index")
            record = (
                file.read_at(head_bytes, 0)
                + items.removesuffix(delimiter)
                + _LINE_SUFFIX
            )
        yield pa.record_batch({"record": [record]})
