"""Read station CSV files line by line, classifying every line, and write station CSV files.

A files DataFrame has a binary `content` column, plus a `piece` column if large files are chunked across rows.
Its other columns identify the file and are propagated to each of its lines.
"""

import io
from collections.abc import Iterator, Sequence
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    first,
    get,
    inline,
    least,
    lit,
    make_valid_utf8,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
)

from obsgrid.functions.cells import prevent_filter_pushdown
from obsgrid.functions.lines import (
    CSV_OPTIONS,
    cell_chars,
    filled_cells,
    is_header_row,
    is_standard_header,
    is_well_formed,
    parse_cells,
    split_cells,
    decode_lines,
    split_raw_cells,
)
from obsgrid.functions.urls import percent_decode
from obsgrid.schema import RAW_COLUMNS, HEADER, build_string_schema
from obsgrid.session import checkpoint, get_default_task_count
from obsgrid.sources.joined_files import write_multipart_files
from obsgrid.sources.listing import (
    SPLIT_BYTES,
    plan_file_splits,
    repartition_splits,
    list_files,
)
from obsgrid.sources.pieces import (
    CHUNK_BYTES,
    CHUNK_DDL,
    CHUNK_TYPE,
    FileChunker,
    ChunkOptions,
    is_first_chunk,
)
from obsgrid.sources.storage import is_parquet_table, open_in_task, write_files

# Values of the `kind` column, which classifies each scanned line. A rejected file produces a single row.
READING = "reading"
FIRST_LINE = "first_line"
HEADER_ROW = "header_row"
MALFORMED_LINE = "malformed_line"
NO_CONTENT = "no_content"
EMPTY = "empty"
BAD_HEADER = "bad_header"
REJECTED_FILE_KINDS = (NO_CONTENT, EMPTY, BAD_HEADER)

# Columns a file must have to be read by header name.
REQUIRED_HEADERS = ("DATE", "LATITUDE", "LONGITUDE")

_BLOCK_LINES = 2_048
# Spark's 2 GiB row limit, expressed in default-sized input splits.
_MAX_SPLITS_PER_ROW = 16

_HEADER_LINE = ",".join(f'"{name}"' for name in HEADER).encode() + b"\n"
_FILE_STATS_DDL = "path string, readings long, filled_cells long, cell_chars long"
_FILE_SCHEMA = pa.schema(
    {"url": pa.string(), "content": pa.binary(), "piece": CHUNK_TYPE}
)


def read_files(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    options: ChunkOptions = ChunkOptions(),
) -> DataFrame:
    """Read the '*.csv' files in a folder or glob, or a Parquet table of files, identifying each by `url`."""
    if is_parquet_table(path):
        return spark.read.parquet(path).select("url", "content")
    return read_listed_files(list_files(spark, path, ".csv"), split_bytes, options)


def read_listed_files(
    listing_df: DataFrame,
    split_bytes: int = SPLIT_BYTES,
    options: ChunkOptions = ChunkOptions(),
) -> DataFrame:
    """Read the listed files into a files DataFrame. A file deleted since it was listed has null `content`.

    The splits of a large file are read in parallel, after a first pass that counts their lines. A line
    belongs to the split in which it starts, even if it spans later splits.
    """
    is_large = col("length") > split_bytes
    initial_state = {
        "lines": lit(0).cast("long"),
        "first_line": lit(None).cast("binary"),
    }
    splits_df = plan_file_splits(listing_df.filter(~is_large), split_bytes).withColumns(
        initial_state
    )
    if not listing_df.filter(is_large).isEmpty():
        large_splits_df = repartition_splits(
            plan_file_splits(listing_df.filter(is_large), split_bytes)
        )
        file_window = Window.partitionBy("name").orderBy("stretch.start")
        preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
        initial_state = {
            "lines": coalesce(F.sum("lines").over(preceding_window), lit(0)),
            "first_line": first("first_line", ignorenulls=True).over(preceding_window),
        }
        line_counts_df = large_splits_df.mapInArrow(
            partial(_count_lines, options), splits_df.schema.toNullable()
        )
        splits_df = splits_df.union(
            checkpoint(line_counts_df.withColumns(initial_state))
        )
    ddl = f"url string, content binary, piece {CHUNK_DDL}"
    return repartition_splits(splits_df).mapInArrow(partial(_read_splits, options), ddl)


def extract_lines(files_df: DataFrame) -> DataFrame:
    """Return every non-empty `line` with its 1-based `line_no`. A file without any produces one null line."""
    return _explode_lines(
        _split_lines(files_df).withColumn("fault", lit(None).cast("string"))
    ).drop("fault")


def is_overlong() -> Column:
    """Return whether a `line` exceeded the size limit. Only such lines are represented by an empty string."""
    return col("line") == ""


def scan_files(files_df: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Parse files with the fixed 125-column schema, validating each header.

    Returns `line_no`, `line`, `kind` and the requested cell `columns`, which are null unless the line
    is a reading. An overlong line is classified as malformed, or as a bad header if it is the first line.
    """
    split_df = _split_lines(files_df)
    lines_df = _explode_lines(
        split_df.withColumn(
            "fault", _get_rejection_reason(is_standard_header(_get_first_line()))
        )
    )
    line = col("line")
    return _parse_lines(lines_df, line, is_well_formed(line, len(RAW_COLUMNS)), columns)


def scan_files_by_header(files_df: DataFrame) -> DataFrame:
    """Like `scan_files`, but resolve columns by header name; missing columns are null.

    Each row also includes its file's `layout` ('standard', 'drifted' or 'unusable') and, for usable
    files, the number of `missing_columns` and `extra_columns`.
    """
    names = col("names")
    expected_names = F.split(lit(",".join(HEADER)), ",")
    is_header_valid = (
        is_well_formed(_get_first_line())
        & (size(array_distinct(array_compact(names))) == size(names))
        & (size(array_except(lit(list(REQUIRED_HEADERS)), names)) == 0)
    )
    split_df = _split_lines(files_df).withColumn(
        "names", split_cells(_get_first_line())
    )
    is_valid = col("fault").isNull()
    layout = (
        when(~is_valid, "unusable")
        .when(names == expected_names, "standard")
        .otherwise("drifted")
    )
    layout_df = split_df.withColumn(
        "fault", _get_rejection_reason(is_header_valid)
    ).withColumns(
        {
            "layout": layout,
            "missing_columns": when(
                is_valid, size(array_except(expected_names, names))
            ),
            "extra_columns": when(is_valid, size(array_except(names, expected_names))),
            "width": size(names),
            "places": transform(
                expected_names, lambda name: array_position(names, name).cast("int")
            ),
        }
    )

    # Rewrite lines from files with schema drift in the standard layout, so all lines are parsed the same way.
    line = col("line")
    is_drifted = col("layout") == "drifted"
    raw_cells = when(is_drifted & is_well_formed(line), split_raw_cells(line))
    reordered_line = array_join(
        transform("places", lambda pos: get("written", pos - 1)), ",", ""
    )
    lines_df = _explode_lines(layout_df.drop("names")).withColumn("written", raw_cells)
    lines_df = lines_df.withColumn(
        "standard_line", when(is_drifted, reordered_line).otherwise(line)
    )
    matches_schema = when(is_drifted, size("written").eqNullSafe(col("width")))
    matches_schema = matches_schema.otherwise(is_well_formed(line, len(RAW_COLUMNS)))
    parsed_df = _parse_lines(
        lines_df, col("standard_line"), matches_schema, RAW_COLUMNS
    )
    return parsed_df.drop("width", "places", "written", "standard_line")


def write_station_files(lines_df: DataFrame, folder: str) -> bool:
    """Write each `line` to its `target` CSV file after a header row, using one task per file.

    Returns whether any cell contains a line break.
    """
    multiline_count = lines_df.sparkSession.sparkContext.accumulator(0)
    writer = partial(_write_lines, _HEADER_LINE, multiline_count)
    write_files(
        lines_df.select("target", col("line").cast("binary")), folder, ["line"], writer
    )
    return multiline_count.value > 0


def write_large_station_files(lines_df: DataFrame, folder: str) -> bool:
    """Like `write_station_files`, but using one task per `part` of a file."""
    multiline_count = lines_df.sparkSession.sparkContext.accumulator(0)
    parts_df = lines_df.select(
        "target", "part", col("line").cast("binary").alias("data")
    )
    write_multipart_files(
        parts_df, folder, partial(_write_lines, b"", multiline_count), head=_HEADER_LINE
    )
    return multiline_count.value > 0


def compute_file_stats(
    spark: SparkSession, folder: str, multiline: bool, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Parse each CSV file and return its `path` with counts of `readings`, `filled_cells` and `cell_chars`.

    Small files are parsed with Arrow's columnar reader inside tasks. Large files use Spark's CSV reader, which
    has much higher per-file and per-row overhead, but can split a file across tasks unless `multiline` is set.
    """
    listing_df = list_files(spark, folder, ".csv")
    is_large = col("length") > split_bytes
    small_files_df = (
        listing_df.filter(~is_large)
        .select("path")
        .repartition(get_default_task_count(spark), "path")
    )
    small_stats_df = small_files_df.mapInArrow(
        _compute_small_file_stats, _FILE_STATS_DDL
    )
    if not (
        large_paths := [
            path for (path,) in listing_df.filter(is_large).select("path").collect()
        ]
    ):
        return small_stats_df
    options = {**CSV_OPTIONS, "header": True, "multiLine": multiline}
    readings_df = (
        spark.read.schema(build_string_schema(RAW_COLUMNS))
        .options(**options)
        .csv(large_paths)
    )
    large_stats_df = readings_df.groupBy(col("_metadata.file_path").alias("path")).agg(
        count("*"), F.sum(filled_cells()), F.sum(cell_chars())
    )
    return small_stats_df.union(
        large_stats_df.withColumn("path", percent_decode(col("path")))
    )


def _compute_small_file_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parse_options = csv.ParseOptions(newlines_in_values=True)
    convert_options = csv.ConvertOptions(
        column_types=dict.fromkeys(HEADER, pa.string()), check_utf8=False
    )

    def compute_stats(path: str) -> dict:
        with open_in_task(path) as file:
            content = file.read_buffer()
        read_options = csv.ReadOptions(use_threads=False, block_size=content.size + 1)
        table = csv.read_csv(
            pa.BufferReader(content), read_options, parse_options, convert_options
        )
        cells = pa.concat_arrays(
            [chunk for column in table.columns for chunk in column.chunks]
        )
        lengths = pc.utf8_length(cells).to_numpy()
        counts = {
            "filled_cells": int(np.count_nonzero(lengths)),
            "cell_chars": int(lengths.sum()),
        }
        return {"path": path, "readings": len(table), **counts}

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [compute_stats(path) for path in batch["path"].to_pylist()]
        )


def _write_lines(
    head: bytes, multiline_count: Accumulator, file: BinaryIO, rows: Iterator[tuple]
) -> None:
    file.write(head)
    for (line,) in rows:
        file.write(line + b"\n")
        if b"\n" in line:
            multiline_count.add(1)


def _chunk_split(chunker: FileChunker, split: dict) -> Iterator[dict]:
    byte_range = range(split["start"], split["stop"])
    try:
        raw_file = open_in_task(split["path"])
    except FileNotFoundError:
        if not byte_range.start:
            yield {"content": None}
        return
    with io.BufferedReader(raw_file, 1 << 16) as file:
        yield from chunker.pieces(file, split["length"], byte_range)


def _count_lines(
    options: ChunkOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunkers = [FileChunker(options) for _ in range(len(batch))]
        for chunker, split in zip(chunkers, batch["stretch"].to_pylist()):
            for _ in _chunk_split(chunker, split):
                pass
        with_counts = batch.append_column(
            "lines", pa.array([chunker.lines for chunker in chunkers], pa.int64())
        )
        yield with_counts.append_column(
            "first_line", pa.array([c.first_line for c in chunkers], pa.binary())
        )


def _read_splits(
    options: ChunkOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for record in (record for batch in batches for record in batch.to_pylist()):
        for chunk in _chunk_split(
            FileChunker(options, record["lines"], record["first_line"]),
            record["stretch"],
        ):
            rows.append({"url": record["name"], **chunk})
            buffered_bytes += len(chunk["content"] or b"")
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)


def _split_lines(files_df: DataFrame) -> DataFrame:
    if "piece" not in files_df.columns:
        files_df = files_df.withColumn("piece", lit(None).cast(CHUNK_DDL))
    overlong_at = col("piece.overlong_at")
    placeholder = array_repeat(
        lit(""), (overlong_at == col("piece.offset")).cast("int")
    )
    lines = when(
        overlong_at.isNull(), decode_lines(col("content"), is_first_chunk())
    ).otherwise(placeholder)
    return files_df.withColumn("lines", lines).drop("content")


def _get_first_line() -> Column:
    return coalesce(
        make_valid_utf8(col("piece.first_line").cast("string")), get("lines", 0)
    )


def _get_rejection_reason(is_header_valid: Column) -> Column:
    return (
        when(col("lines").isNull(), NO_CONTENT)
        .when(_get_first_line().isNull(), EMPTY)
        .when(~is_header_valid, BAD_HEADER)
    )


def _parse_lines(
    lines_df: DataFrame, line: Column, matches_schema: Column, columns: Sequence[str]
) -> DataFrame:
    """Classify each line in `kind` and parse its cells. `line` must be in the standard layout."""
    kind = (
        when(col("line_no") == 1, FIRST_LINE)
        .when(~matches_schema, MALFORMED_LINE)
        .when(is_header_row(line), HEADER_ROW)
        .otherwise(READING)
    )
    classified_df = lines_df.withColumn("kind", coalesce("fault", kind)).drop("fault")
    cells = parse_cells(when(col("kind") == READING, line), columns)
    parsed_df = classified_df.withColumn("cells", prevent_filter_pushdown(cells))
    return parsed_df.selectExpr(
        *classified_df.columns, *(f"cells.{column}" for column in columns)
    )


def _explode_lines(files_df: DataFrame) -> DataFrame:
    """Explode `lines` into one row per line, emitting a single row for a file with a `fault`.

    If one file could exceed a core's share of the input, blocks of lines are repartitioned across
    all cores before parsing to avoid skew. Larger inputs are not shuffled.
    """
    passthrough_cols = files_df.drop("lines", "piece").columns
    is_valid = col("fault").isNull()
    has_lines = size("lines") > 0
    # A file's fault is reported by the chunk that contains its first line, or by its last chunk if it has no lines.
    can_report_fault = col("piece.first_line").isNull() & (
        has_lines | coalesce("piece.is_last", lit(True))
    )
    num_rows = when(is_valid & has_lines, size("lines")).when(can_report_fault, 1)

    def build_block(start: Column) -> Column:
        first_line_no = coalesce("piece.lines_before", lit(0)) + start
        block_lines = F.slice("lines", start, least(num_rows, lit(_BLOCK_LINES)))
        return struct(first_line_no.alias("first_no"), block_lines.alias("lines"))

    blocks = transform(sequence(lit(1), num_rows, lit(_BLOCK_LINES)), build_block)
    blocks_df = files_df.select(*passthrough_cols, inline(blocks))
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    if files_df.select(lit(1)).rdd.getNumPartitions() < _MAX_SPLITS_PER_ROW * num_cores:
        blocks_df = blocks_df.repartition(num_cores, *passthrough_cols, "first_no")
    lines_df = blocks_df.select(
        *passthrough_cols, "first_no", posexplode_outer("lines").alias("at", "line")
    )
    return lines_df.select(
        *passthrough_cols, (col("first_no") + col("at")).alias("line_no"), "line"
    )
