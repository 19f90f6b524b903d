"""Validation and parsing of lines and cells in station CSV files.

A cell either contains no quotes or is fully quoted, with "" as an escaped quote, and never spans lines.
Spark's CSV parser silently guesses on any other input, so lines are validated before they are parsed.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    expr,
    from_csv,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from obsgrid.schema import RAW_COLUMNS, HEADER, build_string_schema

_QUOTED_CELL_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'
_CELL_PATTERN = f'(?:{_QUOTED_CELL_PATTERN}|[^",]*+)'
# Most cells are empty, so that case is tried first.
_CELL_AND_COMMA_PATTERN = f'(?:,|{_QUOTED_CELL_PATTERN},|[^",]++,)'

# With the default `charToEscapeQuoteEscaping`, the parser drops NUL characters from quoted cells.
CSV_OPTIONS = {"lineSep": "\n", "escape": '"', "charToEscapeQuoteEscaping": '"'}


def decode_lines(content: Column, is_file_start: Column | bool = True) -> Column:
    """Decode UTF-8 bytes into non-empty lines, stripping a file's BOM. Invalid bytes become U+FFFD."""
    text = make_valid_utf8(content.cast("string"))
    text = when(
        text.startswith("\ufeff") & is_file_start, substr(text, lit(2))
    ).otherwise(text)
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def is_standard_header(line: Column) -> Column:
    """Return whether a line's cells are exactly the 125 header names, in order."""
    header_pattern = ",".join(f'(?:"{name}"|{name})' for name in HEADER)
    return line.rlike(rf"^{header_pattern}\z")


def is_header_row(line: Column) -> Column:
    """Return whether a line in the standard layout is a repeated header, based on its latitude cell."""
    return line.rlike(f'^{_CELL_PATTERN},{_CELL_PATTERN},(?:"LATITUDE"|LATITUDE),')


def is_well_formed(line: Column, num_cells: int | None = None) -> Column:
    """Return whether a line consists of valid cells, and of exactly `num_cells` of them if given."""
    quantifier = "*" if num_cells is None else f"{{{num_cells - 1}}}"
    return line.rlike(rf"^{_CELL_AND_COMMA_PATTERN}{quantifier}+{_CELL_PATTERN}\z")


def parse_cells(line: Column, columns: Sequence[str] = RAW_COLUMNS) -> Column:
    """Parse a well-formed standard line into a struct, stopping at the last requested column."""
    num_cells = max(map(RAW_COLUMNS.index, columns)) + 1
    if num_cells < len(RAW_COLUMNS):
        line = regexp_extract(
            line, f"^{_CELL_AND_COMMA_PATTERN}{{{num_cells - 1}}}+{_CELL_PATTERN}", 0
        )
    return from_csv(line, build_string_schema(RAW_COLUMNS[:num_cells]), CSV_OPTIONS)


def split_raw_cells(line: Column) -> Column:
    """Split a well-formed line of any width into an array of cells, preserving quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_CELL_PATTERN}),"), 1)


def split_cells(line: Column) -> Column:
    """Split a well-formed line of any width into an array of unquoted cells. Empty cells become null."""

    def unquote(cell: Column) -> Column:
        unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        return (
            when(cell.isin("", '""'), None)
            .when(cell.startswith('"'), unquoted)
            .otherwise(cell)
        )

    return transform(split_raw_cells(line), unquote)


def to_quoted_csv_line() -> Column:
    """Serialize a row's 125 cells as a CSV line, quoting every cell and writing nulls as empty."""
    escaped = ", ".join(f"""replace({column}, '"', '""')""" for column in RAW_COLUMNS)
    return concat(lit('"'), array_join(expr(f"array({escaped})"), '","', ""), lit('"'))


def filled_cells() -> Column:
    """Count how many of a row's 125 cells are neither null nor empty."""
    return expr(f"size(filter(array({', '.join(RAW_COLUMNS)}), cell -> cell != ''))")


def cell_chars() -> Column:
    """Return the total length of a row's 125 cells, in code points."""
    return expr(f"length(concat_ws('', {', '.join(RAW_COLUMNS)}))")
