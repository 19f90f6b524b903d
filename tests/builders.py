"""Test data builders for rows, files, archives and data directories. All values are synthetic."""

import io
import warnings
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from obsgrid.schema import RAW_COLUMNS, HEADER, MEASURES

_TIMESTAMP = pa.timestamp("us")
_TEXT, _INT = pa.string(), pa.int32()
_RAW_FIELDS = {
    **dict.fromkeys(RAW_COLUMNS, _TEXT),
    "data_year": _INT,
    "landed_at": _TIMESTAMP,
}
_RUN_FIELDS = {"run_id": pa.int64(), "requested_at": _TIMESTAMP}
_RING_TYPE = pa.list_(pa.struct({"lon": pa.float64(), "lat": pa.float64()}))
SCHEMAS = {
    "observations": _RAW_FIELDS,
    "reissues": _RAW_FIELDS,
    "index_pages": {"url": _TEXT, "data_year": _INT, "html": _TEXT},
    "station_files": {
        "url": _TEXT,
        "data_year": _INT,
        "modified_at": _TIMESTAMP,
        "content": pa.binary(),
    },
    "year_archives": {
        "archive_path": _TEXT,
        "data_year": _INT,
        "landed_at": _TIMESTAMP,
        "content": pa.binary(),
    },
    "fetch_runs": {
        **_RUN_FIELDS,
        "base_url": _TEXT,
        "data_year": _INT,
        "num_files": _INT,
        "archive_output_dir": _TEXT,
    },
    "analysis_runs": {**_RUN_FIELDS, "archive_path": _TEXT, "required_fields": _TEXT},
    "land_shapes": {"shape_id": pa.int64(), "shape_name": _TEXT, "ring": _RING_TYPE},
}
_COLUMN_BY_MEASURE = {measure.name: measure.cell for measure in MEASURES}


def row(
    station="A", when="2002-01-01T00:00:00", lat="40.5", lon="-74.25", **fields
) -> dict:
    """Build a raw row. Measures are passed by short name; numbers and timestamps are converted to strings."""
    ingest_metadata = {
        "data_year": fields.pop("data_year", 2002),
        "landed_at": fields.pop("landed_at", datetime(2003, 1, 1)),
    }
    obs_date = when.isoformat() if isinstance(when, datetime) else when
    fields = {
        "station": station,
        "obs_date": obs_date,
        "latitude": lat,
        "longitude": lon,
        **fields,
    }
    raw_values = {
        _COLUMN_BY_MEASURE.get(name, name): str(value)
        for name, value in fields.items()
        if value is not None
    }
    return {**raw_values, **ingest_metadata}


def header_row() -> dict:
    """Build a raw row containing the CSV header, as it appears when parsed as data."""
    return {**row(), **dict(zip(RAW_COLUMNS, HEADER))}


# Covers a month boundary, a flagged value, a quoted comma, a missing month, two stations at one location,
# the same month in two years, and the maximum latitude and longitude.
WORKED_EXAMPLE = [
    row(
        "A",
        "2002-01-01T00:51:00",
        dry_bulb=30,
        wet_bulb=28,
        wind_speed=10,
        station_name="A, NJ",
    ),
    row("A", "2002-01-15T12:00:00", dry_bulb=34, wet_bulb="", wind_speed=0),
    row("A", "2002-01-31T23:59:59", dry_bulb="45s", wet_bulb=30, wind_speed=5),
    row("A", "2002-02-01T00:00:00", "40.50", dry_bulb=50, wet_bulb="*", wind_speed=15),
    row("B", "2002-01-10T06:00:00", -33.75, 151.0, dry_bulb=70, wind_speed="M"),
    row("B", "2002-03-10T06:00:00", -33.75, 151.0, dry_bulb=80, wind_speed=4),
    row("C", "2002-03-11T06:00:00", -33.75, 151.0, dry_bulb=90, wind_speed=8),
    row("D", "2002-12-31T23:00:00", 90.0, 180.0, dry_bulb=-10, wind_speed=20),
    row("D", "2003-12-01T00:00:00", 90.0, 180.0, dry_bulb=-20, wind_speed=24),
]
WORKED_MONTHLY_MEANS = [
    (40.5, -74.25, "2002-01", 3, 32, 29, 5),
    (40.5, -74.25, "2002-02", 1, 50, None, 15),
    (-33.75, 151.0, "2002-01", 1, 70, None, None),
    (-33.75, 151.0, "2002-03", 2, 85, None, 6),
    (90.0, 180.0, "2002-12", 1, -10, None, 20),
    (90.0, 180.0, "2003-12", 1, -20, None, 24),
]


def table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build the named input table from dicts or from tuples in column order."""
    records = [
        r if isinstance(r, dict) else dict(zip(SCHEMAS[name], r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))


def make_raw_table(rows: Iterable[dict]) -> pa.Table:
    return table("observations", rows)


def write_data_dir(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, ())), data_dir / f"{name}.parquet")
    return str(data_dir)


def format_csv_line(cells: Iterable[str | None]) -> str:
    return ",".join(
        "" if cell is None else '"' + cell.replace('"', '""') + '"' for cell in cells
    )


def make_station_csv(
    rows: Iterable[dict], header: Sequence[str] = HEADER, ending: str = "\n"
) -> bytes:
    """Build a station CSV with the given header. Unknown columns get a placeholder value."""
    columns = [dict(zip(HEADER, RAW_COLUMNS)).get(name) for name in header]
    lines = [header, *([r.get(c) if c else "filler" for c in columns] for r in rows)]
    return "".join(format_csv_line(line) + ending for line in lines).encode()


def make_zip(*entries: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w", method) as archive:
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def unzip(path: Path) -> dict[str, bytes]:
    with zipfile.ZipFile(path) as archive:
        return {name: archive.read(name) for name in archive.namelist()}
