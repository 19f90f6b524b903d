"""Pure Python reference implementations for parsing cells, files, pages and archives, to verify the Spark jobs."""

import hashlib
import io
import math
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from html.parser import HTMLParser
from urllib.parse import unquote

import pyarrow.parquet as pq

from obsgrid.schema import RAW_COLUMNS, DEFAULT_MEASURES, HEADER, Measure

_CSV_FIELD_PATTERN = re.compile(r'"((?:[^"]|"")*)"(?=,|\Z)|([^",]*)(?=,|\Z)')


def load(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def group(items: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def drop_nulls(values: Iterable) -> list:
    return [value for value in values if value is not None]


def mean(values: Iterable[float | None]) -> float | None:
    non_null_values = drop_nulls(values)
    return sum(non_null_values) / len(non_null_values) if non_null_values else None


def digest(content: bytes) -> tuple[int, str]:
    return len(content), hashlib.md5(content).hexdigest()


def number(cell: str | None) -> float | None:
    text = (cell or "").strip(" ")
    try:
        value = float(text) if set(text) <= set("0123456789+-.eE") else math.nan
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def parse_timestamp(reading: dict) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?)T(\d\d?):(\d\d?):(\d\d?)",
        reading["obs_date"] or "",
        re.ASCII,
    )
    try:
        return datetime(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def get_month(reading: dict) -> str:
    return parse_timestamp(reading).isoformat()[:7]


def parse_location(reading: dict) -> tuple[float | None, float | None]:
    return number(reading["latitude"]), number(reading["longitude"])


def is_valid_location(lat: float | None, lon: float | None) -> bool:
    return None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180


def numbers(readings: Iterable[dict], measure: Measure) -> list[float]:
    return drop_nulls(number(reading.get(measure.cell)) for reading in readings)


def compute_default_means(readings: list[dict]) -> list[float | None]:
    return [mean(numbers(readings, measure)) for measure in DEFAULT_MEASURES]


def monthly_means(
    readings: Iterable[dict], measure: Measure
) -> dict[tuple, dict[str, float]]:
    """Return the mean by location and month. A location with no numeric values maps to an empty dict."""
    means = {}
    for location, location_readings in group(
        filter(parse_timestamp, readings), parse_location
    ).items():
        values_by_month = {
            month: numbers(rows, measure)
            for month, rows in group(location_readings, get_month).items()
        }
        means[location] = {
            month: mean(values) for month, values in values_by_month.items() if values
        }
    return means


def compute_layer(readings: Iterable[dict], measure: Measure) -> list[tuple]:
    """Return a heatmap layer as (x, y, value, months, intensity) tuples."""
    points = [
        (lon, lat, mean(means_by_month.values()), len(means_by_month))
        for (lat, lon), means_by_month in monthly_means(readings, measure).items()
        if None not in (lat, lon)
    ]
    values = drop_nulls(point[2] for point in points)
    min_value = min(values, default=0)
    value_range = max(values, default=0) - min(values, default=0)
    return [
        (*p, None if p[2] is None else (p[2] - min_value) / (value_range or 1))
        for p in points
    ]


def lines(content: bytes | None) -> list[str]:
    text = (content or b"").decode("utf-8-sig", "replace")
    return [line for line in re.split("\r?\n", text) if line]


def cells(line: str) -> list[str | None] | None:
    """Split a CSV line into fields, or return None if it is malformed."""
    fields, pos = [], 0
    while pos <= len(line):
        match = _CSV_FIELD_PATTERN.match(line, pos)
        if not match:
            return None
        fields.append((match[1] or "").replace('""', '"') or match[2] or None)
        pos = match.end() + 1
    return fields


def has_valid_header(content: bytes | None) -> bool:
    return [cells(line) for line in lines(content)[:1]] == [list(HEADER)]


def parse_rows(content: bytes | None) -> list[dict | None]:
    """Parse the data lines of a file with a valid header into rows with `line_no`; malformed lines become None."""
    records = (
        [cells(line) or [] for line in lines(content)[1:]]
        if has_valid_header(content)
        else []
    )
    return [
        (
            dict(zip(RAW_COLUMNS, fields), line_no=line_no)
            if len(fields) == len(RAW_COLUMNS)
            else None
        )
        for line_no, fields in enumerate(records, start=2)
    ]


def parse_readings(*contents: bytes | None) -> list[dict]:
    rows = (row for content in contents for row in drop_nulls(parse_rows(content)))
    return [row for row in rows if row["latitude"] != "LATITUDE"]


def entries(archive: bytes) -> list[tuple[str, bytes]] | None:
    """Return all entries of a zip archive, or None if it is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(archive)) as zip_file:
            return [
                (entry.filename, zip_file.read(entry)) for entry in zip_file.infolist()
            ]
    except (zipfile.BadZipFile, zlib.error, EOFError):
        return None


def members(archive: bytes) -> dict[str, bytes]:
    return {
        name: body
        for name, body in entries(archive) or ()
        if name.endswith(".csv") and "/" not in name
    }


def parse_archived_readings(archives: Iterable[dict]) -> list[dict]:
    return [
        r
        for archive in archives
        for r in parse_readings(*members(archive["content"]).values())
    ]


def extract_file_urls(page: dict) -> set[str]:
    urls = set()

    class CsvLinkParser(HTMLParser):
        def handle_starttag(self, tag: str, attributes: list) -> None:
            href = dict(attributes).get("href") or ""
            if tag == "a" and ".csv" in href:
                urls.add(page["url"] + href)

    CsvLinkParser().feed(page["html"] or "")
    return urls


def file_name(url: str) -> str:
    return unquote(url.rsplit("/", 1)[-1])


def select_archivable_files(
    urls: Iterable[str], content_by_url: dict[str, bytes | None]
) -> dict[str, bytes]:
    """Map each safe file name to its content. For duplicate names, keep the available URL that sorts last."""
    content_by_name = {
        file_name(url): content_by_url[url]
        for url in sorted(urls)
        if content_by_url.get(url) is not None
    }
    return {
        name: body
        for name, body in content_by_name.items()
        if not re.search(r"^\.{0,2}\Z|[/\\\0-\x1f]", name)
    }
