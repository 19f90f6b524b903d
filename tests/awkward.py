"""A small edge-case dataset for tests. All data, including the corrupt input, is synthetic."""

import gzip
import random
import zipfile
from datetime import datetime, timedelta

from obsgrid.schema import HEADER
from tests.builders import header_row, row, make_station_csv, make_zip

HOST = "https://host.example/hourly"

_DIRTY_VALUES = [
    None,
    "",
    " ",
    "M",
    "*",
    "T",
    "VRB",
    "45s",
    " 2.50V ",
    "4ss",
    "NaN",
    "inf",
    "12d",
    "1e999",
]
_EDGE_CASE_NUMBERS = ["-0", "+7", " 7 ", ".5", "3.", "1e1", "7\t", "１２", "0x1p3"]
_INVALID_DATES = [
    None,
    "",
    "2002-01-05",
    "2002-02-30T00:00:00",
    "2002-01-01T24:00:00",
    "0000-01-01T0:0:0",
]
_STATIONS = ["A", "B", "C", "007", "7", "../é x_", "", " ", None]
_COORDINATES = [
    ("40.5", "-74.25"),
    ("40.50", " -74.250"),
    ("40.56", "-74.25"),
    ("40.63", "-74.25"),
    ("90", "180"),
    ("90", "0"),
    ("89.96", "-100"),
    ("-90", "0"),
    ("10", "179.99"),
    ("10", "-179.99"),
    ("10", "-180"),
    ("-0", "0"),
    ("0", "-0.0"),
    ("5", "10"),
    ("99.9", "-999"),
    ("", "3"),
    (None, None),
]
# Time steps at the boundaries of the gap, window and session thresholds.
_TIME_STEPS_SECONDS = [
    0,
    0,
    1,
    1800,
    3600,
    3600,
    7200,
    10800,
    10801,
    21600,
    25200,
    86399,
    86400,
    86401,
]
# Covers year boundaries, a leap day, and both DST transitions in New York.
_START_TIMES = [
    datetime(2001, 12, 27),
    datetime(2002, 4, 6, 22, 30),
    datetime(2002, 12, 27),
    datetime(2004, 2, 25),
    datetime(2004, 10, 30, 20),
    datetime(2004, 12, 27),
]


def tables() -> dict[str, list]:
    rng = random.Random(11)
    observations = _make_observations(rng)
    files = _make_station_files(observations)
    return {
        "observations": observations,
        "reissues": _make_reissues(rng, observations),
        "index_pages": _make_index_pages(files),
        "station_files": [
            (
                f"{HOST}/2002/{name}",
                2002,
                [None, datetime(2003, 1, 5), datetime(2003, 2, 1)][i % 3],
                body,
            )
            for i, (name, body) in enumerate(files.items())
        ],
        "year_archives": _make_archives(files),
        "fetch_runs": _make_fetch_runs(),
        "analysis_runs": _make_analysis_runs(),
        "land_shapes": _make_shapes(),
    }


def _make_reading(
    rng: random.Random, station: str | None, timestamp: datetime, location: tuple
) -> dict:
    def sample_value(*typical_values):
        return rng.choice(
            _DIRTY_VALUES + _EDGE_CASE_NUMBERS
            if rng.random() < 0.15
            else typical_values
        )

    return row(
        station,
        rng.choice(_INVALID_DATES) if rng.random() < 0.04 else timestamp,
        *location,
        dry_bulb=sample_value(10, 30, 30, 31, 32, 33, 51, 52, 70),
        wet_bulb=None if station == "C" else sample_value(9, 30, 31),
        dew_point=sample_value(5, 30, 31),
        wind_speed=sample_value(-1, 0, 4.99, 5, 30, 44),
        wind_gust=sample_value(5, 30),
        wind_direction=sample_value(-1, 0, 10, 22.5, 170, 337.5, 350, 360, 361),
        humidity=sample_value(-1, 0, 100, 101),
        precipitation=sample_value("0.00", "0.02", " T", "-1"),
        present_weather=sample_value(
            "-RA:02 BR:1 |RA |", "+TSRA|ra|R|SN:|FZFG:3x  DZ", "+-RA"
        ),
        sky=sample_value(
            "SCT:04 25 OVC:08  70",
            "BKN:07 25s VV:09 009",
            "OVC:08 10 BKN:07 1000",
            "xVV:09 1",
        ),
        report_type=rng.choice(
            ["FM-15", "FM-15 ", "FM-16", "FM-12", "AUTO ", "SOD  ", "", None]
        ),
        station_name=rng.choice(['ST. "JO", NL', "ÅRE", " ", None]),
        elevation=sample_value(3, 250),
        dailymaximumdrybulbtemperature=sample_value(None, None, None, 52),
        dailyminimumdrybulbtemperature=sample_value(None, None, None, 30),
        rem=rng.choice([None, '"', '""', 'a\\"b\\', "#,\r,", "\U0001f327 ", '","']),
        data_year=timestamp.year,
        landed_at=datetime(timestamp.year + rng.choice([0, 0, 1]), 12, 31),
    )


def _make_observations(rng: random.Random) -> list[dict]:
    rows = [header_row()]
    for station in _STATIONS:
        for timestamp in _START_TIMES:
            location = rng.choice(_COORDINATES)
            for _ in range(30):
                timestamp += timedelta(seconds=rng.choice(_TIME_STEPS_SECONDS))
                location = rng.choice(_COORDINATES) if rng.random() < 0.05 else location
                rows.append(_make_reading(rng, station, timestamp, location))
    start = datetime(2002, 12, 1)
    rows += [
        row("STUCK", start + timedelta(days=day), 60, 5, dry_bulb=20)
        for day in range(45)
    ]
    rows += [
        row("TAILED", start + timedelta(hours=hour), 61, 5, dry_bulb=value)
        for hour, value in enumerate([50] * 40 + [51, 55, 70, 200])
    ]
    rows += [
        row(
            "SEASONS",
            start + timedelta(days=day),
            -20,
            30,
            dry_bulb=rng.randint(40, 80),
        )
        for day in range(0, 700, 9)
    ]
    rows += [row("OLD", "1500-3-1T3:04:05", 1, 1, dry_bulb=1)]
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _make_reissues(rng: random.Random, observations: list[dict]) -> list[dict]:
    corrected = [
        {**r, "hourlydrybulbtemperature": "33", "landed_at": datetime(year, 12, 31)}
        for year in (2002, 2003)
        for r in observations
        if r.get("station") in ("A", "007", None)
        and r["data_year"] < 2004
        and rng.random() < 0.6
    ]
    return [
        *corrected,
        header_row(),
        row("NEW", dry_bulb=1),
        row("NEWER", data_year=1999),
    ]


def _make_station_files(observations: list[dict]) -> dict[str, bytes | None]:
    valid_csv = make_station_csv(observations[:60])
    sample_rows = observations[60:80]
    return {
        "a.csv": valid_csv,
        "%61.csv": make_station_csv(observations[100:130]),
        "b+c%20d.csv": b"\xef\xbb\xbf"
        + make_station_csv(
            [*sample_rows, header_row(), *sample_rows], ending="\r\n\r\n"
        ),
        "100%.csv": valid_csv[:-40],
        "e&f.csv": valid_csv.replace(b"FM-15", b"FM\xff\xe2\x82"),
        "%C3%A9.csv": valid_csv
        + b'a"b'
        + b"," * 124
        + b"\n"
        + b"," * 125
        + b"\n"
        + b"," * 124,
        "plain.csv": ",".join(HEADER).encode() + b"\n" + valid_csv.split(b"\n", 1)[1],
        "only_header.csv": make_station_csv([]),
        "swapped.csv": make_station_csv([*sample_rows, header_row()], HEADER[::-1]),
        "narrow.csv": make_station_csv(sample_rows, [*HEADER[1:11], "Extra"])
        + b"too,short\n",
        "twice.csv": make_station_csv(sample_rows, [*HEADER, "DATE"]),
        "unnamed.csv": make_station_csv(sample_rows, [*HEADER, ""]),
        "placeless.csv": make_station_csv(sample_rows, HEADER[:2]),
        "..%2Fup.csv": valid_csv,
        "empty.csv": b"",
        "blank.csv": b"\r\n\n",
        "packed.csv.gz": gzip.compress(valid_csv, mtime=0),
        "refused.csv": None,
        "UNLISTED.CSV": valid_csv,
    }


def _make_index_pages(files: dict) -> list[tuple]:
    anchors = "".join(f'<a href="{name.replace("&", "&amp;")}">x</a>' for name in files)
    edge_case_html = """<a name="top"><a data-href="no.csv"><A class="f" HREF = 'a.csv'><a href=dead.csv>
        <a href=""><!-- <a href="comment.csv"> --><script>'<a href="script.csv">'</script>"""
    return [
        (f"{HOST}/2002/", 2002, anchors + edge_case_html),
        (f"{HOST}/2003/", 2003, '<a href="gone.csv">'),
        (f"{HOST}/2004/", 2004, None),
        (f"{HOST}/2005/", 2005, "<h1>Not found</h1>"),
        (f"{HOST}/", 1900, '<a href="2002/a.csv">'),
    ]


def _make_archives(files: dict) -> list[tuple]:
    members = [(name, body) for name, body in files.items() if body is not None]
    first_csv = files["a.csv"]
    second_csv = files["%61.csv"]
    uncompressed_zip = make_zip(
        ("a.csv", first_csv), ("notes.txt", b"original"), method=zipfile.ZIP_STORED
    )
    contents = {
        "all.zip": make_zip(*members, ("sub/", b""), ("sub/x.csv", first_csv)),
        "repeats.zip": make_zip(
            ("a.csv", first_csv), ("a.csv", second_csv), ("é.csv", first_csv)
        ),
        "stored.zip": uncompressed_zip,
        "damaged.zip": uncompressed_zip.replace(b"original", b"tampered"),
        "cut.zip": uncompressed_zip[:-30],
        "text.zip": b"not a zip",
        "nothing.zip": b"",
        "empty.zip": make_zip(),
    }
    archives = [
        (path, 2002, datetime(2003, 1, 1 + i // 2), body)
        for i, (path, body) in enumerate(contents.items())
    ]
    return [
        *archives,
        ("other year/2003.zip", 2003, datetime(2004, 1, 1), uncompressed_zip),
    ]


def _make_fetch_runs() -> list[tuple]:
    requests = [
        (HOST, None, None, None),
        (f"{HOST}//", 2002, 19, "all"),
        (HOST, 2002, 20, "all"),
        (HOST, 2002, 3, None),
        (HOST, 2002, 0, "../outside"),
        (HOST, 2002, -1, None),
        (HOST, 1900, -1, None),
        (HOST, 2025, 1, None),
        (HOST, 2003, 1, "team b"),
        (HOST, 2004, 0, None),
        (HOST, 2005, 0, None),
        (None, 2002, 1, None),
    ]
    return [
        (i, datetime(2005, 1, 1 + i % 3), *request)
        for i, request in enumerate(requests)
    ]


def _make_analysis_runs() -> list[tuple]:
    paths = ["all.zip", "repeats.zip", "damaged.zip", "empty.zip", "unknown.zip", None]
    requests = [
        None,
        " wind ,SPEED,",
        "hourly",
        "",
        "Wind.*",
        "Wind Speed",
        "S\N{KELVIN SIGN}y",
        "Sunrise",
    ]
    pairs = [(path, request) for path in paths for request in requests]
    return [(i, datetime(2005, 1, 1), *pair) for i, pair in enumerate(pairs)]


def _make_shapes() -> list[tuple]:
    rings = [
        [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)],
        [
            (-80, 40.5),
            (-74, 30),
            (None, 1),
            (-70, 40.5),
            (-74.25, 40.6),
            (-70, 50),
            (-80, 50),
        ],
        [(-180, -90), (180, -90), (180, 5), (-180, 5)],
        [(5, 60)],
        [],
    ]
    return [
        (i, f"shape {i}", [{"lon": lon, "lat": lat} for lon, lat in ring])
        for i, ring in enumerate(rings)
    ]
