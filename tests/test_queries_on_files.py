"""Check the file and archive queries, which SQL cannot express, against plain Python references."""

import re

from obsgrid.queries import acquisition, files
from obsgrid.schema import (
    RAW_COLUMNS,
    DEFAULT_MEASURES,
    DEFAULT_REQUEST,
    HEADER,
    MEASURES,
)
from tests import brute_force as brute
from tests.compare import assert_rows


def load_hosted_contents(data_dir):
    return {
        file["url"]: file["content"] for file in brute.load(data_dir, "station_files")
    }


def test_csv_scan_accounts_for_every_file_and_line(spark, data_dir):
    def summarize_file(url, content):
        status = "good" if brute.has_valid_header(content) else "bad_header"
        status = (
            "no_content"
            if content is None
            else status if brute.lines(content) else "empty"
        )
        rows = brute.parse_rows(content)
        readings = brute.parse_readings(content)
        values = brute.drop_nulls(
            reading[column] for reading in readings for column in RAW_COLUMNS
        )
        malformed_count = rows.count(None)
        header_count = len(rows) - len(readings) - malformed_count
        return (
            url,
            status,
            len(readings),
            header_count,
            malformed_count,
            len(values),
            len("".join(values)),
        )

    expected = [
        summarize_file(*file) for file in load_hosted_contents(data_dir).items()
    ]
    assert_rows(files.csv_scan(spark, data_dir), expected)


def test_csv_scan_by_header_handles_schema_drift(spark, data_dir):
    def summarize_file(url, content):
        columns, *body_rows = [
            brute.cells(line) or [] for line in brute.lines(content)
        ] or [[]]
        unique_columns = set(brute.drop_nulls(columns))
        if len(unique_columns) < len(columns) or not unique_columns >= {
            "DATE",
            "LATITUDE",
            "LONGITUDE",
        }:
            return url, "unusable", *[None] * 6
        rows = [
            dict(zip(map(str.lower, columns), row))
            for row in body_rows
            if len(row) == len(columns)
        ]
        readings = [row for row in rows if row["latitude"] != "LATITUDE"]
        layout = "standard" if columns == list(HEADER) else "drifted"
        missing_count = len(set(HEADER) - unique_columns)
        extra_count = len(unique_columns - set(HEADER))
        return (
            url,
            layout,
            missing_count,
            extra_count,
            len(readings),
            *brute.compute_default_means(readings),
        )

    expected = [
        summarize_file(*file) for file in load_hosted_contents(data_dir).items()
    ]
    assert_rows(files.csv_scan_by_header(spark, data_dir), expected)


def test_location_readings_from_files(spark, data_dir):
    expected = []
    readings = brute.parse_readings(*load_hosted_contents(data_dir).values())
    for location, group in brute.group(readings, brute.parse_location).items():
        items = [
            (brute.parse_timestamp(r), *(r[m.cell] for m in DEFAULT_MEASURES))
            for r in group
        ]
        items.sort(key=lambda item: [(value is not None, value) for value in item])
        expected += [(*location, seq, *item) for seq, item in enumerate(items, start=1)]
    assert_rows(files.location_readings_from_files(spark, data_dir), expected)


def test_monthly_series_from_files(spark, data_dir):
    readings = filter(
        brute.parse_timestamp,
        brute.parse_readings(*load_hosted_contents(data_dir).values()),
    )
    expected = [
        (*location, month, seq, *brute.compute_default_means(rows))
        for location, group in brute.group(readings, brute.parse_location).items()
        for seq, (month, rows) in enumerate(
            sorted(brute.group(group, brute.get_month).items()), 1
        )
    ]
    assert_rows(files.monthly_series_from_files(spark, data_dir), expected)


def test_archive_unpack(spark, data_dir):
    expected = [
        (archive["archive_path"], name, line_no, line)
        for archive in brute.load(data_dir, "year_archives")
        for name, content in brute.members(archive["content"]).items()
        for line_no, line in enumerate(brute.lines(content), start=1)
    ]
    assert_rows(files.archive_unpack(spark, data_dir), expected)


def test_archive_audit(spark, data_dir):
    def audit(content):
        if brute.entries(content) is None:
            return False, *[None] * 7
        members = brute.members(content).values()
        readings = brute.parse_readings(*members)
        return (
            True,
            len(brute.entries(content)),
            len(members),
            sum(map(brute.has_valid_header, members)),
            len(readings),
            sum(brute.parse_timestamp(reading) is None for reading in readings),
            sum(brute.parse_rows(member).count(None) for member in members),
            sum(
                brute.is_valid_location(*location)
                for location in set(map(brute.parse_location, readings))
            ),
        )

    archives = brute.load(data_dir, "year_archives")
    expected = [
        (archive["archive_path"], *audit(archive["content"])) for archive in archives
    ]
    assert_rows(files.archive_audit(spark, data_dir), expected)


def load_archived_copies(data_dir):
    """Map each (year, member name) to its copies, as (landed_at, archive_path, content) tuples."""
    copies = {}
    for archive in brute.load(data_dir, "year_archives"):
        for name, content in brute.members(archive["content"]).items():
            copy = archive["landed_at"], archive["archive_path"], content
            copies.setdefault((archive["data_year"], name), []).append(copy)
    return copies


def test_latest_archive_members(spark, data_dir):
    expected = []
    for key, copies in load_archived_copies(data_dir).items():
        _, path, content = max(copies)
        versions = {copy[2] for copy in copies}
        expected.append(
            (*key, path, *brute.digest(content), len(copies), len(versions))
        )
    assert_rows(files.latest_archive_members(spark, data_dir), expected)


def test_manifest_reconciliation(spark, data_dir):
    listed_urls = {
        url
        for page in brute.load(data_dir, "index_pages")
        for url in brute.extract_file_urls(page)
    }
    archived_copies = load_archived_copies(data_dir)
    expected = [
        (url, True, 0, "dead_link")
        for url in listed_urls - set(load_hosted_contents(data_dir))
    ]
    for file in brute.load(data_dir, "station_files"):
        url, content = file["url"], file["content"]
        copies = [
            copy[2]
            for copy in archived_copies.get(
                (file["data_year"], brute.file_name(url)), []
            )
        ]
        state = (
            "current" if content in copies else "outdated" if copies else "not_archived"
        )
        expected.append(
            (
                url,
                url in listed_urls,
                len(copies),
                "refused" if content is None else state,
            )
        )
    assert_rows(acquisition.manifest_reconciliation(spark, data_dir), expected)


def test_archive_pack_preserves_file_contents(spark, data_dir):
    hosted_contents = load_hosted_contents(data_dir)
    files_by_year = brute.group(
        brute.load(data_dir, "station_files"), lambda file: file["data_year"]
    )
    expected = [
        (year, name, 0, *brute.digest(content))
        for year, year_files in files_by_year.items()
        for name, content in brute.select_archivable_files(
            [file["url"] for file in year_files], hosted_contents
        ).items()
    ]
    assert_rows(acquisition.archive_pack(spark, data_dir), expected)


def test_acquire_year_archives_reports_on_every_request(spark, data_dir):
    pages = {
        p["url"]: p
        for p in brute.load(data_dir, "index_pages")
        if p["html"] is not None
    }
    runs = sorted(
        brute.load(data_dir, "fetch_runs"),
        key=lambda r: (r["requested_at"], r["run_id"]),
    )
    defaults = {"data_year": 2002, "num_files": 2, "archive_output_dir": "archives"}
    expected, seen_paths = [], {None}
    for run in reversed(runs):
        year, count, output_dir = (
            d if run[name] is None else run[name] for name, d in defaults.items()
        )
        url = run["base_url"] and f"{run['base_url'].rstrip('/')}/{year}/"
        errors = {
            "bad_year": not 1901 <= year <= 2024,
            "bad_count": count < 0,
            "no_page": url not in pages,
        }
        listed_count = (
            None if any(errors.values()) else len(brute.extract_file_urls(pages[url]))
        )
        status = next((name for name in errors if errors[name]), None)
        status = status or ("too_few_files" if listed_count < count else "ok")
        picked_count, path = (
            (count, f"{output_dir}/{year}.zip") if status == "ok" else (0, None)
        )
        expected.append(
            (
                run["run_id"],
                status,
                url,
                listed_count,
                picked_count,
                path,
                path not in seen_paths,
            )
        )
        seen_paths.add(path)
    report_df = acquisition.acquire_year_archives(spark, data_dir)
    assert_rows(report_df.drop("files_archived"), expected)

    hosted_contents = load_hosted_contents(data_dir)
    for run in report_df.collect():
        urls = (
            brute.extract_file_urls(pages[run.index_url]) if run.status == "ok" else ()
        )
        unusable_count = len(urls) - len(
            brute.select_archivable_files(urls, hosted_contents)
        )
        assert (
            run.files_picked - unusable_count <= run.files_archived <= run.files_picked
        )
        assert run.files_archived <= len(urls) - unusable_count


def test_analyse_archives(spark, data_dir):
    archives_by_year = brute.group(
        brute.load(data_dir, "year_archives"), lambda archive: archive["data_year"]
    )
    expected = [
        (year, measure.field, *point)
        for year, archives in archives_by_year.items()
        for measure in DEFAULT_MEASURES
        for point in brute.compute_layer(
            brute.parse_archived_readings(archives), measure
        )
    ]
    assert_rows(files.analyse_archives(spark, data_dir), expected)


def test_analyse_requested_runs(spark, data_dir):
    archives = {a["archive_path"]: a for a in brute.load(data_dir, "year_archives")}
    readings_by_path = {
        path: brute.parse_archived_readings([archive])
        for path, archive in archives.items()
    }

    def compute_expected_rows(path, request):
        patterns = [
            re.escape(term.strip(" ")) for term in request.split(",") if term.strip(" ")
        ]
        measures = [
            m
            for m in MEASURES
            if any(re.search(p, m.header, re.I | re.A) for p in patterns)
        ]
        points = [
            ("ok", measure.field, lat, lon, value)
            for measure in measures
            for lon, lat, value, _, _ in brute.compute_layer(
                readings_by_path.get(path, []), measure
            )
        ]
        if path not in archives:
            status = "no_archive"
        elif brute.entries(archives[path]["content"]) is None:
            status = "unreadable"
        else:
            status = "no_points" if measures else "no_fields"
        return points or [(status, None, None, None, None)]

    expected = []
    for run in brute.load(data_dir, "analysis_runs"):
        request = (
            DEFAULT_REQUEST
            if run["required_fields"] is None
            else run["required_fields"]
        )
        expected += [
            (run["run_id"], *row)
            for row in compute_expected_rows(run["archive_path"], request)
        ]
    assert_rows(files.analyse_requested_runs(spark, data_dir), expected)


def test_acquire_and_analyse_years(spark, data_dir):
    hosted_contents = load_hosted_contents(data_dir)
    readings_by_month = {}
    for page in brute.load(data_dir, "index_pages"):
        if 1901 <= page["data_year"] <= 2024:
            entries = brute.select_archivable_files(
                brute.extract_file_urls(page), hosted_contents
            )
            members = [
                content for name, content in entries.items() if name.endswith(".csv")
            ]
            for reading in filter(
                brute.parse_timestamp, brute.parse_readings(*members)
            ):
                readings_by_month.setdefault(
                    (page["data_year"], brute.get_month(reading)), []
                ).append(reading)
    expected = []
    for key, readings in readings_by_month.items():
        for measure in DEFAULT_MEASURES:
            location_series = brute.monthly_means(readings, measure).values()
            means = [mean for months in location_series for mean in months.values()]
            count = len(brute.numbers(readings, measure))
            expected.append((*key, measure.field, count, len(means), brute.mean(means)))
    assert_rows(files.acquire_and_analyse_years(spark, data_dir), expected)


def test_backfill_from_base_urls(spark, data_dir):
    hosted_contents = load_hosted_contents(data_dir)
    pages = {page["url"]: page for page in brute.load(data_dir, "index_pages")}

    def summarize_page(page):
        if page is None or page["html"] is None:
            return "no_page", *[None] * 6
        entries = brute.select_archivable_files(
            brute.extract_file_urls(page), hosted_contents
        )
        members = [
            content for name, content in entries.items() if name.endswith(".csv")
        ]
        readings = list(filter(brute.parse_timestamp, brute.parse_readings(*members)))
        measure_series = (
            brute.monthly_means(readings, measure).values()
            for measure in DEFAULT_MEASURES
        )
        means = (
            brute.mean(brute.mean(months.values()) for months in series)
            for series in measure_series
        )
        return (
            "published",
            len(brute.extract_file_urls(page)),
            len(entries),
            len(readings),
            *means,
        )

    requested_urls = brute.drop_nulls(
        run["base_url"] for run in brute.load(data_dir, "fetch_runs")
    )
    base_urls = {url.rstrip("/") for url in requested_urls}
    expected = [
        (base, y, *summarize_page(pages.get(f"{base}/{y}/")))
        for base in base_urls
        for y in range(1901, 2025)
    ]
    assert_rows(files.backfill_from_base_urls(spark, data_dir), expected)
