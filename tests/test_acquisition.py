"""Tests for downloading, sampling, archiving and publishing. Local directories or DataFrames stub the hosts."""

import random
from collections import Counter
from datetime import datetime
from pathlib import Path
from urllib.error import HTTPError
from urllib.request import Request

import pytest
from pyspark.sql.functions import col, lit

from obsgrid.operators import manifest
from obsgrid.plans import acquisition, analysis
from obsgrid.sources.downloads import (
    WEB_SCHEMES,
    SafeRedirectHandler,
    MirrorSource,
    NetworkSource,
    download,
)
from obsgrid.sources.listing import list_files
from obsgrid.sources.storage import write_files
from tests.builders import WORKED_EXAMPLE, make_station_csv, table, unzip
from tests.compare import assert_rows

HOST = "https://host.example"


class RecordingHosts:
    """Stub source that records requested URLs and serves the next file set on each call, repeating the last."""

    schemes = WEB_SCHEMES

    def __init__(self, *file_sets: dict[str, bytes]):
        self.served, self.asked = file_sets, []

    def request(self, urls_df, spool):
        files = self.served[min(len(self.asked), len(self.served) - 1)]
        self.asked.append({row.url for row in urls_df.collect()})
        return make_mirror(urls_df.sparkSession, files).request(urls_df, spool)


class TimeoutHosts(RecordingHosts):
    """Stub source that simulates a timeout for any URL it does not serve."""

    def request(self, urls_df, spool):
        return (
            super()
            .request(urls_df, spool)
            .replace("not_found", "unreachable", "status")
        )


def make_mirror(spark, files: dict[str, bytes]) -> MirrorSource:
    return MirrorSource(
        spark.createDataFrame(list(files.items()), "url string, content binary")
    )


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def make_index_html(names) -> str:
    return "".join(f'<a href="{name}">' for name in names)


def test_network_downloads_report_each_failure(spark, tmp_path):
    (tmp_path / "a b.csv").write_bytes(b"\x00bytes")
    base_url = tmp_path.as_uri()
    urls = [
        f"{base_url}/a%20b.csv",
        f"{base_url}/a%20b.csv",
        f"{base_url}/gone.csv",
        f"{base_url}/..%2Fx.csv",
    ]
    source = NetworkSource(connections=2, schemes=("file",))
    downloads_df = download(
        make_urls_df(spark, [*urls, "ftp://h/x.csv"]), source, f"{tmp_path}/out"
    )
    assert_rows(
        downloads_df.select("file_name", "status", "content"),
        [
            ("a b.csv", "ok", b"\x00bytes"),
            ("gone.csv", "not_found", None),
            ("../x.csv", "unsafe_name", None),
            ("x.csv", "bad_scheme", None),
        ],
    )


def test_follows_redirects_only_to_allowed_schemes():
    def follow_redirect(target_url):
        return SafeRedirectHandler(WEB_SCHEMES).redirect_request(
            Request(HOST), None, 302, "Found", {}, target_url
        )

    assert (
        follow_redirect("http://other.example/a.csv").full_url
        == "http://other.example/a.csv"
    )
    with pytest.raises(HTTPError, match="redirected to ftp"):
        follow_redirect("ftp://other.example/a.csv")


def test_rejects_file_scheme_by_default(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"private")
    downloads_df = download(
        make_urls_df(spark, [(tmp_path / "a.csv").as_uri()]),
        NetworkSource(),
        f"{tmp_path}/out",
    )
    assert_rows(downloads_df.select("status", "content"), [("bad_scheme", None)])


def test_retries_failed_downloads_once(spark, tmp_path):
    stable_url, flaky_url, dead_url = (
        f"{HOST}/{name}.csv" for name in ("steady", "flaky", "dead")
    )
    source = RecordingHosts({stable_url: b"1"}, {stable_url: b"1", flaky_url: b"2"})
    downloads_df = download(
        make_urls_df(spark, [stable_url, flaky_url, dead_url]), source, str(tmp_path)
    )
    assert_rows(
        downloads_df.select("url", "status"),
        [(stable_url, "ok"), (flaky_url, "ok"), (dead_url, "not_found")],
    )
    assert source.asked == [{stable_url, flaky_url, dead_url}, {flaky_url, dead_url}]


def test_resume_requests_only_missing_files(spark, tmp_path):
    early_url, late_url, dead_url = (
        f"{HOST}/{name}.csv" for name in ("early", "late", "dead")
    )
    urls_df = make_urls_df(spark, [early_url, late_url, dead_url])
    acquisition.resume_downloads(
        urls_df, str(tmp_path), make_mirror(spark, {early_url: b""}), urls_per_step=2
    )
    source = RecordingHosts({early_url: b"changed", late_url: b"22"})
    status_df = acquisition.resume_downloads(urls_df, str(tmp_path), source)
    assert source.asked[0] == {late_url, dead_url}
    expected = [
        (early_url, "ok", 1, 1, 0),
        (late_url, "ok", 2, 2, 2),
        (dead_url, "not_found", None, 2, None),
    ]
    assert_rows(status_df.drop("content_md5"), expected)


@pytest.fixture
def listed(spark):
    """Return index pages for 400 years, each listing five files, one of them repeatedly."""
    html = make_index_html(f"{name}.csv" for name in "aaaaaabcde")
    return spark.createDataFrame(
        table("index_pages", [(f"{HOST}/{y}/", y, html) for y in range(400)])
    )


def test_sampling_is_uniform_and_deterministic(listed):
    sampled = manifest.sample_files(listed, 2, seed=7).collect()
    assert len({(row.data_year, row.url) for row in sampled}) == 800
    assert all(
        120 < count < 200 for count in Counter(row.url[-5:] for row in sampled).values()
    )
    assert_rows(manifest.sample_files(listed.repartition(3), 2, seed=7), sampled)
    assert set(manifest.sample_files(listed, 2, seed=8).collect()) != set(sampled)


def test_oversized_sample_returns_all_files_unless_strict(listed):
    assert_rows(
        manifest.sample_files(listed, 5_000), manifest.sample_files(listed, 5).collect()
    )
    with pytest.raises(ValueError, match="lists 5 files, fewer than 6"):
        manifest.sample_files(listed, 6, strict=True)
    with pytest.raises(ValueError, match="lists 0 files, fewer than 1"):
        manifest.sample_files(
            listed.withColumn("html", lit("Not found")), 1, strict=True
        )


def test_sample_indices_is_uniform_over_subsets(spark):
    indices_col = manifest.sample_indices(col("id").cast("string"), lit(5), lit(2))
    subset_counts = Counter(
        frozenset(indices)
        for (indices,) in spark.range(3_000).select(indices_col).collect()
    )
    assert len(subset_counts) == 10 and all(
        230 < count < 370 for count in subset_counts.values()
    )


def test_archives_are_isolated_per_run_and_reruns_are_idempotent(spark, tmp_path):
    files = {f"{n}.csv": bytes([n]) * n for n in range(12)}
    responses = {f"{HOST}/2002/{name}": content for name, content in files.items()}
    source = RecordingHosts(
        {f"{HOST}/2002/": make_index_html(files).encode()} | responses
    )
    runs = [
        (1, 3, "shared"),
        (2, 2, "shared"),
        (3, 0, "none"),
        (4, 1, "../out"),
        (5, 13, "shared"),
    ]
    rows = [
        (run_id, datetime(2005, 1, run_id), HOST, 2002, n_files, subdir)
        for run_id, n_files, subdir in runs
    ]
    requests_df = spark.createDataFrame(table("fetch_runs", rows))
    output_dir = tmp_path / "output"

    report_df = acquisition.acquire_requests(requests_df, str(output_dir), source)
    expected = [(1, 3, False), (2, 2, True), (3, 0, True), (4, 1, True), (5, 0, False)]
    assert_rows(report_df.select("run_id", "files_archived", "published"), expected)
    archives = {
        str(path.relative_to(output_dir)): unzip(path)
        for path in tmp_path.rglob("*.zip")
    }
    assert {path: len(members) for path, members in archives.items()} == {
        "_records/superseded/1.zip": 3,
        "shared/2002.zip": 2,
        "none/2002.zip": 0,
        "%2E%2E/out/2002.zip": 1,
    }
    assert all(members.items() <= files.items() for members in archives.values())
    assert source.asked[2] == {
        f"{HOST}/2002/{name}" for members in archives.values() for name in members
    }

    before = {path: path.read_bytes() for path in output_dir.rglob("*.zip")}
    acquisition.acquire_requests(requests_df.repartition(3), str(output_dir), source)
    assert {path: path.read_bytes() for path in output_dir.rglob("*.zip")} == before


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(spark, tmp_path):
    def fail_mid_write(file, _rows):
        file.write(b"half")
        raise OSError("disk full")

    (tmp_path / "a.zip").write_bytes(b"earlier")
    with pytest.raises(Exception, match="disk full"):
        write_files(
            spark.range(1).withColumn("target", lit("a.zip")),
            str(tmp_path),
            [],
            fail_mid_write,
        )
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "a.zip": b"earlier"
    }


def test_archives_respect_size_limit_and_repacking_removes_stale_archives(
    spark, tmp_path
):
    def pack_and_read(contents: dict[tuple, bytes]) -> dict[int, list[dict]]:
        rows = [
            (f"{HOST}/{y}/{name}", y, None, body)
            for (y, name), body in contents.items()
        ]
        files_df = spark.createDataFrame(table("station_files", rows))
        entries = list_files(
            spark,
            acquisition.pack_yearly_archives(files_df, str(tmp_path), 1000),
            ".zip",
        ).collect()
        paths = [Path(entry.path.removeprefix("file:")) for entry in entries]
        return {
            y: [unzip(p) for p in paths if p.parent.name == f"data_year={y}"]
            for y in (2002, 2003)
        }

    rng = random.Random(4)
    sizes = [0, 250, 251, 1000, 5000, *(rng.randrange(400) for _ in range(60))]
    contents = {(2002, f"{n}.csv"): rng.randbytes(size) for n, size in enumerate(sizes)}
    archives = pack_and_read(
        contents | {(2003, "other.csv"): b"3", (2002, "..%2Fup.csv"): b"unsafe"}
    )[2002]
    archived_files = [
        ((2002, name), body) for members in archives for name, body in members.items()
    ]
    assert sorted(archived_files) == sorted(contents.items())
    assert all(
        len(members) == 1 or 0 < sum(map(len, members.values())) <= 1000
        for members in archives
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/rejected").select("file_name"), [("../up.csv",)]
    )

    archives = pack_and_read({(2002, "new.csv"): b"2"})
    assert archives[2002] == [{"new.csv": b"2"}]
    assert archives[2003] == [{"other.csv": b"3"}]


def test_backfill_skips_published_years(spark, tmp_path):
    pages = [
        (f"{HOST}/{year}/", year, make_index_html(["a.csv"]))
        for year in (2001, 2002, 2003, 2025)
    ]
    pages = spark.createDataFrame(table("index_pages", pages))
    responses = {f"{HOST}/{year}/a.csv": b"a" for year in (2001, 2002, 2025)}
    acquisition.publish_years(
        pages.filter("data_year = 2001"), str(tmp_path), make_mirror(spark, responses)
    )
    source = RecordingHosts(responses)
    acquisition.publish_years(pages, str(tmp_path), source, years_per_step=1)
    assert set().union(*source.asked) == {f"{HOST}/2002/a.csv", f"{HOST}/2003/a.csv"}
    assert {path.parent.name: unzip(path) for path in tmp_path.rglob("*.zip")} == {
        "data_year=2001": {"a.csv": b"a"},
        "data_year=2002": {"a.csv": b"a"},
        "data_year=2003": {},
    }


def test_backfill_resumes_only_incomplete_years_after_outage(spark, tmp_path):
    def run_backfill(source):
        base_urls_df = spark.createDataFrame(
            [(HOST,), (f"{HOST}//",), (None,)], "base_url string"
        )
        report_df = analysis.backfill_hosts(
            base_urls_df, range(2001, 2004), str(tmp_path), source, "WindSpeed"
        )
        return report_df.drop("base_url")

    pages = {
        f"{HOST}/{year}/": make_index_html(["a.csv"]).encode()
        for year in (2001, 2002, 2003)
    }
    responses = pages | {
        f"{url}a.csv": make_station_csv(WORKED_EXAMPLE[:7]) for url in pages
    }
    partial_responses = {
        url: responses[url]
        for url in (f"{HOST}/2001/", f"{HOST}/2001/a.csv", f"{HOST}/2002/")
    }
    complete_stats = ("published", 1, 1, 7, 8)
    expected = [
        (2001, *complete_stats),
        (2002, "published", 1, 0, 0, None),
        (2003, "no_page", *[None] * 4),
    ]
    assert_rows(run_backfill(TimeoutHosts(partial_responses)), expected)

    assert_rows(
        run_backfill(source := RecordingHosts(responses)),
        [(year, *complete_stats) for year in (2001, 2002, 2003)],
    )
    assert set().union(*source.asked) == {url for url in responses if "2001" not in url}
    assert [list(unzip(path)) for path in tmp_path.rglob("*.zip")] == [["a.csv"]] * 3
