"""Test downloads of any size: streaming to storage, resuming and per-host concurrency limits."""

import random
import tracemalloc
from functools import partial
from itertools import accumulate
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest

from obsgrid.plans import acquisition
from obsgrid.sources.downloads import NetworkSource, describe, download, try_request
from obsgrid.sources.transfers import iter_body_blocks, download_with_resume
from tests import brute_force as brute
from tests.builders import unzip
from tests.compare import assert_rows
from tests.stub_host import StubHost

URL = "https://host.example/2002/a.csv"
BODY = random.Random(1).randbytes(1_000)


@pytest.fixture
def host(tmp_path) -> StubHost:
    return StubHost({URL: BODY}, tmp_path / "log")


@pytest.fixture
def fetch(host, tmp_path):
    """Provide a function that makes one download attempt and returns the status and body."""

    def run(start: int = 0, segment_bytes: int = 128) -> tuple[str, bytes | None]:
        request_fn = partial(
            download_with_resume,
            host.open,
            spool=f"file:{tmp_path}/spool",
            segment_bytes=segment_bytes,
        )
        result = try_request(request_fn, URL, start=start)
        if result["status"] != "ok":
            return result["status"], None
        body = b"".join(
            iter_body_blocks(*map(result.get, ("content", "stored_at", "byte_count")))
        )
        assert (result["byte_count"], result["content_md5"]) == brute.digest(body)
        assert ("content" in result) == (len(body) < segment_bytes)
        return "ok", body

    return run


def offsets(host: StubHost) -> list[int]:
    return [offset for _, offset in host.downloads()]


@pytest.mark.parametrize(
    ("failure", "status"),
    [
        (HTTPError(URL, 404, "Not Found", {}, None), "not_found"),
        (HTTPError(URL, 403, "Forbidden", {}, None), "refused"),
        (HTTPError(URL, 503, "Service Unavailable", {}, None), "unreachable"),
        (TimeoutError("timed out"), "unreachable"),
    ],
)
def test_http_failures_map_to_statuses(failure, status):
    open_url = Mock(side_effect=failure)
    request_fn = partial(
        download_with_resume, open_url, start=0, spool=None, segment_bytes=1
    )
    assert try_request(request_fn, "https://h/a b%2B.csv") == {
        "status": status,
        "error": str(failure),
    }
    assert [call.args[0].full_url for call in open_url.call_args_list] == [
        "https://h/a%20b%2B.csv"
    ]
    assert try_request(request_fn, "https://[h/a.csv")["status"] == "unreachable"


@pytest.mark.parametrize("size", [0, 127, 128, 129, 256, 1_000])
def test_downloads_complete_body_of_any_size(host, fetch, size):
    host.files[URL] = BODY[:size]
    assert fetch() == fetch() == ("ok", BODY[:size])


@pytest.mark.parametrize("ends_quietly", [False, True])
@pytest.mark.parametrize("segment_bytes", [128, 5_000])
def test_interrupted_transfer_resumes_from_last_offset(
    host, fetch, ends_quietly, segment_bytes
):
    host.breaks_after, host.ends_quietly = 301, ends_quietly
    assert fetch(50, segment_bytes) == ("ok", BODY[50:])
    assert offsets(host) == [50, 351, 652, 953]


def test_retry_resumes_from_stored_bytes(host, fetch):
    host.dies_at = 700
    assert fetch() == ("unreachable", None)
    host.dies_at = None
    assert fetch() == ("ok", BODY)
    # Each attempt starts with a non-range request to read the file version from the headers.
    assert offsets(host) == [0, 700, 0, 700]


def test_resume_never_mixes_bytes_from_different_file_versions(host, fetch):
    host.dies_at = 700
    fetch()
    host.dies_at, host.files[URL] = None, BODY[::-1]
    assert fetch() == ("ok", BODY[::-1])

    original_open, host.breaks_after, host.files[URL] = host.open, 600, b"0" * 1_000

    def open_then_replace_file(request):
        response = original_open(request)
        host.files[URL] = b"1" * 1_000
        return response

    host.open = open_then_replace_file
    assert fetch() == ("unreachable", None)
    assert fetch() == ("ok", b"1" * 1_000)


def test_download_is_all_or_nothing_without_range_support_or_validators(host, fetch):
    host.knows_ranges = False
    assert fetch(300) == ("ok", BODY[300:])
    host.breaks_after = 400
    assert fetch() == ("unreachable", None)
    for header in ("ETag", "Content-Length"):
        host.knows_ranges, host.breaks_after, host.withheld_headers = (
            True,
            400,
            (header,),
        )
        assert fetch() == ("unreachable", None)
        host.breaks_after = None
        assert fetch() == ("ok", BODY)


def test_large_body_is_streamed_with_bounded_memory(host, tmp_path):
    host.files[URL] = bytes(64 << 20)
    tracemalloc.start()
    try:
        result = download_with_resume(
            host.open, URL, 0, f"file:{tmp_path}/spool", segment_bytes=1 << 20
        )
        size = sum(
            map(len, iter_body_blocks(None, result["stored_at"], result["byte_count"]))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert size == 64 << 20 and peak_bytes < 4 << 20


def test_storage_error_is_raised_instead_of_reported_as_host_failure(fetch, tmp_path):
    (tmp_path / "spool").write_text("a file where a folder should be")
    with pytest.raises(OSError):
        fetch()


def test_concurrent_requests_respect_per_host_limit(spark, host, tmp_path):
    host_variants = [
        "https://hot.example",
        "http://HOT.example:80",
        "https://user@hot.example",
    ]
    urls = [f"{base}/{n}.csv" for base in host_variants for n in range(8)]
    urls += [f"https://h{n}.example/{n}.csv" for n in range(8)]
    host.files, host.seconds = dict.fromkeys(urls, b"x"), 0.05
    urls_df = spark.createDataFrame([(url,) for url in urls], "url string")
    stored_df = download(
        urls_df,
        NetworkSource(connections=8, per_host=2, opener=host),
        f"{tmp_path}/out",
    )
    assert stored_df.filter("status = 'ok'").count() == len(host.history()) == len(urls)
    hot_requests = [
        request for request in host.history() if "hot." in request[3].lower()
    ]
    events = sorted(
        [(start, 1) for start, *_ in hot_requests]
        + [(end, -1) for _, end, *_ in hot_requests]
    )
    assert max(accumulate(delta for _, delta in events)) <= 2


def test_spooled_bodies_are_archived_without_being_inlined_in_rows(
    spark, host, tmp_path
):
    host.files["https://host.example/2002/"] = b'<a href="a.csv">' + b" " * 500
    host.breaks_after = 400
    source = NetworkSource(connections=2, segment_bytes=128, opener=host)
    acquisition.acquire_year(
        spark, "https://host.example", f"{tmp_path}/out", num_files=1, hosts=source
    )
    assert unzip(tmp_path / "out/archives/2002.zip") == {"a.csv": BODY}
    stored_df = spark.read.parquet(f"{tmp_path}/out/_records/files")
    assert_rows(
        stored_df.select("content", "byte_count", "content_md5"),
        [(None, *brute.digest(BODY))],
    )


def test_restarted_bulk_download_resumes_partial_file(spark, host, tmp_path):
    urls_df = spark.createDataFrame([(URL,)], "url string")
    for host.dies_at in (700, None):
        source = NetworkSource(connections=1, segment_bytes=128, opener=host)
        report_df = acquisition.resume_downloads(urls_df, f"{tmp_path}/store", source)
    assert_rows(report_df, [(URL, "ok", 2, 2, *brute.digest(BODY))])
    assert offsets(host)[-1] == 700


@pytest.mark.parametrize(("withheld", "downloads"), [((), 0), (("Content-MD5",), 1)])
def test_describe_downloads_file_only_if_checksum_header_is_missing(
    spark, host, tmp_path, withheld, downloads
):
    host.withheld_headers = withheld
    urls_df = spark.createDataFrame(
        [(URL,), (f"{URL}.gone",), ("ftp://h/a.csv",)], "url string"
    )
    metadata_df = describe(
        urls_df, NetworkSource(connections=1, opener=host), f"{tmp_path}/out"
    ).drop("url", "error")
    assert_rows(metadata_df, [("ok", *brute.digest(BODY)), ("not_found", None, None)])
    assert len(host.downloads()) == downloads
