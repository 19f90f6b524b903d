"""Test backoff and retries for downloads from overloaded hosts. All hosts are stubs."""

from email.utils import formatdate
from urllib.error import HTTPError
from urllib.request import Request

import pytest

from obsgrid.plans import acquisition
from obsgrid.sources import overload
from obsgrid.sources.downloads import NetworkSource, download
from tests.builders import unzip
from tests.compare import assert_rows
from tests.stub_host import StubHost

INDEX_URL = "https://host.example/2002/"
URL = f"{INDEX_URL}a.csv"


class FlakyHostWithClock:
    """Fake host that raises the HTTP errors in `faults` before succeeding, with a clock only `sleep` advances."""

    def __init__(self) -> None:
        self.now, self.faults, self.asked_at = 0.0, [], []

    def monotonic(self) -> float:
        return self.now

    time = monotonic

    def sleep(self, seconds: float) -> None:
        self.now += seconds

    def open(self, request: Request) -> str:
        self.asked_at.append(self.now)
        if self.faults:
            code, headers = self.faults.pop(0)
            raise HTTPError(request.full_url, code, "Not now", headers, None)
        return "answer"


@pytest.fixture
def script(monkeypatch) -> FlakyHostWithClock:
    monkeypatch.setattr(overload, "time", clock := FlakyHostWithClock())
    return clock


@pytest.mark.parametrize(
    ("retry_after", "asked_at"),
    [
        ("3", [0, 3, 6, 10]),
        (formatdate(20, usegmt=True), [0, 20, 22, 26]),
        *(
            (invalid, [0, 1, 3, 7])
            for invalid in ("", "soon", "-5", "Fri, 31 Dec 99999 23:59:59 GMT")
        ),
    ],
)
def test_backoff_is_exponential_and_respects_retry_after(script, retry_after, asked_at):
    script.faults = [(code, {"Retry-After": retry_after}) for code in (429, 503, 429)]
    assert overload.RetryingOpener(script.open, patience=64)(Request(URL)) == "answer"
    assert script.asked_at == asked_at


@pytest.mark.parametrize("code", [403, 404, 500])
def test_non_overload_errors_are_not_retried(script, code):
    script.faults = [(code, {"Retry-After": "3"})]
    with pytest.raises(HTTPError):
        overload.RetryingOpener(script.open, patience=64)(Request(URL))
    assert (script.asked_at, script.now) == ([0], 0)


def test_exhausting_retries_on_one_url_does_not_fail_next_url(script):
    script.faults, open_url = [(503, {})] * 7, overload.RetryingOpener(
        script.open, patience=64
    )
    with pytest.raises(HTTPError):
        open_url(Request(URL))
    assert open_url(Request(f"{INDEX_URL}b.csv")) == "answer"
    assert script.asked_at == [0, 1, 3, 7, 15, 31, 63, 95]


def test_long_retry_after_is_respected_without_blocking_other_hosts(script):
    script.faults, open_url = [(429, {"Retry-After": "3600"})], overload.RetryingOpener(
        script.open, patience=64
    )
    for url in (URL, "https://HOST.example/b.csv"):
        with pytest.raises(OSError):
            open_url(Request(url))
    assert open_url(Request("https://other.example/a.csv")) == "answer"
    script.sleep(3_590)
    assert open_url(Request(URL)) == "answer"
    assert script.asked_at == [0, 0, 3_600]


def test_download_retries_overload_errors_within_first_attempt(spark, tmp_path):
    host = StubHost({URL: b"body"}, tmp_path / "log", faults=(429, 503, 429))
    urls_df = spark.createDataFrame([(URL,)], "url string")
    download(
        urls_df, NetworkSource(1, opener=host, patience_seconds=3), f"{tmp_path}/out"
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select("attempt", "content"),
        [(1, b"body")],
    )


def test_backfill_rerun_retries_file_after_server_error(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(INDEX_URL, 2002, "<a href=a.csv>")], "url string, data_year int, html string"
    )
    source = NetworkSource(
        1, opener=StubHost({URL: b"body"}, tmp_path / "log", faults=(502, 500))
    )
    for members, is_complete in (({}, False), ({"a.csv": b"body"}, True)):
        acquisition.publish_years(pages_df, f"{tmp_path}/out", source)
        assert (
            acquisition.read_published_pages(spark, f"{tmp_path}/out")
            .first()
            .is_complete
            == is_complete
        )
        assert [unzip(path) for path in tmp_path.rglob("*.zip")] == [members]
