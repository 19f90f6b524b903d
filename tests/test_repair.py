"""Test repairing landed archives from their sources. The truncated and outdated members are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from obsgrid import cli
from obsgrid.plans.repair import repair_archives
from obsgrid.sources.downloads import NetworkSource
from obsgrid.sources.repacking import repack
from tests import brute_force as brute
from tests.builders import make_zip
from tests.compare import assert_rows
from tests.stub_host import StubHost

BASE_URL = "https://host.example/2002"
SOURCES = {
    name: random.Random(name).randbytes(600)
    for name in ("same", "cut", "empty", "short", "long")
}
ENTRIES = [
    ("cut.csv", b"an earlier entry of that name"),
    ("notes/", b""),
    ("same.csv", SOURCES["same"]),
    ("cut.csv", SOURCES["cut"][:250]),
    ("empty.csv", b""),
    ("short.csv", b"outdated"),
    ("long.csv", SOURCES["long"] + b"withdrawn"),
    ("orphan.csv", b"alone"),
    ("notes/cut.csv", b"no data member"),
]


@pytest.fixture
def host(tmp_path) -> StubHost:
    files = {f"{BASE_URL}/{name}.csv": content for name, content in SOURCES.items()}
    return StubHost(
        files | {"https://a.example/2002/same.csv": b"a lesser URL"}, tmp_path / "log"
    )


@pytest.fixture
def repair(spark, host, tmp_path):
    def run(**archives: bytes):
        for name, content in archives.items():
            (tmp_path / "landing" / name).mkdir(parents=True)
            (tmp_path / "landing" / name / "2002.zip").write_bytes(content)
        urls = [*host.files, "https://z.example/2002/same.csv"]
        manifest_df = spark.createDataFrame(
            [(url, 2002) for url in urls], "url string, data_year int"
        )
        source = NetworkSource(connections=2, segment_bytes=256, opener=host)
        return repair_archives(
            f"{tmp_path}/landing", manifest_df, source, f"{tmp_path}/records"
        )

    return run


def get_modification_times(tmp_path) -> dict[str, int]:
    return {
        path.parent.name: path.stat().st_mtime_ns
        for path in tmp_path.glob("landing/*/*")
    }


def test_repair_fetches_only_missing_bytes_and_is_idempotent(
    spark, host, repair, tmp_path
):
    host.breaks_after = 500
    report_df = repair(
        stale=make_zip(*ENTRIES), fresh=make_zip(ENTRIES[2]), broken=b"not a zip"
    )
    outcomes = {
        "same": ("current", 0),
        "cut": ("completed", 350),
        "empty": ("completed", 600),
    }
    outcomes |= dict.fromkeys(["short", "long"], ("replaced", 600))
    expected = [
        (
            f"{name}.csv",
            f"{BASE_URL}/{name}.csv",
            *outcome,
            *brute.digest(SOURCES[name]),
            True,
        )
        for name, outcome in outcomes.items()
    ]
    expected.append((*expected[0][:-1], False))
    expected.append(("orphan.csv", None, "no_source", 0, *brute.digest(b"alone"), True))
    assert_rows(report_df.drop("archive_path"), expected)
    offsets = {
        "cut": [250],
        "empty": [0, 500],
        "long": [0, 500],
        "short": [0, 8, 500, 508],
    }
    assert sorted(host.downloads()) == [
        (f"{name}.csv", offset) for name in offsets for offset in offsets[name]
    ]

    repaired_entries = [
        *ENTRIES[:2],
        *((f"{name}.csv", body) for name, body in SOURCES.items()),
        *ENTRIES[-2:],
    ]
    assert (
        brute.entries((tmp_path / "landing/stale/2002.zip").read_bytes())
        == repaired_entries
    )
    assert spark.read.parquet(f"{tmp_path}/records/run=1/unreadable").count() == 1

    mtimes = get_modification_times(tmp_path)
    downloads = host.downloads()
    assert mtimes["fresh"] <= mtimes["broken"] < mtimes["stale"]
    rerun_counts_df = repair().groupBy("outcome", "republished").count()
    assert_rows(rerun_counts_df, [("current", False, 6), ("no_source", False, 1)])
    assert (get_modification_times(tmp_path), host.downloads()) == (mtimes, downloads)


def test_unreachable_source_or_checksum_mismatch_does_not_block_other_repairs(
    host, repair, tmp_path
):
    host.down, host.claimed = (f"{BASE_URL}/same.csv",), {
        f"{BASE_URL}/short.csv": b"other bytes"
    }
    entries = [ENTRIES[2], ENTRIES[3], ENTRIES[5]]
    report_df = repair(only=make_zip(*entries)).select(
        "member", "outcome", "byte_count"
    )
    expected = [
        ("same.csv", "failed", 600),
        ("cut.csv", "completed", 600),
        ("short.csv", "failed", 8),
    ]
    assert_rows(report_df, expected)
    entries[1] = ("cut.csv", SOURCES["cut"])
    assert brute.entries((tmp_path / "landing/only/2002.zip").read_bytes()) == entries


def test_cli_repairs_from_file_urls_without_ranges_or_checksums(
    spark, tmp_path, capsys
):
    source_path = tmp_path / "a.csv"
    content = random.Random(2).randbytes(20 << 20)
    source_path.write_bytes(content)
    (tmp_path / "2002.zip").write_bytes(make_zip(("a.csv", content[:1_000])))
    pq.write_table(
        pa.table({"url": [source_path.as_uri()], "data_year": [2002]}),
        tmp_path / "manifest",
    )
    paths = [f"{tmp_path}/{name}" for name in ("*.zip", "manifest", "records")]
    assert (
        cli.main(["repair", *paths, "--allow-scheme", "file", "--connections", "1"])
        == 0
    )
    assert capsys.readouterr().out == "completed: 1 members\n"
    assert brute.entries((tmp_path / "2002.zip").read_bytes()) == [("a.csv", content)]


def test_repack_is_idempotent_and_does_not_corrupt_modified_archives(spark, tmp_path):
    zips = {
        "cut": ("a.csv", b"head"),
        "other": ("a.csv", b"HEAD"),
        "renamed": ("b.csv", b"head"),
    }
    for name, entry in zips.items():
        (tmp_path / name).write_bytes(make_zip(entry))
    patch = ("a.csv", 4, b"tail", None, 4, brute.digest(b"headtail")[1])
    patches_df = spark.createDataFrame(
        [(f"file:{tmp_path}/{name}", 0, *patch) for name in [*zips, "gone"]],
        "archive_path string, entry_no long, member string, start long, content binary, stored_at string, "
        "byte_count long, source_md5 string",
    )
    for _ in range(2):
        assert_rows(
            repack(patches_df).filter("error is null"), [(f"file:{tmp_path}/cut", None)]
        )
        actual = {
            path.name: brute.entries(path.read_bytes()) for path in tmp_path.iterdir()
        }
        assert actual == {name: [entry] for name, entry in zips.items()} | {
            "cut": [("a.csv", b"headtail")]
        }
