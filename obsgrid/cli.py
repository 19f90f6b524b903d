"""Command-line interface: `python -m obsgrid <job> ...`."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from obsgrid.functions.fields import select_measures
from obsgrid.operators.manifest import (
    DEFAULT_FILE_COUNT,
    DEFAULT_YEAR,
    FIRST_YEAR,
    LAST_YEAR,
)
from obsgrid.plans import (
    acquisition,
    analysis,
    cleaning,
    compaction,
    products,
    publishing,
    release,
    repair,
    tiles,
)
from obsgrid.schema import DEFAULT_REQUEST
from obsgrid.session import build_session
from obsgrid.sources.downloads import OK, WEB_SCHEMES, NetworkSource
from obsgrid.streaming import cycle, landing, upkeep

_ANALYSES = {
    "analyse": (
        analysis.analyse_archives,
        "zip archives to readings, series and map layers",
    ),
    "readings": (
        analysis.store_histories_from_files,
        "CSV files to each location's raw readings",
    ),
    "series": (
        analysis.store_series_from_files,
        "CSV files to each location's monthly means",
    ),
    "layers": (
        analysis.store_layers_from_series,
        "the output of 'series' to one map layer per measure",
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    return args.run(spark, args)


def _run_acquire(spark: SparkSession, args: argparse.Namespace) -> int:
    report = acquisition.acquire_year(
        spark,
        args.base_url,
        args.output,
        args.year,
        args.num_files,
        _build_network(args),
        args.seed,
    ).first()
    if report.status != OK:
        print(f"nothing published: {report.status}", file=sys.stderr)
        return 1
    print(
        f"{report.archive_path}: {report.files_archived} of {report.files_picked} drawn files"
    )
    return 0


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    base_urls_df = spark.createDataFrame(
        [(url,) for url in args.base_url], "base_url string"
    )
    years = range(args.first_year, args.last_year + 1)
    source = _build_network(args)
    report_df = analysis.backfill_hosts(
        base_urls_df, years, args.output, source, args.fields
    )
    published_count = report_df.filter("status = 'published'").count()
    print(f"{args.output}: {published_count} of {report_df.count()} years published")
    return 0 if published_count else 1


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> int:
    manifest_df = spark.read.parquet(args.manifest)
    report_df = repair.repair_archives(
        args.archives, manifest_df, _build_network(args), args.records
    )
    outcome_counts = dict(report_df.groupBy("outcome").count().collect())
    for outcome, member_count in sorted(outcome_counts.items()):
        print(f"{outcome}: {member_count} members")
    return int(repair.FAILED in outcome_counts)


def _run_clean(spark: SparkSession, args: argparse.Namespace) -> int:
    report_df = cleaning.clean_temperatures(spark.read.parquet(args.input), args.output)
    print(f"{args.output}: {report_df.count()} location-months")
    return 0


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> int:
    for row in compaction.compact_readings(spark, args.table).collect():
        print(f"{row.data_year}: {row.files_before} files, now {row.files_after}")
    return 0


def _run_fold(spark: SparkSession, args: argparse.Namespace) -> int:
    for table, batch_count in upkeep.compact_results(spark, args.output).items():
        print(f"{table}: {batch_count} batches folded")
    return 0


def _run_analyse(spark: SparkSession, args: argparse.Namespace) -> int:
    job, _ = _ANALYSES[args.job]
    options = {"strict": args.strict} if "strict" in args else {}
    try:
        result_df = job(spark, args.input, args.output, args.fields, **options)
    except ValueError as error:
        print(error, file=sys.stderr)
        return 1
    print(f"{args.output}: {result_df.count()} rows")
    return 0


def _run_draw(spark: SparkSession, args: argparse.Namespace) -> int:
    land_df = spark.read.parquet(args.land) if args.land else None
    layers_df = spark.read.parquet(args.layers)
    images_df = products.render_maps(layers_df, args.output, land_df, args.zoom)
    print(f"{args.output}: {images_df.count()} images")
    return 0


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> int:
    job = publishing.apply_editions if args.reissues else publishing.publish_by_year
    job(spark.read.parquet(args.input), args.output)
    return 0


def _run_release(spark: SparkSession, args: argparse.Namespace) -> int:
    manifest_df = release.release(spark, args.input, args.output, args.fields)
    print(f"{args.output}: {manifest_df.count()} files")
    return 0


def _run_verify(spark: SparkSession, args: argparse.Namespace) -> int:
    problems_df = release.verify_release(spark, args.release)
    for file, problem in problems_df.toLocalIterator():
        print(f"{problem}: {file}")
    return int(not problems_df.isEmpty())


def _run_tiles(spark: SparkSession, args: argparse.Namespace) -> int:
    raw_df = spark.read.parquet(args.input)
    zoom_levels = range(args.min_zoom, args.max_zoom + 1)
    print(tiles.publish_tiles(raw_df, args.output, args.fields, zoom_levels))
    return 0


def _run_trends(spark: SparkSession, args: argparse.Namespace) -> int:
    raw_df = spark.read.parquet(args.input)
    trends_df = products.store_trend_maps(raw_df, args.output, args.fields)
    print(f"{args.output}: {trends_df.count()} trends")
    return 0


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> int:
    archives_df = landing.watch_archives(spark, args.input)
    trigger = landing.UNTIL_DRAINED if args.once else landing.EVERY_MINUTE
    cycle.start_incremental_analysis(
        archives_df, args.output, args.fields, trigger
    ).awaitTermination()
    return 0


def _build_network(args: argparse.Namespace) -> NetworkSource:
    return NetworkSource(
        args.connections, args.per_host, schemes=(*WEB_SCHEMES, *args.allow_scheme)
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _validate_field_request(text: str) -> str:
    try:
        select_measures(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="obsgrid")
    parser.add_argument(
        "--master", help="Spark master; by default that of the Spark configuration"
    )
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    network_parser = argparse.ArgumentParser(add_help=False)
    network_parser.add_argument(
        "--connections", type=int, default=NetworkSource.connections
    )
    network_parser.add_argument(
        "--per-host",
        type=int,
        default=NetworkSource.per_host,
        help="connections to any one host",
    )
    network_parser.add_argument(
        "--allow-scheme", action="append", default=[], help="besides http(s)"
    )

    acquire_parser = subparsers.add_parser(
        "acquire",
        parents=[network_parser],
        help="draw files of a year and publish a zip",
    )
    acquire_parser.add_argument(
        "base_url", help="the folder above the years on the host"
    )
    acquire_parser.add_argument("output")
    acquire_parser.add_argument("--year", type=int, default=DEFAULT_YEAR)
    acquire_parser.add_argument("--num-files", type=int, default=DEFAULT_FILE_COUNT)
    acquire_parser.add_argument("--seed", type=int, default=0)
    acquire_parser.set_defaults(run=_run_acquire)

    backfill_parser = subparsers.add_parser(
        "backfill",
        parents=[network_parser],
        help="publish and analyse all years of hosts",
    )
    backfill_parser.add_argument(
        "base_url", nargs="+", help="the folder above the years on each host"
    )
    backfill_parser.add_argument("output")
    backfill_parser.add_argument("--first-year", type=int, default=FIRST_YEAR)
    backfill_parser.add_argument("--last-year", type=int, default=LAST_YEAR)
    backfill_parser.add_argument(
        "--fields", type=_validate_field_request, default=DEFAULT_REQUEST
    )
    backfill_parser.set_defaults(run=_run_backfill)

    repair_parser = subparsers.add_parser(
        "repair",
        parents=[network_parser],
        help="bring landed zips up to date from the hosts",
    )
    repair_parser.add_argument(
        "archives", help="the folder of the zips, which are replaced in place"
    )
    repair_parser.add_argument(
        "manifest",
        help="a Parquet table with the url and data_year of the hosts' files",
    )
    repair_parser.add_argument("records", help="the folder for downloads and reports")
    repair_parser.set_defaults(run=_run_repair)

    clean_parser = subparsers.add_parser(
        "clean", help="raw rows to checked temperatures, series and a map"
    )
    clean_parser.add_argument("input", help="a Parquet table of raw rows")
    clean_parser.add_argument("output")
    clean_parser.set_defaults(run=_run_clean)

    compact_parser = subparsers.add_parser(
        "compact", help="turn a table's many small files into few"
    )
    compact_parser.add_argument(
        "table", help="a table that deliveries were appended to"
    )
    compact_parser.set_defaults(run=_run_compact)

    fold_parser = subparsers.add_parser(
        "fold", help="compact the batches that a standing job has stored"
    )
    fold_parser.add_argument("output", help="the output folder of that job")
    fold_parser.set_defaults(run=_run_fold)

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("input")
    common_parser.add_argument("output")
    common_parser.add_argument(
        "--fields", type=_validate_field_request, default=DEFAULT_REQUEST
    )
    for name, (_, help_text) in _ANALYSES.items():
        subparsers.add_parser(
            name, parents=[common_parser], help=help_text
        ).set_defaults(run=_run_analyse)
    subparsers.choices["series"].add_argument(
        "--strict", action="store_true", help="fail on a bad date"
    )

    draw_parser = subparsers.add_parser(
        "draw", help="the layers of 'analyse' or 'watch' to PNG images"
    )
    draw_parser.add_argument("layers")
    draw_parser.add_argument("output")
    draw_parser.add_argument(
        "--land", help="a Parquet table of outlines to draw under the markers"
    )
    draw_parser.add_argument(
        "--zoom", type=int, default=1, help="images along each side of the world"
    )
    draw_parser.set_defaults(run=_run_draw)

    tiles_parser = subparsers.add_parser(
        "tiles",
        parents=[common_parser],
        help="a table of raw rows to tiles for a web map",
    )
    tiles_parser.add_argument("--min-zoom", type=int, default=tiles.ZOOMS[0])
    tiles_parser.add_argument("--max-zoom", type=int, default=tiles.ZOOMS[-1])
    tiles_parser.set_defaults(run=_run_tiles)

    trends_parser = subparsers.add_parser(
        "trends",
        parents=[common_parser],
        help="a table of raw rows to maps of yearly trends",
    )
    trends_parser.set_defaults(run=_run_trends)

    publish_parser = subparsers.add_parser(
        "publish", help="store raw rows by year, in place of their earlier years"
    )
    publish_parser.add_argument("input", help="a Parquet table of raw rows")
    publish_parser.add_argument("output")
    publish_parser.add_argument(
        "--reissues", action="store_true", help="replace only the rows' station-years"
    )
    publish_parser.set_defaults(run=_run_publish)

    release_parser = subparsers.add_parser(
        "release",
        parents=[common_parser],
        help="the output of 'publish' to plain files",
    )
    release_parser.set_defaults(run=_run_release)

    verify_parser = subparsers.add_parser(
        "verify", help="check a release against its manifest"
    )
    verify_parser.add_argument("release")
    verify_parser.set_defaults(run=_run_verify)

    watch_parser = subparsers.add_parser(
        "watch", parents=[common_parser], help="analyse archives as they land or change"
    )
    watch_parser.add_argument(
        "--once", action="store_true", help="stop when nothing is left to read"
    )
    watch_parser.set_defaults(run=_run_watch)
    return parser
