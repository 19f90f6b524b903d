"""Sync landed archives with their source hosts, downloading as little as possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from obsgrid.functions.urls import url_file_name
from obsgrid.operators.joins import broadcast_if_small
from obsgrid.session import checkpoint
from obsgrid.sources.archives import list_members
from obsgrid.sources.downloads import (
    OK,
    UNREACHABLE,
    DownloadSource,
    describe,
    download,
)
from obsgrid.sources.listing import list_files
from obsgrid.sources.repacking import PATCH_COLUMNS, repack, filter_valid_patches
from obsgrid.sources.storage import get_next_run_number
from obsgrid.sources.tables import write_table

# Values of the `outcome` column: the repair result for each member.
NO_SOURCE = "no_source"
CURRENT = "current"
COMPLETED = "completed"
REPLACED = "replaced"
FAILED = "failed"

_MEMBER_KEY = ["archive_path", "entry_no"]
_MEMBER_NAME_KEY = ["data_year", "member"]


def repair_archives(
    folder: str,
    remote_files: DataFrame,
    download_source: DownloadSource,
    audit_path: str,
) -> DataFrame:
    """Sync each data member of the zips in a folder with its source, and return a report on every member.

    `remote_files` lists the `url` and `data_year` of the hosted files. A member's source is the lexicographically
    greatest served URL matching its name and its archive's year. It is current if size and checksum match. If it
    is shorter than its source, only the missing tail is fetched; unless the result matches the host's checksum,
    the member is downloaded in full. Only zips with a changed member are rewritten. A member whose source cannot
    be fetched is left unchanged and reported as failed, to be retried by the next run.

    `<audit_path>/run=<number>` stores the `unreadable` archives, the hosts' responses in `sources`, the partial
    and full downloads (including failures) in `ends` and `wholes`, and the `report` of members after the repair.
    """
    spark = remote_files.sparkSession
    run_path = f"{audit_path}/run={get_next_run_number(spark, audit_path)}"
    spool_path = f"{audit_path}/_bodies"
    listing = checkpoint(list_members(list_files(spark, folder, ".zip")))
    write_table(
        listing.dropna(subset="error").select("archive_path", "error"),
        f"{run_path}/unreadable",
    )
    members = checkpoint(
        _with_sources(
            listing.dropna(subset="member"),
            remote_files,
            download_source,
            f"{run_path}/sources",
        )
    )

    def fetch_patches(pending: DataFrame, offset: Column, table_name: str) -> DataFrame:
        """Download the pending members starting at byte `offset`, and return the valid patches."""
        pending = pending.select(
            *_MEMBER_KEY,
            "member",
            "source_md5",
            "url",
            offset.cast("long").alias("start"),
        )
        responses = download(
            pending,
            download_source,
            f"{run_path}/{table_name}",
            False,
            spool_path,
            col("start"),
        )
        patches = responses.filter(col("status") == OK).join(
            broadcast_if_small(pending), ["url", "start"]
        )
        return patches.join(
            broadcast_if_small(filter_valid_patches(patches)), _MEMBER_KEY
        ).select(*PATCH_COLUMNS)

    stale = members.filter(~_matches_source())
    tail_patches = fetch_patches(
        stale.filter(col("byte_count") < col("source_bytes")), col("byte_count"), "ends"
    )
    full_patches = fetch_patches(
        stale.join(tail_patches, _MEMBER_KEY, "left_anti"), lit(0), "wholes"
    )
    patches = tail_patches.withColumn("change", lit(COMPLETED)).union(
        full_patches.withColumn("change", lit(REPLACED))
    )

    repacked = write_table(repack(patches), f"{run_path}/repacked")
    republished = repacked.filter(col("error").isNull()).select("archive_path")
    changes = patches.join(republished, "archive_path").select(
        *_MEMBER_KEY, "change", "byte_count"
    )
    rewritten_archives = list_files(spark, folder, ".zip").join(
        republished.toDF("name"), "name", "left_semi"
    )
    return write_table(
        _build_repair_report(members, changes, list_members(rewritten_archives)),
        f"{run_path}/report",
    )


def _with_sources(
    members: DataFrame,
    remote_files: DataFrame,
    download_source: DownloadSource,
    path: str,
) -> DataFrame:
    """Add the `url`, `source_bytes` and `source_md5` of each member's source.

    An unreachable URL may still be the correct source, so there is no fallback to a lower-ranked URL.
    """
    remote_members = remote_files.select(
        "url", "data_year", url_file_name(col("url")).alias("member")
    )
    candidates = checkpoint(
        remote_members.join(
            members.select(*_MEMBER_NAME_KEY).distinct(), _MEMBER_NAME_KEY, "left_semi"
        )
    )
    responses = describe(candidates, download_source, path).filter(
        col("status").isin(OK, UNREACHABLE)
    )
    source = expr("struct(url, byte_count as source_bytes, content_md5 as source_md5)")
    selected_sources = (
        candidates.join(responses, "url")
        .groupBy(*_MEMBER_NAME_KEY)
        .agg(F.max(source).alias("source"))
    )
    return members.drop("error").join(
        broadcast_if_small(selected_sources.select(*_MEMBER_NAME_KEY, "source.*")),
        _MEMBER_NAME_KEY,
        "left",
    )


def _matches_source() -> Column:
    return (col("byte_count") == col("source_bytes")) & (
        col("content_md5") == col("source_md5")
    )


def _build_repair_report(
    members: DataFrame, changes: DataFrame, rewritten_members: DataFrame
) -> DataFrame:
    outcome = when(col("url").isNull(), NO_SOURCE).when(_matches_source(), CURRENT)
    updated_stats = rewritten_members.select(
        *_MEMBER_KEY, struct("byte_count", "content_md5").alias("now")
    )
    with_changes = members.join(
        changes.withColumnRenamed("byte_count", "new_bytes"), _MEMBER_KEY, "left"
    )
    return with_changes.join(updated_stats, _MEMBER_KEY, "left").select(
        "archive_path",
        "member",
        col("url").alias("source_url"),
        coalesce(outcome, "change", lit(FAILED)).alias("outcome"),
        coalesce("new_bytes", lit(0)).alias("new_bytes"),
        *(
            coalesce(f"now.{name}", name).alias(name)
            for name in ("byte_count", "content_md5")
        ),
        col("now").isNotNull().alias("republished"),
    )
