"""File and archive inventory: deduplication, sharding, auditing and reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    sha2,
    struct,
    when,
)

from obsgrid.functions.cells import coerce_numeric
from obsgrid.functions.geo import has_valid_coordinates
from obsgrid.functions.times import parse_timestamp
from obsgrid.functions.urls import url_file_name
from obsgrid.operators.joins import broadcast_if_small, null_safe_join
from obsgrid.operators.manifest import extract_file_urls
from obsgrid.operators.ordering import with_running_totals
from obsgrid.schema import IDENTITY_COLUMNS
from obsgrid.session import checkpoint
from obsgrid.sources.archives import (
    UnpackOptions,
    data_members,
    open_archives,
    scan_members,
)
from obsgrid.sources.pieces import is_first_chunk
from obsgrid.sources.station_files import FIRST_LINE, MALFORMED_LINE, READING

MAX_ARCHIVE_BYTES = 128 << 20


def deduplicate_file_names(files: DataFrame, archive_keys: Sequence[str]) -> DataFrame:
    """Deduplicate files by `file_name` within each archive, keeping the one with the greatest `url`."""
    deduplicated = files.groupBy(*archive_keys, "file_name").agg(
        F.max(struct("url", "byte_count")).alias("last")
    )
    return deduplicated.select(*archive_keys, "file_name", "last.*")


def assign_shards(
    files: DataFrame, keys: Sequence[str], max_bytes: int = MAX_ARCHIVE_BYTES
) -> DataFrame:
    """Assign each file a `shard`, numbered from 0 per key, targeting at most `max_bytes` per shard.

    The running total of `byte_count` is split at a fixed stride. The stride leaves headroom for a
    small file that crosses a shard boundary; a larger file gets its own shard.
    """
    headroom = max_bytes // 4
    stride = max_bytes - headroom
    is_small = col("byte_count") <= headroom
    weight = when(is_small, greatest("byte_count", lit(1))).otherwise(stride)
    weighted = files.withColumns({"_is_small": is_small, "_weight": weight})
    with_offsets = with_running_totals(
        weighted, keys, ["_is_small", "file_name"], "_weight"
    )
    return with_offsets.select(
        *files.columns, expr(f"int(before div {stride})").alias("shard")
    )


def audit_archives(archives: DataFrame) -> DataFrame:
    """Report whether each archive is readable, with data quality counts for its members and lines."""
    kind = col("kind")
    lat = coerce_numeric(col("latitude"))
    lon = coerce_numeric(col("longitude"))
    counts = {
        "data_members": count_if(col("member").isNotNull() & _is_first_row_of_file()),
        "good_members": count_if(kind == FIRST_LINE),
        "readings": count_if(kind == READING),
        "undated_readings": count_if(
            (kind == READING) & parse_timestamp(col("obs_date")).isNull()
        ),
        "malformed_lines": count_if(kind == MALFORMED_LINE),
        "locations": count_distinct(
            when(has_valid_coordinates(lat, lon), struct(lat, lon))
        ),
    }
    is_readable = F.max("entries").isNotNull()
    lines = scan_members(
        open_archives(archives.select("archive_path", "content")), IDENTITY_COLUMNS
    )
    return lines.groupBy("archive_path").agg(
        is_readable.alias("readable"),
        F.max("entries").alias("entries"),
        *(when(is_readable, count).alias(name) for name, count in counts.items()),
    )


def get_latest_members(members: DataFrame) -> DataFrame:
    """Return the latest copy by `landed_at` per year and member name, with `copies` and `versions` counts.

    Versions are compared by `content_md5`, so only the latest copies' contents need to be shuffled. `members` is read twice.
    """
    latest = (
        members.filter(is_first_chunk())
        .groupBy("data_year", "member")
        .agg(
            F.max(struct("landed_at", "archive_path"))["archive_path"].alias(
                "archive_path"
            ),
            F.count("*").alias("copies"),
            count_distinct("byte_count", "content_md5").alias("versions"),
        )
    )
    return null_safe_join(
        members, broadcast_if_small(latest), ["data_year", "member", "archive_path"]
    )


def reconcile_inventory(
    pages: DataFrame, files: DataFrame, archives: DataFrame
) -> DataFrame:
    """Report whether the archives hold the current content of each listed or hosted URL.

    Contents are compared by digest. Copies are aggregated before the join, so a file name
    shared by many hosts does not cause join fan-out.
    """
    digest = sha2("content", 256).alias("digest")
    member_keys = ["data_year", "member"]
    members = data_members(
        open_archives(
            archives.select("data_year", "content"), UnpackOptions(digest="sha256")
        )
    )
    versions = checkpoint(
        members.filter(is_first_chunk()).groupBy(*member_keys, "digest").count()
    )
    copy_counts = versions.groupBy(*member_keys).agg(F.sum("count").alias("copies"))
    hosted = (
        files.select(
            "url", "data_year", url_file_name(col("url")).alias("member"), digest
        )
        .join(broadcast_if_small(copy_counts), member_keys, "left")
        .join(versions, [*member_keys, "digest"], "left")
    )
    state = (
        when(col("digest").isNull(), "refused")
        .when(col("copies").isNull(), "not_archived")
        .when(col("count").isNotNull(), "current")
        .otherwise("outdated")
    )
    listed = (
        extract_file_urls(pages)
        .select("url")
        .distinct()
        .withColumn("listed", lit(True))
    )
    reconciled = listed.join(
        hosted.select("url", "copies", state.alias("state")), "url", "full"
    )
    return reconciled.fillna({"listed": False, "copies": 0, "state": "dead_link"})


def _is_first_row_of_file() -> Column:
    return coalesce("line_no", lit(1)) == 1
