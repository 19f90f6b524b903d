"""Write files that are too large for one task to sort and format, by writing parts and concatenating them."""

import shutil
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, lit, regexp_extract, substr

from obsgrid.sources.listing import list_files
from obsgrid.sources.storage import (
    Writer,
    open_in_task,
    scratch_folder,
    write_bytes,
    write_files,
)


def write_multipart_files(
    df: DataFrame,
    folder: str,
    write_part: Writer = write_bytes,
    head: bytes = b"",
    tail: bytes = b"",
) -> None:
    """Write one file per `target`, containing `head`, the binary `data` of its rows in `part` order, and `tail`.

    The parts are written in parallel. The final task for each file only concatenates their bytes.
    """

    def concat_parts(file: BinaryIO, records: Iterator[tuple]) -> None:
        file.write(head)
        for (path,) in records:
            with open_in_task(path) as part:
                shutil.copyfileobj(part, file, 8 << 20)
        file.write(tail)

    with scratch_folder(df.sparkSession, "parts") as staging_dir:
        part_name = format_string("%s/%012d.part", "target", "part").alias("target")
        write_files(df.select(part_name, "data"), staging_dir, ["data"], write_part)
        target = regexp_extract(
            substr("path", lit(len(staging_dir) + 2)), "^(.*)/", 1
        ).alias("target")
        parts = list_files(df.sparkSession, staging_dir, ".part").select(target, "path")
        write_files(parts, folder, ["path"], concat_parts)
