"""Versioned tables with atomic commits. Only one writer at a time is supported.

Each write is staged in a new folder, `<table>/versions/write=<id>/<partition>=<value>`, that is not yet visible
to readers. A commit then replaces the manifest, `<table>/current.json`, which lists the active folders, so a
crash at any point leaves the previous state readable. Nothing is deleted; `superseded` lists what can be removed.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from obsgrid.sources import storage
from obsgrid.sources.tables import read_partitions


def parse_partition_values(folder: str) -> tuple[str, ...]:
    """Parse the partition values, as strings, from the path of a versioned table folder."""
    return tuple(
        unquote(component.partition("=")[2]) for component in folder.split("/")[1:]
    )


class VersionedTable:
    """A table at `path`, partitioned by non-null columns. Folder paths are relative to `versions`."""

    def __init__(self, spark: SparkSession, path: str, *partition_by: str) -> None:
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.partition_by = partition_by
        self._root, self._pointer = f"{self.path}/versions", f"{self.path}/current.json"

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return storage.exists(self.spark, self._pointer)

    def state(self) -> dict[str, list[str]]:
        """Return the manifest: the active `folders` and the IDs of the inputs already `applied`."""
        if self.exists():
            return json.loads(storage.read_text(self.spark, self._pointer))
        return {"folders": [], "applied": []}

    def has(self, input_id: str) -> bool:
        """Return whether the given input has already been applied."""
        return input_id in self.state()["applied"]

    def folders(self, touched_by: DataFrame | None = None) -> list[str]:
        """Return the active folders, optionally pruned to the partitions present in `touched_by`."""
        active_folders = self.state()["folders"]
        if touched_by is None or not active_folders:
            return active_folders
        partitions_df = touched_by.select(
            *(col(name).cast("string") for name in self.partition_by)
        ).distinct()
        affected_partitions = set(map(tuple, partitions_df.collect()))
        return [
            folder
            for folder in active_folders
            if parse_partition_values(folder) in affected_partitions
        ]

    def locations(self, folders: Iterable[str]) -> list[str]:
        """Return the full paths of the given folders."""
        return [f"{self._root}/{folder}" for folder in folders]

    def files(self, folders: Sequence[str]) -> dict[str, int]:
        """Return the size of each Parquet file in the folders, keyed by a relative path that `read` accepts."""
        return {
            f"{folder}/{name}": size
            for folder, location in zip(folders, self.locations(folders))
            for name, size in storage.get_parquet_file_sizes(
                self.spark, location
            ).items()
        }

    def read(
        self, schema: StructType | str, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given folders with `schema`. Defaults to the current snapshot, empty before the first commit."""
        return read_partitions(
            self.spark,
            self._root,
            self.folders() if folders is None else folders,
            schema,
        )

    def new_write(self) -> str:
        """Return a unique staging path for a new write."""
        return f"{self._root}/write=w{uuid.uuid4().hex}"

    def written(self, staging_path: str) -> list[str]:
        """List the partition folders written under a staging path."""
        pattern = "/".join([staging_path, *(f"{name}=*" for name in self.partition_by)])
        return [
            path.removeprefix(f"{self._root}/")
            for path in storage.glob_paths(self.spark, pattern)
        ]

    def write(self, df: DataFrame, **options: object) -> list[str]:
        """Stage `df` as Parquet and return the new folders, which become visible only once committed."""
        staging_path = self.new_write()
        df.write.options(**options).parquet(
            staging_path, partitionBy=list(self.partition_by)
        )
        return self.written(staging_path)

    def replace_partitions(self, added: Sequence[str]) -> None:
        """Commit the added folders, replacing all that share a value of the first partition column."""
        partition_values = {parse_partition_values(folder)[0] for folder in added}
        self.commit(
            added,
            [
                folder
                for folder in self.folders()
                if parse_partition_values(folder)[0] in partition_values
            ],
        )

    def commit(
        self,
        added: Sequence[str],
        removed: Sequence[str] = (),
        applied: Sequence[str] = (),
    ) -> None:
        """Atomically add and remove folders in the manifest, and record the IDs of the applied inputs."""
        manifest = self.state()
        removed_folders = set(removed)
        folders = [
            *(
                folder
                for folder in manifest["folders"]
                if folder not in removed_folders
            ),
            *added,
        ]
        new_manifest = {"folders": folders, "applied": [*manifest["applied"], *applied]}
        storage.replace_text(self.spark, self._pointer, json.dumps(new_manifest))

    def superseded(self) -> list[str]:
        """Return the full paths of unreferenced folders, which can be deleted while no job is using the table."""
        return self.locations(
            set(self.written(f"{self._root}/write=*")) - set(self.folders())
        )
