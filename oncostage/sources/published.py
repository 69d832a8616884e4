"""Atomic, versioned outputs on non-transactional file systems.

Each run writes a new directory (`v000001`, `v000002`, ...) under the target and then publishes it with
a marker file. Readers use the latest published version, so an interrupted run is never visible to them.
Nothing is ever overwritten or deleted. Concurrent writers to the same target are not supported.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import dropwhile, takewhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    input_file_name,
    lit,
    max_by,
    octet_length,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

from oncostage.errors import InputError, TargetError
from oncostage.session import checkpoint, create_empty_df
from oncostage.sources.filesystem import SharedPath

log = logging.getLogger(__name__)

# A merge broadcasts its keys up to this size to avoid shuffling the stored rows.
MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ROW = 64

MAX_PENDING_CHANGES = 50

_VERSION_DIGITS = 6
_PUBLISHED_MARKER = "_PUBLISHED"
_RETAINED_FILES_MANIFEST = "_KEPT_FILES"
_CHANGED_BY_MARKER = "_CHANGED_BY"
_NO_ROWS_MARKER = "_NO_ROWS"


class VersionedOutput:
    """A format-agnostic output published as versions under `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = SharedPath(spark, path)

    def __str__(self) -> str:
        return str(self.root)

    def versions(self) -> list[str]:
        """Return all version directory names, including unpublished ones, oldest first."""
        names = self.root.names("v" + "[0-9]" * _VERSION_DIGITS + "*")
        return sorted(
            (name for name in names if name[1:].isdigit()),
            key=lambda name: int(name[1:]),
        )

    def published(self) -> Iterator[SharedPath]:
        """Iterate over the published version directories, newest first."""
        folders = (self.root / name for name in reversed(self.versions()))
        return (folder for folder in folders if (folder / _PUBLISHED_MARKER).exists())

    def current(self) -> SharedPath | None:
        """Return the latest published version directory, or None if there is none."""
        return next(self.published(), None)

    def as_input(self) -> SharedPath | None:
        """Like `current`, for a path that may hold unversioned files. Raise if it has only unpublished versions."""
        folder = self.current()
        if folder is None and self.versions() and not self.root.names("*.*"):
            raise InputError(f"no run has finished writing {self.root}")
        return folder

    @contextmanager
    def new_version(self) -> Iterator[SharedPath]:
        """Yield a new version directory to write to, and publish it if the block succeeds."""
        if self.root.exists() and not self.root.is_folder():
            raise TargetError(
                f"{self.root} is a file; choose a folder as the target, with that file as its seed"
            )
        existing_versions = self.versions()
        version_name = f"v{int(existing_versions[-1][1:]) + 1 if existing_versions else 1:0{_VERSION_DIGITS}d}"
        yield self.root / version_name
        if set(self.versions()) - {version_name, *existing_versions}:
            raise TargetError(
                f"another run is writing {self.root}; this one was not published"
            )
        (self.root / version_name / _PUBLISHED_MARKER).create()
        log.info("published %s/%s", self.root, version_name)


class Table(VersionedOutput):
    """A versioned Parquet table.

    Until the first version is published, reads fall back to the Parquet files directly under `path`, then
    to those at `seed`. Neither is ever modified, so a seeded table is a zero-copy clone.
    """

    def __init__(self, spark: SparkSession, path: str, seed: str | None = None) -> None:
        super().__init__(spark, path)
        self._seed = seed

    def locations(self) -> list[str]:
        """Return the base snapshot's paths, excluding `pending_changes`. Empty if the table doesn't exist."""
        if folder := next(dropwhile(_is_incremental_version, self.published()), None):
            manifest = folder / _RETAINED_FILES_MANIFEST
            return [
                str(folder),
                *(manifest.read_text().splitlines() if manifest.exists() else ()),
            ]
        if self.root.names("*.parquet"):
            return [str(self.root / "*.parquet")]
        if self.root.names("*=*"):
            raise TargetError(
                f"{self.root} is a partitioned folder; choose another target, with it as the seed"
            )
        return [self._seed] if self._seed else []

    def pending_changes(self) -> list[SharedPath]:
        """Return the incremental versions from `append_changes` that are not yet compacted, newest first."""
        return list(takewhile(_is_incremental_version, self.published()))

    def _holds_changes_only(self) -> bool:
        """Return whether the base snapshot is the empty version written by `create_if_absent`."""
        folder = next(dropwhile(_is_incremental_version, self.published()), None)
        return folder is not None and (folder / _NO_ROWS_MARKER).exists()

    def exists(self) -> bool:
        """Return whether the table has a published version, unversioned files or a seed to read."""
        return bool(self.locations())

    def read(self, only: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
        """Read the current snapshot of the table. Later versions don't affect the result.

        `only` filters rows before pending changes are merged, and must keep or drop all rows of a key together.
        """
        if not (locations := self.locations()):
            raise TargetError(f"there is no table at {self.root}")
        base_df = only(self.spark.read.parquet(*locations))
        if not (folders := self.pending_changes()):
            return base_df
        key = (folders[0] / _CHANGED_BY_MARKER).read_text()
        changes_df = self.spark.read.parquet(*map(str, folders))
        version = regexp_extract("_metadata.file_path", r"/v([0-9]+)/[^/]+\z", 1).cast(
            "long"
        )
        latest_row = max_by(struct(*changes_df.columns), "_version").alias("row")
        latest_df = (
            only(changes_df.withColumn("_version", version))
            .groupBy(key)
            .agg(latest_row)
            .select("row.*")
        )
        if self._holds_changes_only() and latest_df.dtypes == base_df.dtypes:
            # The base snapshot is empty, so skip the anti join, which would scan the changes a second time.
            return latest_df
        unchanged_df = base_df.join(latest_df, key, "left_anti")
        return unchanged_df.unionByName(
            with_stored_columns(latest_df, base_df, key)
        ).select(*base_df.columns)

    def create_if_absent(self, schema: StructType) -> None:
        """Publish an empty table if the table doesn't exist."""
        if not self.exists():
            self.replace(create_empty_df(self.spark, schema))
            (self.current() / _NO_ROWS_MARKER).create()

    def replace(self, df: DataFrame) -> None:
        """Replace the table's data and schema with those of `df`."""
        with self.new_version() as folder:
            df.write.parquet(str(folder))

    def merge(
        self,
        updates: DataFrame,
        key: str,
        *,
        keep_files: bool = True,
        keys: DataFrame | None = None,
    ) -> bool:
        """Upsert `updates` by `key`. If `updates` is empty, write nothing and return False.

        `key` must be unique and non-null. With `keep_files`, only files containing a matched key are
        rewritten, and the new version lists the rest in a manifest. Otherwise the version is self-contained.
        `updates` is checkpointed unless its `keys` are provided as a DataFrame that is cheap to re-read.
        """
        if keys is None:
            keys = updates = checkpoint(updates)
        key_bytes = keys.agg(
            F.sum(octet_length(col(key).cast("string")) + _BYTES_PER_ROW)
        ).first()[0]
        if key_bytes is None:
            log.info("nothing to merge into %s", self)
            return False
        if not self.exists():
            self.replace(updates)
            return True
        keys = (
            broadcast(keys.select(key))
            if key_bytes <= MAX_BROADCAST_BYTES
            else keys.select(key)
        )
        stored_df = self.read()
        keep_files = keep_files and not self.pending_changes()
        with self.new_version() as folder:
            affected_df, retained_files = (
                _split_affected_files(stored_df, keys, key)
                if keep_files
                else (stored_df, [])
            )
            merged_df = affected_df.join(keys, key, "left_anti").unionByName(
                updates, allowMissingColumns=True
            )
            merged_df.select(*stored_df.columns).write.parquet(str(folder))
            if retained_files:
                (folder / _RETAINED_FILES_MANIFEST).create("\n".join(retained_files))
        return True

    def append_changes(self, updates: DataFrame, key: str) -> DataFrame:
        """Upsert `updates` by `key` without rewriting existing data. Omitted columns keep their stored values.

        This is merge-on-read: `updates` is published as an incremental version, and `read` takes the latest row
        per key. The table is compacted once there are more than `MAX_PENDING_CHANGES` such versions.
        Returns `updates` read back from storage so that callers can avoid recomputing it.
        """
        self.create_if_absent(updates.schema)
        with self.new_version() as folder:
            updates.write.parquet(str(folder))
            (folder / _CHANGED_BY_MARKER).create(key)
        if len(self.pending_changes()) > MAX_PENDING_CHANGES:
            self.compact()
        return self.spark.read.schema(updates.schema).parquet(str(folder))

    def compact(self) -> None:
        """Rewrite the table as one self-contained version, leaving all earlier versions unreferenced."""
        self.replace(self.read())

    def unused_versions(self) -> list[str]:
        """Return older version directories that the current snapshot doesn't reference and that can be deleted."""
        current_folder = self.current()
        if current_folder is None:
            return []
        folders = [str(self.root / name) for name in self.versions()]
        locations = [*self.locations(), *map(str, self.pending_changes())]
        parents = {location.rpartition("/")[0] or "." for location in locations}
        referenced_paths = {
            *locations,
            *(str(SharedPath(self.spark, parent)) for parent in parents),
        }
        return [
            folder
            for folder in folders[: folders.index(str(current_folder))]
            if folder not in referenced_paths
        ]


def with_stored_columns(
    updates: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Add the columns that exist only in `stored_df` to `updates`, using a left join on `key`."""
    missing_cols = [name for name in stored_df.columns if name not in updates.columns]
    return (
        updates.join(stored_df.select(key, *missing_cols), key, "left")
        if missing_cols
        else updates
    )


def _is_incremental_version(folder: SharedPath) -> bool:
    return (folder / _CHANGED_BY_MARKER).exists()


def _split_affected_files(
    stored_df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, list[str]]:
    """Return the rows of the files containing any of `keys`, and the paths of the unaffected files."""
    files = set(stored_df.inputFiles())
    reader = stored_df.sparkSession.read
    if (
        any("=" in file for file in files)
        and reader.parquet(unquote(min(files))).columns != stored_df.columns
    ):
        # Files in a partitioned directory don't store the partition columns, so all must be rewritten.
        return stored_df, []
    matched_df = stored_df.select(key, input_file_name().alias("file")).join(
        keys, key, "left_semi"
    )
    # Safe to collect: at most one path per table file, and the full listing is already in driver memory.
    affected = {row.file for row in matched_df.select("file").distinct().collect()}
    if not affected <= files:
        return stored_df, []
    affected_df = (
        reader.schema(stored_df.schema).parquet(*map(unquote, affected))
        if affected
        else stored_df.where(lit(False))
    )
    return affected_df, sorted(map(unquote, files - affected))
