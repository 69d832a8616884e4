"""Output tables registered in the session catalog so that SQL clients can query them by name."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from oncostage.errors import TargetError
from oncostage.sources.filesystem import SharedPath
from oncostage.sources.published import Table, with_stored_columns


class CatalogTable(Table):
    """A versioned table registered in the catalog as `name` or `schema.name`.

    Each write creates a self-contained Parquet version in `folder`, by default under the warehouse directory.
    The table location is updated only after the write completes, so a failed write leaves the old table readable.
    On a schema change, the table is swapped by renaming and the old one stays registered as `<name>_replaced_<id>`.
    """

    def __init__(
        self, spark: SparkSession, name: str, folder: str | None = None
    ) -> None:
        if not re.fullmatch(r"(?:\w+\.)?\w+", name, re.ASCII):
            raise TargetError(f"{name!r} is not of the form name or schema.name")
        super().__init__(
            spark,
            folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}.versions",
        )
        self.name = name

    def __str__(self) -> str:
        return self.name

    def locations(self) -> list[str]:
        return [self._details()["Location"]] if self.exists() else []

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        if not self.exists():
            raise TargetError(f"there is no table named {self.name}")
        return self.spark.table(self.name)

    def merge(
        self,
        df: DataFrame,
        key: str,
        *,
        keep_files: bool = False,
        keys: DataFrame | None = None,
    ) -> bool:
        return super().merge(df, key, keep_files=False, keys=keys)

    def append_changes(self, df: DataFrame, key: str) -> DataFrame:
        """Upsert `df` immediately, since plain SQL clients can't merge on read, and return it unchanged."""
        self.merge(
            with_stored_columns(df, self.read(), key) if self.exists() else df, key
        )
        return df

    @contextmanager
    def new_version(self) -> Iterator[SharedPath]:
        if self.exists():
            details = self._details()
            has_flat_layout = details.keys().isdisjoint(
                ["# Partition Information", "Num Buckets"]
            )
            if details.get("Provider", "").lower() != "parquet" or not has_flat_layout:
                raise TargetError(
                    f"{self.name} must be a Parquet table without partitions or buckets"
                )
        with super().new_version() as folder:
            yield folder
            self._point_at(str(folder))

    def _point_at(self, folder: str) -> None:
        spark = self.spark
        version_df = self.spark.read.parquet(folder)
        if not self.exists():
            if schema_name := self.name.rpartition(".")[0]:
                spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema_name}")
            spark.catalog.createTable(self.name, folder, "parquet", version_df.schema)
        elif self.read().dtypes == version_df.dtypes:
            escaped_path = folder.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{escaped_path}'")
        else:
            temp_table, backup_table = (
                f"{self.name}_{suffix}_{uuid.uuid4().hex[:8]}"
                for suffix in ("incoming", "replaced")
            )
            spark.catalog.createTable(temp_table, folder, "parquet", version_df.schema)
            spark.sql(f"ALTER TABLE {self.name} RENAME TO {backup_table}")
            try:
                spark.sql(f"ALTER TABLE {temp_table} RENAME TO {self.name}")
            except BaseException:
                spark.sql(f"ALTER TABLE {backup_table} RENAME TO {self.name}")
                raise

    def _details(self) -> dict[str, str]:
        metadata_rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return {row.col_name: row.data_type for row in metadata_rows}
