"""Landing zone for sidecars and PDFs, backed by either a directory of raw files or two Parquet tables."""

from __future__ import annotations

import math
import os
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, pandas_udf
from pyspark.sql.types import StructType

from oncostage import schemas
from oncostage.errors import InputError
from oncostage.functions.text import null_string
from oncostage.operators import landing
from oncostage.session import checkpoint, stored
from oncostage.sources.filesystem import SharedPath
from oncostage.sources.pdf_tools import installed_decoder
from oncostage.sources.pdfs import PdfDecoder, decode_pdfs, format_error
from oncostage.sources.published import VersionedOutput
from oncostage.sources.tables import read_table

SIDECAR_TABLE = "sidecar_files.parquet"
PDF_TABLE = "pdf_files.parquet"

FILES_PER_TASK = 500
NAMES_PER_BATCH = 10_000

_OPENED_FILE_SCHEMA = schemas.build_schema(
    content=schemas.BINARY, open_error=schemas.STRING
)


class LandingZone(ABC):
    """Base class for a source of sidecars and PDFs to ingest as reports."""

    def __init__(self, spark: SparkSession, folder: SharedPath) -> None:
        self.spark = spark
        self.folder = folder

    @property
    @abstractmethod
    def sidecar_files(self) -> DataFrame:
        """Candidate sidecar files, with `file_path`, `content` and `modified_at` columns."""

    @property
    @abstractmethod
    def pdf_files(self) -> DataFrame:
        """PDF files, with `file_path` and the columns required by `with_pages`."""

    @abstractmethod
    def with_pages(self, pdfs: DataFrame) -> DataFrame:
        """Add the `schemas.PDF_PAGES` columns and `ocr_error`. `pdfs` must have the `pdf_files` columns."""

    @abstractmethod
    def copy_files(self, file_paths: DataFrame, target: SharedPath) -> LandingZone:
        """Copy the files whose `file_path` is in `file_paths`, unchanged, to a new landing zone of the same type."""

    def sidecars(self) -> DataFrame:
        """Return the sidecars, decoded where possible. `open_error` is set for files that can't be opened."""
        return landing.decode_sidecar_files(
            self.sidecar_files.to(
                StructType([*schemas.FILE_LISTING, *_OPENED_FILE_SCHEMA])
            )
        )

    def require_decoder(self) -> None:
        """Raise if a PDF decoder is required but unavailable. Jobs call this before writing any output."""

    def has_sidecars(self) -> bool:
        """Return whether any top-level file has the sidecar suffix."""
        return not self.sidecar_files.where(
            landing.is_top_level(landing.SIDECAR_SUFFIX)
        ).isEmpty()

    def paired(self, valid_sidecars: DataFrame) -> DataFrame:
        """Join `valid_sidecars` to the pages of their PDFs. Only matched PDFs are decoded."""
        return self.with_pages(landing.attach_pdfs(valid_sidecars, self.pdf_files))

    def reports(self) -> DataFrame:
        """Build archive rows for all valid sidecars."""
        return landing.to_archive_rows(
            self.paired(landing.select_decoded_sidecars(self.sidecars()))
        )


class LandingTables(LandingZone):
    """A landing zone backed by two Parquet tables, with the PDF text already extracted per page."""

    @cached_property
    def sidecar_files(self) -> DataFrame:
        return read_table(
            self.spark, str(self.folder / SIDECAR_TABLE), schemas.SIDECAR_FILES
        )

    @cached_property
    def pdf_files(self) -> DataFrame:
        return read_table(self.spark, str(self.folder / PDF_TABLE), schemas.PDF_FILES)

    def with_pages(self, pdfs: DataFrame) -> DataFrame:
        return pdfs.withColumn("ocr_error", null_string())

    def copy_files(self, file_paths: DataFrame, target: SharedPath) -> LandingZone:
        for files, table_name in (
            (self.sidecar_files, SIDECAR_TABLE),
            (self.pdf_files, PDF_TABLE),
        ):
            files.join(file_paths, "file_path", "left_semi").write.parquet(
                str(target / table_name)
            )
        return LandingTables(self.spark, target)


class LandingFolder(LandingZone):
    """A landing zone backed by raw files. Only file names are shuffled; each task opens the files it needs.

    Spark's built-in file source is not used because it skips empty files and names starting with `_` or `.`.
    The directory is listed into a table on one executor unless a `manifest` (`file_path`, `modified_at`)
    is provided, which is recommended for very large directories in object storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: SharedPath,
        decoder: PdfDecoder | None,
        manifest: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self._decoder = decoder
        self._manifest = manifest
        self._files = _ExecutorFileAccess.at(folder)

    @cached_property
    def _listing(self) -> DataFrame:
        if self._manifest is not None:
            return self._manifest.to(schemas.FILE_LISTING)
        file_access = self._files
        listing_df = self.spark.range(1, numPartitions=1).mapInArrow(
            lambda _: file_access.listing(), schemas.FILE_LISTING
        )
        return stored(listing_df, "listing")

    @cached_property
    def _tasks(self) -> int:
        return max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(self._listing.count() / FILES_PER_TASK),
        )

    @cached_property
    def sidecar_files(self) -> DataFrame:
        file_access = self._files

        @pandas_udf(_OPENED_FILE_SCHEMA)
        def read_udf(file_names: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(
                map(file_access.try_read, file_names),
                columns=_OPENED_FILE_SCHEMA.names,
                dtype=object,
            )

        paths_df = self._listing.where(
            landing.is_top_level(landing.SIDECAR_SUFFIX)
        ).repartition(self._tasks)
        return checkpoint(
            paths_df.withColumn("_file", read_udf("file_path")).select(
                "file_path", "_file.*", "modified_at"
            )
        )

    @cached_property
    def pdf_files(self) -> DataFrame:
        return self._listing.where(landing.is_top_level(landing.PDF_SUFFIX)).withColumn(
            "_name", col("file_path")
        )

    def require_decoder(self) -> None:
        if self._decoder is None:
            raise InputError(
                f"the PDFs in {self.folder} need a decoder: install PyMuPDF or pypdf, or pass your own"
            )

    def with_pages(self, pdfs: DataFrame) -> DataFrame:
        self.require_decoder()
        return checkpoint(
            decode_pdfs(
                pdfs.repartition(self._tasks), self._decoder, "_name", self._files.read
            )
        )

    def copy_files(self, file_paths: DataFrame, target: SharedPath) -> LandingZone:
        source = self._files
        destination = _ExecutorFileAccess.at(target)

        def copy_partition(rows: Iterator[Row]) -> None:
            for row in rows:
                destination.write(row.file_path, source.read(row.file_path))

        destination.system.create_dir(destination.root)
        self._listing.join(file_paths, "file_path", "left_semi").repartition(
            self._tasks
        ).foreachPartition(copy_partition)
        return LandingFolder(self.spark, target, self._decoder)


def open_landing(
    spark: SparkSession,
    path: str,
    decoder: PdfDecoder | None = None,
    manifest: DataFrame | None = None,
) -> LandingZone:
    """Open the landing zone in a directory or published output, preferring its file tables over raw files.

    Raw PDFs are read with `decoder`, which defaults to the installed PDF library.
    """
    folder = VersionedOutput(spark, path).as_input() or SharedPath(spark, path)
    if not folder.is_folder():
        raise InputError(f"the folder {path} does not exist")
    if (folder / SIDECAR_TABLE).exists() or (folder / PDF_TABLE).exists():
        return LandingTables(spark, folder)
    return LandingFolder(spark, folder, decoder or installed_decoder(), manifest)


@dataclass(frozen=True)
class _ExecutorFileAccess:
    """PyArrow-based access to a directory's files from Python code running on executors."""

    system: pyarrow.fs.FileSystem
    root: str

    @classmethod
    def at(cls, folder: SharedPath) -> _ExecutorFileAccess:
        return cls(*pyarrow.fs.FileSystem.from_uri(folder.uri()))

    def listing(self) -> Iterator[pa.RecordBatch]:
        entries = self._entries()
        while batch := list(islice(entries, NAMES_PER_BATCH)):
            modified_times = pa.array(
                [mtime_ns // 1_000 for _, mtime_ns in batch], pa.timestamp("us")
            )
            yield pa.record_batch(
                {
                    "file_path": [name for name, _ in batch],
                    "modified_at": modified_times,
                }
            )

    def _entries(self) -> Iterator[tuple[str, int]]:
        """Yield `(name, mtime_ns)` per file. Only locally mounted directories can be listed lazily."""
        if isinstance(self.system, pyarrow.fs.LocalFileSystem):
            with os.scandir(self.root) as entries:
                yield from (
                    (entry.name, entry.stat().st_mtime_ns)
                    for entry in entries
                    if entry.is_file()
                )
        else:
            entries = self.system.get_file_info(pyarrow.fs.FileSelector(self.root))
            yield from (
                (entry.base_name, entry.mtime_ns) for entry in entries if entry.is_file
            )

    def read(self, name: str) -> bytes:
        with self.system.open_input_stream(
            f"{self.root}/{name}", compression=None
        ) as stream:
            return stream.read()

    def try_read(self, name: str) -> tuple[bytes | None, str | None]:
        """Return `(content, error)`, catching not-found and permission errors. Others propagate so Spark retries."""
        try:
            return self.read(name), None
        except (FileNotFoundError, PermissionError) as error:
            return None, format_error(error)

    def write(self, name: str, content: bytes) -> None:
        with self.system.open_output_stream(
            f"{self.root}/{name}", compression=None
        ) as stream:
            stream.write(content)
