"""Readers that load input tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oncostage import schemas
from oncostage.sources.catalog import CatalogTable
from oncostage.sources.published import Table
from oncostage.vocabulary import Vocabulary

CATALOG_PREFIX = "table:"


def read_table(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema` from Parquet files, a published table or a catalog table (`table:<name>`).

    The catalog form also supports databases, through a JDBC catalog or a JDBC-backed view.
    """
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(source.removeprefix(CATALOG_PREFIX))
        return df.select(*(df[field.name].cast(field.dataType) for field in schema))
    table = Table(spark, source)
    return (
        table.read().to(schema)
        if table.as_input()
        else spark.read.schema(schema).parquet(source)
    )


def open_target(spark: SparkSession, target: str, seed: str | None = None) -> Table:
    """Open a target directory or catalog table (`table:<name>`), initialized from `seed` if it doesn't exist."""
    if not target.startswith(CATALOG_PREFIX):
        return Table(spark, target, seed)
    table = CatalogTable(spark, target.removeprefix(CATALOG_PREFIX))
    if seed and not table.exists():
        table.replace(spark.read.parquet(seed))
    return table


def read_diagnoses(spark: SparkSession, source: str) -> DataFrame:
    """Read the eleven columns of the diagnosis registry."""
    return read_table(spark, source, schemas.DIAGNOSES)


def read_reports(spark: SparkSession, source: str) -> DataFrame:
    """Read the report archive. Text rules are expensive, so repartition if there are fewer partitions than cores."""
    reports = read_table(spark, source, schemas.REPORTS)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        reports.repartition(parallelism, "metadata_file")
        if reports.rdd.getNumPartitions() < parallelism
        else reports
    )


def read_vocabulary(spark: SparkSession, source: str) -> Vocabulary:
    """Load the vocabulary used by the text rules."""
    return Vocabulary.from_table(read_table(spark, source, schemas.CLINICAL_TERMS))


@dataclass(frozen=True)
class DataFolder:
    """A directory that stores each input table as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the Parquet path for `table_name`."""
        return f"{self.folder}/{table_name}.parquet"

    @cached_property
    def diagnoses(self) -> DataFrame:
        """The diagnosis registry."""
        return read_diagnoses(self.spark, self.path("diagnoses"))

    @cached_property
    def reports(self) -> DataFrame:
        """The report archive, partitioned for text processing."""
        return read_reports(self.spark, self.path("reports"))

    @cached_property
    def archive(self) -> DataFrame:
        """The report archive without repartitioning, for jobs that don't search the report text."""
        return read_table(self.spark, self.path("reports"), schemas.REPORTS)

    @cached_property
    def cohort_records(self) -> DataFrame:
        """The cohort list records."""
        return read_table(
            self.spark, self.path("cohort_records"), schemas.COHORT_RECORDS
        )

    @cached_property
    def result_rows(self) -> DataFrame:
        """The raw string rows of a previous results CSV."""
        return read_table(self.spark, self.path("result_rows"), schemas.RESULT_ROWS)

    @cached_property
    def stored_patients(self) -> DataFrame:
        """The 46 required columns of the patient table."""
        return read_table(
            self.spark, self.path("stored_patients"), schemas.PATIENT_TABLE
        )

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The vocabulary used by the text rules."""
        return read_vocabulary(self.spark, self.path("clinical_terms"))
