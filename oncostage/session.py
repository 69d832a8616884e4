"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from oncostage.errors import InputError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Static settings that can't be changed after Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streaming queries checkpoint in every micro-batch, so Spark must clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job generates more classes than the default codegen cache holds, and streaming reuses them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a call site for each rule expression takes as long as building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that only affect performance and memory use. Values set by the cluster or caller take precedence.
TUNING_SETTINGS = {
    # Report text compresses well and is expensive to search, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Whole-stage codegen over wide rows generates methods too large for the JIT compiler to optimize.
    "spark.sql.codegen.maxFields": "30",
    # Streaming state grows with the number of patients or files seen, so keep it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session tuned for this library, with `settings` as overrides. Any other session gives the same results."""
    builder = SparkSession.builder.appName("oncostage").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    for name, value in TUNING_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder until the program ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise InputError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="oncostage-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def spill(df: DataFrame, path: str) -> DataFrame:
    """Materialize `df` as Parquet at `path` and read it back, truncating lineage with accurate size statistics.

    A checkpoint inherits its plan's size estimate. In iterative joins that estimate compounds until
    planning takes longer than execution, so loops should use this instead of `checkpoint`.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as Parquet in a new work folder. Unlike a checkpoint, the result supports column pruning."""
    return spill(df, new_work_folder(df.sparkSession, purpose))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of `schema`."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
