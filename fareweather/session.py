"""Spark session helpers and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from fareweather.errors import MissingConfigError
from fareweather.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Applied whenever the library writes Parquet, including on externally created sessions.
WRITE_SETTINGS = {
    # INT96, the default, is slow to write and has no statistics for skipping row groups by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each task writes few source file or month partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow one sketch per zone or day without falling back to sort-based aggregation of trips.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Weather files are under 1 KB each, so pack many of them into each task.
    "spark.sql.files.openCostInBytes": "512k",
    # Tracking call sites costs several calls to the JVM for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Folders of the temporary tables written by ``materialize`` in the innermost ``passing_tables``.
_temp_table_folders: ContextVar[list[Folder]] = ContextVar("passing_tables")

_First = TypeVar("_First")
_Second = TypeVar("_Second")


def build_session(
    app_name: str = "fareweather",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on the tuning."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def object_store_settings(
    endpoint: str, path_style: bool = True, credentials_provider: str | None = None
) -> dict[str, str]:
    """Return session settings for ``s3a://`` paths on an S3-compatible store.

    This function never handles secrets. Credentials are resolved by Hadoop's provider chain or by
    the ``credentials_provider`` class.
    """
    settings = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
    }
    if credentials_provider:
        settings["spark.hadoop.fs.s3a.aws.credentials.provider"] = credentials_provider
    return settings


@contextmanager
def settings_changed(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Pin scan parallelism so that repeated scans of a DataFrame produce the same file splits.

    Spark sizes splits by the number of cores, which changes as executors are added or removed.
    """
    config_key = "spark.sql.leafNodeDefaultParallelism"
    parallelism = (
        spark.conf.get(config_key, None) or spark.sparkContext.defaultParallelism
    )
    with settings_changed(spark, {config_key: parallelism}):
        yield


def run_concurrently(
    spark: SparkSession, first: Callable[[], _First], second: Callable[[], _Second]
) -> tuple[_First, _Second]:
    """Run two independent steps concurrently to make use of idle cores.

    Both steps finish before any exception propagates. The write settings are applied around both,
    because the first step to finish would otherwise reset them while the other is still running.
    """
    with settings_changed(spark, WRITE_SETTINGS), ThreadPoolExecutor(1) as pool:
        future = pool.submit(second)
        return first(), future.result()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job.

    The estimate is based on input file sizes and does not account for filters or aggregations.
    """
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, which is accessible to all executors."""
    return f"{_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def local_temp_folder() -> str:
    """Return a local temporary folder that is deleted on process exit. For local mode only."""
    return _temporary_folder().name


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read it back.

    The result survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, purpose)
    with settings_changed(spark, WRITE_SETTINGS):
        rows.write.parquet(folder)
    if (temp_folders := _temp_table_folders.get(None)) is not None:
        temp_folders.append(Folder(spark, folder))
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def passing_tables() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Track the temporary tables that ``materialize`` writes in the block and delete them on exit.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    temp_folders: list[Folder] = []
    outer_context = copy_context()
    token = _temp_table_folders.set(temp_folders)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _temp_table_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` in the shared folder to truncate its lineage in iterative jobs."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_shared_folder(spark))
    return rows.checkpoint()


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_session(spark):
        raise MissingConfigError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return local_temp_folder()


@cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="fareweather-", ignore_cleanup_errors=True
    )
