"""Checkpointing and scratch storage for intermediate results that must survive executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's own folder below ``spark.checkpoint.dir``.

    Without that setting a local session gets a temporary folder, and a cluster gets an error,
    because its executors could not see one another's files.
    """
    context = spark.sparkContext
    if configured_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None):
        _ensure_checkpoint_dir(context, configured_dir)
    elif context.getCheckpointDir() is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        _ensure_checkpoint_dir(context, _get_local_temp_dir().name)
    return context.getCheckpointDir()


@functools.cache
def _ensure_checkpoint_dir(context: SparkContext, folder: str) -> None:
    """Set the checkpoint directory. Cached because Spark creates a new subdirectory on each call."""
    context.setCheckpointDir(folder)


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="siftline-", ignore_cleanup_errors=True)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and return a DataFrame backed by the checkpoint."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so that reads of wide results can prune columns."""
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
