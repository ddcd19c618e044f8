"""Incremental tables for restartable jobs, with one partition directory per batch ID.

A batch is committed once Spark writes its ``_SUCCESS`` marker, and rewriting a batch overwrites it,
so retrying the last batch neither loses nor duplicates rows. Concurrent writers are not supported.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch"
MAX_UNMERGED_BATCHES = 16


def date_to_batch_id(day: date) -> int:
    """Convert a date to a ``yyyyMMdd`` batch ID."""
    return int(day.isoformat().replace("-", ""))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(1).select(*null_columns).limit(0)


class BatchTable:
    """A table partitioned by batch ID and written one batch at a time."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{self._folder('*')}/_SUCCESS"
        )
        markers = pattern.getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        ).globStatus(pattern)
        partition_dirs = (marker.getPath().getParent().getName() for marker in markers)
        return sorted(
            int(name.removeprefix(f"{BATCH_COLUMN}=")) for name in partition_dirs
        )

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write one batch, overwriting its partition if it exists."""
        (
            df.to(StructType.fromDDL(self.schema))
            .write.format(self.file_format)
            .mode("overwrite")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .save(self._folder(batch_id))
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), including the ``batch`` column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        schema = f"{self.schema}, {BATCH_COLUMN} bigint"
        if not batch_ids:
            return empty_table(self.spark, schema)
        reader = self.spark.read.format(self.file_format).schema(schema)
        return reader.option("basePath", self.path).load(
            [self._folder(b) for b in batch_ids]
        )

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, where the latest batch takes precedence.

    Each batch writes only its ``changes``. The table is periodically compacted into a ``merged``
    snapshot, so reads need only the latest snapshot and the few batches after it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.keys = list(keys)
        self._changes = BatchTable(spark, f"{path}/changes", schema)
        self._merged = BatchTable(spark, f"{path}/merged", schema)

    def batches(self) -> list[int]:
        """Return the applied batch IDs in ascending order."""
        return self._changes.batches()

    def upsert(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert rows with unique keys. The latest batch may be replayed with the same rows."""
        latest_id = max(self.batches(), default=batch_id)
        if latest_id > batch_id:
            raise ValueError(
                f"batch {batch_id} comes too late: {latest_id} is already stored"
            )
        self._changes.write(batch_id, changes)
        _, unmerged_ids = self._needed_batches()
        if len(unmerged_ids) >= MAX_UNMERGED_BATCHES:
            self._merged.write(batch_id, self.current())

    def current(
        self, key_filter: DataFrame | None = None, before: float = math.inf
    ) -> DataFrame:
        """Return the latest row for each key, optionally limited to the keys in ``key_filter``.

        ``before`` excludes that batch and all later ones, so a job can safely replay it.
        """
        snapshot_ids, unmerged_ids = self._needed_batches(before)
        versions = self._merged.read(snapshot_ids).unionByName(
            self._changes.read(unmerged_ids)
        )
        if key_filter is not None:
            keys = key_filter.select(struct(*self.keys).alias("_wanted")).distinct()
            versions = versions.join(
                keys, struct(*self.keys) == col("_wanted"), "left_semi"
            )
        return self._one_per_key(versions)

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(BATCH_COLUMN))
        )
        return (
            df.withColumn("_age", row_num)
            .filter(col("_age") == 1)
            .drop("_age", BATCH_COLUMN)
        )

    def _needed_batches(self, before: float = math.inf) -> tuple[list[int], list[int]]:
        snapshot_ids = [b for b in self._merged.batches() if b < before][-1:]
        last_merged_id = max(snapshot_ids, default=-math.inf)
        return snapshot_ids, [b for b in self.batches() if last_merged_id < b < before]


class SummedTable(KeyedTable):
    """A table of counters that are summed by key across batches.

    Applying a batch does not read existing values, so its cost does not grow with the table.
    """

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        counters = (
            name for name in df.columns if name not in (*self.keys, BATCH_COLUMN)
        )
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in counters)
        )
