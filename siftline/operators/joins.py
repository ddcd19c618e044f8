"""Skew-tolerant left joins to lookup tables of any size with one row per join key."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from siftline.errors import DuplicateKeyError
from siftline.operators.counting import find_heavy_hitters
from siftline.workspace import checkpoint, get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
HOT_KEY_SHARE = 0.002

_BYTES_PER_FIELD = 16


class LookupTable:
    """A table with one row per join key, checkpointed and measured once for reuse across joins.

    Uses a broadcast join if the table is small enough, and otherwise a sort-merge join with hot
    keys salted across all shuffle partitions. Key comparison is null-safe.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = checkpoint(table)
        self.row_count, self.size_bytes = _measure_table_size(self.table)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough for a broadcast join."""
        return self.size_bytes <= MAX_BROADCAST_BYTES

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the table's non-key columns onto ``df``; unmatched rows get nulls."""
        if self.fits_broadcast:
            return left_join(df, broadcast(self.table), self.keys)
        return self._attach_salted(df)

    def _attach_salted(self, df: DataFrame) -> DataFrame:
        key_hash = xxhash64(*self.keys)
        # Safe to collect: the sketch returns at most 2 / HOT_KEY_SHARE hashes.
        hot_hashes = [
            row.item
            for row in find_heavy_hitters(df, key_hash, HOT_KEY_SHARE).collect()
        ]
        n_partitions = get_shuffle_partitions(df.sparkSession)
        n_salts = when(key_hash.isin(hot_hashes), n_partitions).otherwise(1)
        # Salting by input partition ID spreads even identical rows and is stable on task retries.
        salted_df = df.withColumn("_salt", spark_partition_id() % n_salts)
        replicated_df = self.table.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return left_join(
            salted_df, replicated_df.hint("merge"), [*self.keys, "_salt"]
        ).drop("_salt")


def lookup_join(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a dimension table, preserving the row count. Raise if it has duplicate keys."""
    lookup = LookupTable(table, keys)
    duplicate = (
        lookup.table.groupBy(*keys)
        .count()
        .filter(col("count") > 1)
        .drop("count")
        .first()
    )
    if duplicate is not None:
        raise DuplicateKeyError(
            f"the lookup table repeats the key {duplicate.asDict()}"
        )
    return lookup.attach(df)


def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join on ``keys`` using null-safe equality, consistent with ``groupBy``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(and_, (col(key).eqNullSafe(col(aliases[key])) for key in keys))
    return left.join(right.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def _measure_table_size(table: DataFrame) -> tuple[int, int]:
    row_bytes = lit(_BYTES_PER_FIELD * (len(table.columns) + 1))
    for field in table.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return tuple(table.agg(count("*"), zeroifnull(F.sum(row_bytes))).first())
