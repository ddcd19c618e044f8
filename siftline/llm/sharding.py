"""Sharding by weighted rendezvous hashing, which minimizes data movement when resharding."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from siftline.operators.joins import LookupTable
from siftline.operators.ranking import with_global_row_number

# Maps each shard id to its relative share of the records.
Weights = Mapping[int, float]

_FRACTION_BITS = 52


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for ``num_shards`` shards, numbered from 0."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(key: Column, weights: Weights, seed: int = 0) -> Column:
    """Return the shard with the highest rendezvous score for a key.

    Each shard scores ``-weight / ln(u)``, where ``u`` is a uniform hash of the key and shard, so it
    is selected in proportion to its weight. Scores are independent across shards: adding a shard or
    increasing its weight only moves records into it, and removing one only moves its own records.
    Keys are hashed as strings, so widening their type does not change assignments. All null keys
    map to the same shard.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    shards = arrays_zip(
        lit(list(weights)).alias("number"),
        lit([float(weight) for weight in weights.values()]).alias("weight"),
    )

    def score_shard(shard: Column) -> Column:
        hash_value = xxhash64(lit(seed), shard["number"], key.cast("string"))
        uniform = (
            shiftrightunsigned(hash_value, 64 - _FRACTION_BITS) + 0.5
        ) / 2**_FRACTION_BITS
        score = -shard["weight"] / ln(uniform)
        return struct(score.alias("amount"), shard["number"].alias("shard"))

    return array_max(transform(shards, score_shard))["shard"]


def assign_shards(
    records: DataFrame, key: str, weights: Weights, seed: int = 0
) -> DataFrame:
    """Return each row as a ``record`` struct with its ``shard`` and its ``slot`` in that shard.

    Slots are contiguous from 0 and ordered by key, nulls first. Rows with equal keys get
    consecutive slots in the same shard. Rows are numbered over sorted ranges, so no shard has to
    be processed by a single task.
    """
    keyed = records.select(
        rendezvous_shard(col(key), weights, seed).alias("shard"),
        col(key).alias("key"),
        struct("*").alias("record"),
    )
    numbered = with_global_row_number(keyed, ["shard", "key"])
    shard_offsets = LookupTable(
        numbered.groupBy("shard").agg(F.min("place").alias("first")), ["shard"]
    )
    slot = col("place") - col("first")
    return shard_offsets.attach(numbered).select("record", "shard", slot.alias("slot"))


def write_shards(
    records: DataFrame, key: str, weights: Weights, path: str, seed: int = 0
) -> None:
    """Write the records as Parquet to a new directory, partitioned by shard (``shard=N``).

    Spark splits large shards into multiple files. An existing ``shard`` column is replaced.
    """
    sharded = records.withColumn("shard", rendezvous_shard(col(key), weights, seed))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
