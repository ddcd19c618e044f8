"""Exact frequency counts across multiple dimensions and approximate heavy-hitter detection."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    inline,
    lit,
    spark_partition_id,
    when,
)

from siftline.workspace import get_shuffle_partitions

TOTAL = "total"

# Sketch error is at most 3.5 / counters of the row count, so this keeps it below share / 5.
_COUNTERS_PER_SHARE = 20


def count_dimensions(
    df: DataFrame,
    dimensions: Sequence[str],
    by: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Count rows in total and by each string dimension, in one scan and one shuffle.

    Returns the ``by`` columns, ``dimension``, ``item`` and ``cnt``; the total row has dimension
    ``total`` and an empty item. If ``position`` is given, ``first_seen`` is its minimum per item.
    Supports streaming DataFrames.
    """
    measures = {"cnt": count("*")}
    if position is not None:
        measures["first_seen"] = F.min(position)
    grouping_sets = [[*by], *([*by, name] for name in dimensions)]
    dimension = coalesce(
        *(when(grouping(name) == 0, name) for name in dimensions), lit(TOTAL)
    )
    return (
        df.groupingSets(grouping_sets, *by, *dimensions)
        .agg(
            dimension.alias("dimension"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
        .select(
            *by, "dimension", coalesce(*dimensions, lit("")).alias("item"), *measures
        )
    )


def ensure_total(counts_df: DataFrame) -> DataFrame:
    """Ensure stored ``count_dimensions`` output has a total row, even if the input was empty."""
    is_total = col("dimension") == TOTAL
    total_df = counts_df.filter(is_total).agg(
        lit(TOTAL).alias("dimension"),
        lit("").alias("item"),
        coalesce(F.sum("cnt"), lit(0)).alias("cnt"),
    )
    return total_df.unionByName(counts_df.filter(~is_total), allowMissingColumns=True)


def find_heavy_hitters(df: DataFrame, item: Column, share: float) -> DataFrame:
    """Find values that occur in at least ``share`` of the rows, in one pass with fixed memory.

    Returns ``item``, ``est_cnt`` and the exact ``total``. There are no false negatives, no value
    below ``share / 2`` is reported, and the count error is less than ``share / 4`` of the total.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    # Merge the per-task sketches in two stages so that no single task has to read them all.
    shard = spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    sketch_sql = (
        f"approx_top_k_accumulate(item, {math.ceil(_COUNTERS_PER_SHARE / share)})"
    )
    candidates_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {math.ceil(2 / share)})"
    )
    return (
        df.select(item.alias("item"), shard.alias("shard"))
        .groupBy("shard")
        .agg(F.expr(sketch_sql).alias("sketch"), count("*").alias("n"))
        # Group by a constant so that empty input, which has no sketch to read, yields no rows.
        .groupBy(lit(True))
        .agg(F.expr(candidates_sql).alias("candidates"), F.sum("n").alias("total"))
        .select(inline("candidates").alias("item", "est_cnt"), "total")
        .filter(col("est_cnt") >= 0.75 * share * col("total"))
    )
