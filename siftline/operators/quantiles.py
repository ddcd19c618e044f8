"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
aggregates rows into value counts in one scan, combining duplicates before the shuffle. Groups that
still have too many values are then pruned: ordered buckets are counted in parallel, and only those
containing a target rank are kept. The result is exact, and the number of rows that a task sorts
for any one group is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    from_json,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
)

from siftline.functions.numeric import magnitude_bucket, stack_numbers
from siftline.operators.joins import LookupTable
from siftline.workspace import materialize_as_parquet

MEDIAN = (0.5,)
OUTER_QUARTILES = (0.25, 0.75)
QUARTILES = (0.25, 0.5, 0.75)

MAX_VALUES_PER_TASK = 200_000
DEFAULT_RANK_ERROR = 0.0005

# Each pruning pass splits a bucket 65,536 ways; the finest buckets span a few thousand doubles.
_BUCKET_BITS = (8, 24, 40)
_SKETCH_SHARDS = 256


@dataclass(frozen=True)
class Distribution:
    """Per-group value counts for a set of numeric columns.

    ``counts`` has the ``by`` columns, ``column_name``, ``value`` and ``weight``. Nulls are counted
    too, so the distribution can be updated after imputation without another scan.
    """

    counts: DataFrame
    columns: tuple[str, ...]
    by: tuple[str, ...]
    max_rows: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        by: Sequence[str] = (),
        weight: str | None = None,
    ) -> Distribution:
        """Count the values of ``columns`` in one scan, optionally weighted. NaN counts as null."""
        row_weight = lit(1) if weight is None else col(weight)
        values = stack_numbers(columns).alias("column_name", "value")
        counts = materialize_as_parquet(
            df.select(*by, row_weight.alias("weight"), values)
            .groupBy(*by, "column_name", "value")
            .agg(F.sum("weight").alias("weight"))
        )
        return cls(counts, tuple(columns), tuple(by), counts.count())

    def filled(
        self, fill_values: Mapping[str, Column], lookup: LookupTable | None = None
    ) -> Distribution:
        """Replace each column's nulls; ``fill_values`` may reference columns of ``lookup``."""
        counts = self.counts if lookup is None else lookup.attach(self.counts)
        fill_exprs = (
            when(col("column_name") == name, value)
            for name, value in fill_values.items()
        )
        counts = counts.withColumn("value", coalesce("value", *fill_exprs))
        return replace(self, counts=counts.select(self.counts.columns))

    def pooled(self, by: Sequence[str] = ()) -> Distribution:
        """Merge groups by dropping all grouping columns except those in ``by``."""
        return replace(
            self, counts=self.counts.drop(*set(self.by) - set(by)), by=tuple(by)
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return a ``quantiles`` array for each group and column with non-null values."""
        if not all(0 <= probability <= 1 for probability in probabilities):
            raise ValueError(f"probabilities must lie from 0 to 1: {probabilities}")
        # Alias group keys so that names like "size" or "total" cannot clash with internal columns.
        aliases = {name: f"_key_{index}" for index, name in enumerate(self.by)}
        keys = [*aliases.values(), "column_name"]
        counts = (
            self.counts.withColumnsRenamed(aliases)
            .filter("value IS NOT NULL")
            .selectExpr("*", "0L AS skipped", "bigint(NULL) AS total")
        )
        if self.max_rows > MAX_VALUES_PER_TASK:
            prune = _prune_large_groups if self.by else _prune_by_buckets
            counts = prune(counts, keys, probabilities)
        return (
            _with_ranks(counts, keys)
            .filter(_contains_rank_sql(probabilities))
            .groupBy(*keys)
            .agg(array(*map(_interpolate, probabilities)).alias("quantiles"))
            .toDF(*self.by, "column_name", "quantiles")
        )

    def overall(self, probabilities: Sequence[float]) -> dict[str, list[float]]:
        """Return each column's quantiles across all groups, omitting all-null columns."""
        return dict(self.pooled().quantiles(probabilities).collect())


def estimate_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    by: Sequence[str],
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Estimate a ``quantiles`` array within ``rank_error`` for each group with non-null values.

    ``cnt``, ``min_value`` and ``max_value`` are exact. The scan keeps its input partitioning.
    Per-task sketches are merged into a fixed number of shards, each summarized by evenly spaced
    quantiles. The error budget is split equally between the sketches and that spacing.
    """
    if not 0 < rank_error < 1:
        raise ValueError(f"rank_error must lie between 0 and 1, not {rank_error}")
    n_points = math.ceil(1 / rank_error)
    grid = from_json(
        lit(str([(i + 0.5) / n_points for i in range(n_points)])), "array<double>"
    )
    shards_df = (
        df.filter(col(column).isNotNull())
        .withColumn("_shard", spark_partition_id() % _SKETCH_SHARDS)
        .groupBy(*by, "_shard")
        .agg(
            count("*").alias("cnt"),
            F.min(column).alias("min_value"),
            F.max(column).alias("max_value"),
            percentile_approx(column, grid, 2 * n_points).alias("_points"),
        )
    )
    return (
        shards_df.select("*", posexplode("_points").alias("_number", "_point"))
        .groupBy(*by)
        .agg(
            F.sum(when(col("_number") == 0, col("cnt"))).alias("cnt"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            percentile("_point", list(probabilities), col("cnt")).alias("quantiles"),
        )
    )


def _cumulative_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _full_partition_window(keys: Sequence[str]) -> WindowSpec:
    return _cumulative_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _with_ranks(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value's inclusive cumulative weight (``through``) and the group's ``total`` weight.

    Rows of a pruned group already carry the total, and the weight pruned below them in ``skipped``.
    """
    return counts.withColumns(
        {
            "through": col("skipped") + F.sum("weight").over(_cumulative_window(keys)),
            "total": coalesce(
                "total", F.sum("weight").over(_full_partition_window(keys))
            ),
        }
    )


def _quantile_position_sql(probability: float) -> str:
    return f"((total - 1) * {float(probability)!r}D)"


def _interpolate(probability: float) -> Column:
    position = _quantile_position_sql(probability)
    lower = f"min(value) FILTER (WHERE through > floor({position}))"
    upper = f"min(value) FILTER (WHERE through > ceil({position}))"
    fraction = f"first({position} % 1)"
    interpolated = f"{lower} * (1 - {fraction}) + {upper} * {fraction}"
    return expr(f"if({lower} = {upper}, {lower}, {interpolated})")


def _contains_rank_sql(probabilities: Sequence[float]) -> str:
    return " OR ".join(
        f"(through > floor({position}) AND through - weight <= ceil({position}))"
        for position in map(_quantile_position_sql, probabilities)
    )


def _prune_large_groups(
    counts: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Prune only oversized groups, since there may be many small ones that need no pruning."""
    sizes_df = counts.groupBy(*keys).agg(count("*").alias("crowd"))
    large_groups = LookupTable(
        sizes_df.filter(col("crowd") > MAX_VALUES_PER_TASK), keys
    )
    if large_groups.size_bytes == 0:
        return counts
    joined_df = large_groups.attach(counts)
    is_large = col("crowd").isNotNull()
    pruned_df = _prune_by_buckets(
        joined_df.filter(is_large).drop("crowd"), keys, probabilities
    )
    return joined_df.filter(~is_large).drop("crowd").unionByName(pruned_df)


def _prune_by_buckets(
    counts: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Prune to successively finer buckets around the target ranks until each group fits a task."""
    group_cols = [*keys, "skipped", "total"]
    for bits in _BUCKET_BITS:
        bucketed_df = counts.withColumn("bucket", magnitude_bucket(col("value"), bits))
        bucket_stats_df = bucketed_df.groupBy(*group_cols, "bucket").agg(
            F.min("value").alias("value"),
            F.sum("weight").alias("weight"),
            count("*").alias("size"),
        )
        target_buckets_df = _with_ranks(bucket_stats_df, keys).filter(
            _contains_rank_sql(probabilities)
        )
        skipped = (
            col("through") - F.sum("weight").over(_cumulative_window(keys))
        ).alias("skipped")
        n_remaining = F.sum("size").over(_full_partition_window(keys)).alias("left")
        lookup = LookupTable(
            target_buckets_df.select(*keys, "bucket", "total", skipped, n_remaining),
            [*keys, "bucket"],
        )
        counts = (
            lookup.attach(bucketed_df.drop("skipped", "total"))
            .filter(col("total").isNotNull())
            .select(*group_cols, "value", "weight")
        )
        if lookup.table.filter(col("left") > MAX_VALUES_PER_TASK).isEmpty():
            return counts
    # Any remaining excess comes from values duplicated across pooled groups, so aggregate them.
    return counts.groupBy(*group_cols, "value").agg(F.sum("weight").alias("weight"))
