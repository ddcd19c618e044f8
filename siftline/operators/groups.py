"""Group-wise transformations that return one value per row without collecting whole groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from siftline.operators.joins import LookupTable, left_join
from siftline.operators.quantiles import Distribution


class GroupStats:
    """Per-group statistics, exposed as columns for use in a transformation.

    Requested statistics are recorded so that only those are computed. All are null for rows
    with a null group key.
    """

    def __init__(self, column: str):
        self._column = column
        self._probabilities: list[float] = []
        self._aggregates: list[Column] = []

    def quantile(self, probability: float) -> Column:
        """Return an exact, linearly interpolated quantile of the group's values."""
        self._probabilities.append(probability)
        return col("_quantiles")[len(self._probabilities) - 1]

    def median(self) -> Column:
        """Return the exact median of the group's values."""
        return self.quantile(0.5)

    def aggregate(self, agg_func: Callable[[Column], Column]) -> Column:
        """Apply a Spark aggregate function, such as ``F.avg``, to the group's values."""
        name = f"_aggregate_{len(self._aggregates)}"
        self._aggregates.append(agg_func(col(self._column)).alias(name))
        return col(name)

    def compute(self, df: DataFrame, by: Sequence[str]) -> DataFrame | None:
        """Return one row per group with the requested statistics, or None if there are none."""
        aggregates_df = (
            df.groupBy(*by).agg(*self._aggregates) if self._aggregates else None
        )
        if not self._probabilities:
            return aggregates_df
        quantiles_df = (
            Distribution.of(df.dropna(subset=self._column), [self._column], by)
            .quantiles(self._probabilities)
            .select(*by, col("quantiles").alias("_quantiles"))
        )
        return (
            quantiles_df
            if aggregates_df is None
            else left_join(aggregates_df, quantiles_df, by)
        )


Transformation = Callable[[Column, GroupStats], Column]


def transform_by_group(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    transformation: Transformation,
    output_col: str,
) -> DataFrame:
    """Set ``output_col`` to ``transformation(value, group)`` in every row.

    Statistics are aggregated and joined back, because a window or ``applyInPandas`` would process
    each group in a single task. For example, to centre prices within their category::

        transform_by_group(
            orders, ["category"], "price", lambda price, group: price - group.median(), "centred"
        )
    """
    group = GroupStats(column)
    result = transformation(col(column), group)
    stats_df = group.compute(df.dropna(subset=list(by)), by)
    if stats_df is None:
        return df.withColumn(output_col, result)
    temp_cols = [name for name in stats_df.columns if name not in by]
    return (
        LookupTable(stats_df, by)
        .attach(df)
        .withColumn(output_col, result)
        .drop(*temp_cols)
    )


def fill_with_median(value: Column, group: GroupStats) -> Column:
    """Replace nulls with the group median."""
    return coalesce(value, group.median())


def with_group_median(
    df: DataFrame, by: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Add the exact group median to every row as ``output_col``."""
    return transform_by_group(
        df, by, column, lambda _, group: group.median(), output_col
    )
