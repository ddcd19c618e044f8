"""Helpers to control where expensive expressions are evaluated."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, explode


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters reuse instead of recomputing.

    Catalyst's predicate pushdown inlines a projected expression into the filter once per
    reference. A generator acts as a pushdown barrier, so the value is passed through ``explode``.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once for ``body``, as Spark skips subexpression elimination in lambdas."""
    return aggregate(array(), expr, lambda acc, _: acc, body)


def ensure_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Spread expensive rows over all cores, unless the input is streaming or has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, unique_key)
