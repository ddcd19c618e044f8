"""Sorting, row numbering and top-N selection without moving a whole table to one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from siftline.errors import require_at_least_one
from siftline.workspace import checkpoint, get_shuffle_partitions

Order = Sequence[Column | str]

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str = "place"
) -> DataFrame:
    """Add a global 1-based row number in the given order, as a bigint.

    Rows are range-partitioned and numbered within each partition; only partition sizes are
    collected. Ties are broken by input partition ID so that duplicates do not cause skew.
    """
    sorted_df = checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
        .withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = from_json(lit(str(list(offsets))), "array<bigint>")[partition_id]
    return sorted_df.withColumn(
        output_col, offset + col("_id").bitwiseAND(2**_ROW_BITS - 1)
    ).drop("_id")


def with_rank(summary_df: DataFrame, order_by: Order) -> DataFrame:
    """Sort a summary table and add a 1-based rank column, ``place``, as an int."""
    return with_global_row_number(summary_df, order_by).withColumn(
        "place", col("place").cast("int")
    )


def get_top_n(df: DataFrame, order_by: Order, top_n: int) -> DataFrame:
    """Return the first ``top_n`` rows in the given order. Each task emits only its local top N."""
    require_at_least_one(top_n=top_n)
    return df.orderBy(*order_by).limit(top_n)


def rank_top_n(df: DataFrame, order_by: Order, top_n: int) -> DataFrame:
    """Return ``get_top_n`` with a 1-based rank in ``place``. Only those rows enter the window."""
    rank = row_number().over(Window.orderBy(*order_by))
    return get_top_n(df, order_by, top_n).withColumn("place", rank)


def rank_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, top_n: int
) -> DataFrame:
    """Return each group's first ``top_n`` rows with a 1-based rank in ``place``.

    Scales to groups of any size. Spark applies limits of up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` before the shuffle. For larger limits, each
    group is first salted across all tasks, and only the top rows per salt reach the final ranking.
    """
    require_at_least_one(top_n=top_n)

    def filter_top_n(candidates_df: DataFrame, *salt_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*by, *salt_cols).orderBy(*order_by))
        return candidates_df.withColumn("place", rank).filter(col("place") <= top_n)

    spark = df.sparkSession
    if top_n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(
            xxhash64("*", spark_partition_id()), lit(get_shuffle_partitions(spark))
        )
        df = filter_top_n(df.withColumn("_salt", salt), "_salt").drop("_salt", "place")
    return filter_top_n(df)


def arg_max(label_col: str, measure_col: str) -> Column:
    """Aggregate to the label with the largest measure, ignoring rows where either is null.

    Ties resolve to the smallest label. The result is null if no row has both values.
    """
    sort_key = struct(-col(measure_col), col(label_col).alias("label"))
    return F.min(
        when(col(label_col).isNotNull() & col(measure_col).isNotNull(), sort_key)
    )["label"]
