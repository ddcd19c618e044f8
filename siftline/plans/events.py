"""Shop events: amount statistics by event type and by user.

Only positive amounts are aggregated; refunds are positive too. Events are not deduplicated, and
an empty event type is treated as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    when,
)

from siftline.functions.numeric import is_positive, nan_to_null
from siftline.functions.parsing import empty_to_null
from siftline.operators.cleaning import (
    clip_iqr_outliers,
    estimate_outer_quartiles,
    winsorize,
)
from siftline.operators.groups import with_group_median
from siftline.operators.invariants import count_violations, enforce_invariants
from siftline.operators.profiling import describe_groups
from siftline.operators.quantiles import (
    DEFAULT_RANK_ERROR,
    QUARTILES,
    estimate_quantiles,
)
from siftline.operators.ranking import with_global_row_number, rank_top_n, with_rank
from siftline.operators.reconciliation import MATCH, reconcile
from siftline.sources.csv_files import read_typed_csv
from siftline.sources.sinks import save_parquet
from siftline.sources.tables import SHOP_EVENTS
from siftline.workspace import materialize_as_parquet

SUMMARY_SCHEMA = "event_type string, amount double"

# Spark SQL equivalent of summarize_amounts grouped by event type.
SUMMARY_QUERY = """
SELECT nullif(event_type, '') AS event_type, count(*) AS cnt, avg(amount) AS avg_amount
FROM {events}
WHERE amount > 0 AND NOT isnan(amount)
GROUP BY 1
ORDER BY cnt DESC, event_type NULLS LAST
"""


def read_events(spark: SparkSession, event_dir: str) -> DataFrame:
    """Read CSV events with typed columns."""
    return read_typed_csv(spark, event_dir, SHOP_EVENTS.schema)


def money_events(events: DataFrame) -> DataFrame:
    """Filter to events with a positive amount and convert empty event types to null."""
    return events.filter(is_positive(col("amount"))).withColumn(
        "event_type", empty_to_null(col("event_type"))
    )


def summarize_amounts(events: DataFrame, *by: str) -> DataFrame:
    """Count and average the positive amounts per group. Supports streaming DataFrames."""
    return (
        money_events(events)
        .groupBy(*by)
        .agg(count("*").alias("cnt"), avg("amount").alias("avg_amount"))
    )


def rank_event_types(events: DataFrame) -> DataFrame:
    """Summarize amounts per event type, ranked by descending event count."""
    order_by = [desc("cnt"), asc_nulls_last("event_type")]
    return with_rank(summarize_amounts(events, "event_type"), order_by)


def run_event_summary(
    spark: SparkSession, event_dir: str, verify: bool = True
) -> DataFrame:
    """Summarize a directory of CSV events per event type, parsing the files only once.

    If ``verify`` is set, materialize the two required columns, also run ``SUMMARY_QUERY`` on them,
    and fail if the DataFrame and SQL results differ.
    """
    events = read_typed_csv(spark, event_dir, SUMMARY_SCHEMA)
    events = materialize_as_parquet(events) if verify else events
    summary = rank_event_types(events)
    if verify:
        sql_summary = spark.sql(SUMMARY_QUERY, events=events)
        reconciled_df = reconcile(
            summary, sql_summary, ["event_type"], ["cnt", "avg_amount"]
        )
        enforce_invariants(
            count_violations(
                reconciled_df, "summary", {"forms_differ": col("verdict") != MATCH}
            )
        )
    return summary


def convert_events(spark: SparkSession, event_dir: str, output_dir: str) -> DataFrame:
    """Convert CSV events to the typed Parquet table ``events`` and read it back."""
    return save_parquet(read_events(spark, event_dir), f"{output_dir}/events")


def event_summary_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored events per event type using Spark SQL."""
    return spark.sql(SUMMARY_QUERY, events=SHOP_EVENTS.load(spark, data_dir))


def event_summary_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and average the positive amounts per user and event type."""
    return summarize_amounts(SHOP_EVENTS.load(spark, data_dir), "user_id", "event_type")


def top_users_by_amount(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top N users by total payment amount, excluding null user IDs."""
    totals = (
        SHOP_EVENTS.load(spark, data_dir)
        .filter((col("event_type") == "order_paid") & col("user_id").isNotNull())
        .transform(money_events)
        .groupBy("user_id")
        .agg(F.sum("amount").alias("total_amount"), count("*").alias("cnt"))
    )
    top_users = rank_top_n(totals, [desc("total_amount"), "user_id"], top_n)
    return top_users.select("place", "user_id", "total_amount", "cnt")


def event_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of positive amounts per event type, with exact quartiles."""
    events = money_events(SHOP_EVENTS.load(spark, data_dir))
    return describe_groups(events, "amount", ["event_type"]).drop("total")


def approx_event_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Compute each event type's five-number summary in one pass, with approximate quartiles."""
    events = money_events(SHOP_EVENTS.load(spark, data_dir))
    estimates = estimate_quantiles(
        events, "amount", QUARTILES, ["event_type"], rank_error
    )
    quartiles = (col("quantiles")[index].alias(f"q{index + 1}") for index in range(3))
    return estimates.select("event_type", "cnt", "min_value", *quartiles, "max_value")


def winsorize_event_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each positive amount with a ``capped`` value clipped to the global IQR bounds."""
    return winsorize(_load_amounts_to_cap(spark, data_dir), ["capped"])


def approx_winsorize(
    spark: SparkSession, data_dir: str, rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Winsorize positive amounts using approximate quartiles, returned as ``q1`` and ``q3``."""
    amounts = _load_amounts_to_cap(spark, data_dir)
    quartiles = estimate_outer_quartiles(amounts, ["capped"], rank_error)
    q1, q3 = (
        lit(value).cast("double") for value in quartiles.get("capped", (None, None))
    )
    capped_df = clip_iqr_outliers(amounts, quartiles)
    return capped_df.select(
        "event_id", "amount", q1.alias("q1"), q3.alias("q3"), "capped"
    )


def _load_amounts_to_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    events = money_events(SHOP_EVENTS.load(spark, data_dir))
    return events.select("event_id", "amount", col("amount").alias("capped"))


def events_with_user_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``user_median``, the median of the user's positive amounts, to every event."""
    amount = col("amount")
    events = SHOP_EVENTS.load(spark, data_dir).select(
        "event_id",
        "user_id",
        nan_to_null(amount).alias("amount"),
        when(is_positive(amount), amount).alias("money"),
    )
    return with_group_median(events, ["user_id"], "money", "user_median").drop("money")


def sort_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event a global row number by descending amount, with nulls and NaNs last."""
    columns = ["event_id", "user_id", "event_type", "amount"]
    events = SHOP_EVENTS.load(spark, data_dir).withColumn(
        "amount", nan_to_null(col("amount"))
    )
    order_by = [desc_nulls_last("amount"), "event_id"]
    return with_global_row_number(events.select(columns), order_by).select(
        "place", *columns
    )
