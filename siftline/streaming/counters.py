"""Log and event aggregates, updated incrementally as files arrive.

Each micro-batch is aggregated independently with the batch job's logic and added to a
``SummedTable``. Files of any size are processed in parallel, and executors keep no state between
batches.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from siftline.operators.counting import count_dimensions, ensure_total
from siftline.plans.events import SUMMARY_SCHEMA, money_events
from siftline.plans.logs import (
    ALIASES,
    DIMENSIONS,
    REQUIRED_COLUMNS,
    count_errors,
    extract_log_dimensions,
    with_error_rate,
)
from siftline.sources.batch_tables import SummedTable
from siftline.streaming.arrivals import Arrivals

_LOG_SCHEMA = "line_no bigint, ip string, ts string, path string, status string"


def log_counts_table(spark: SparkSession, output_dir: str) -> SummedTable:
    """Return the table maintained by ``track_log_counts``."""
    schema = "dimension string, item string, cnt bigint"
    return SummedTable(spark, f"{output_dir}/log_counts", schema, ["dimension", "item"])


def track_log_counts(
    spark: SparkSession, logs: Arrivals, output_dir: str
) -> StreamingQuery:
    """Maintain request counts overall and by status, path, hour and IP address."""
    table = log_counts_table(spark, output_dir)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        table.upsert(
            batch_id, count_dimensions(extract_log_dimensions(batch_df), DIMENSIONS)
        )

    return _foreach_log_batch(spark, logs, output_dir, process_batch)


def read_log_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the stored counts, with a total of zero if no requests have been processed."""
    return ensure_total(log_counts_table(spark, output_dir).current())


def hourly_errors_table(spark: SparkSession, output_dir: str) -> SummedTable:
    """Return the table maintained by ``track_hourly_errors``."""
    schema = "log_day string, log_hour string, cnt bigint, errors_5xx bigint"
    return SummedTable(
        spark, f"{output_dir}/hourly_errors", schema, ["log_day", "log_hour"]
    )


def track_hourly_errors(
    spark: SparkSession, logs: Arrivals, output_dir: str
) -> StreamingQuery:
    """Maintain hourly request and 5xx counts. Late records update their event-time hour."""
    table = hourly_errors_table(spark, output_dir)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        hourly_counts = count_errors(batch_df, "log_day", "hour")
        table.upsert(batch_id, hourly_counts.withColumnRenamed("hour", "log_hour"))

    return _foreach_log_batch(spark, logs, output_dir, process_batch)


def read_hourly_errors(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the stored hourly counts with their 5xx error rates."""
    return with_error_rate(hourly_errors_table(spark, output_dir).current())


def event_summary_table(spark: SparkSession, output_dir: str) -> SummedTable:
    """Return the table maintained by ``track_event_summary``."""
    schema = "event_type string, cnt bigint, total_amount double"
    return SummedTable(spark, f"{output_dir}/event_summary", schema, ["event_type"])


def track_event_summary(
    spark: SparkSession, events: Arrivals, output_dir: str
) -> StreamingQuery:
    """Maintain the count and sum of positive amounts per event type."""
    table = event_summary_table(spark, output_dir)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        aggregates = (count("*").alias("cnt"), F.sum("amount").alias("total_amount"))
        table.upsert(
            batch_id, money_events(batch_df).groupBy("event_type").agg(*aggregates)
        )

    return events.each_batch(spark, SUMMARY_SCHEMA, output_dir, process_batch)


def read_event_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the running count and mean of positive amounts per event type."""
    mean = (col("total_amount") / col("cnt")).alias("avg_amount")
    return (
        event_summary_table(spark, output_dir)
        .current()
        .select("event_type", "cnt", mean)
    )


def _foreach_log_batch(
    spark: SparkSession,
    logs: Arrivals,
    output_dir: str,
    handler: Callable[[int, DataFrame], None],
) -> StreamingQuery:
    return logs.each_batch(
        spark, _LOG_SCHEMA, output_dir, handler, REQUIRED_COLUMNS, ALIASES
    )
