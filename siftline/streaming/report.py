"""Refresh the sales report as new orders arrive.

New orders shift the medians and outlier bounds applied to earlier orders, so the report cannot be
updated in place. It can, however, be derived exactly from order counts by category, quantity and
price. Each micro-batch is read once and merged into those counts, and the report is recomputed from
them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftline.plans.order_cleaning import REQUIRED_COLUMNS
from siftline.plans.report import (
    ORDER_COUNT_KEYS,
    ORDER_COUNT_SCHEMA,
    ReportSettings,
    merge_order_counts,
    snapshot_table,
    aggregate_order_counts,
    try_publish_report,
)
from siftline.sources.batch_tables import KeyedTable
from siftline.sources.tables import ORDER_FEED
from siftline.streaming.arrivals import Arrivals
from siftline.workspace import checkpoint

_TEXT_SCHEMA = ", ".join(f"{name} string" for name in REQUIRED_COLUMNS)


def order_counts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of cumulative order counts."""
    return KeyedTable(
        spark, f"{output_dir}/order_tally", ORDER_COUNT_SCHEMA, ORDER_COUNT_KEYS
    )


def refresh_report(
    spark: SparkSession,
    orders: Arrivals,
    output_dir: str,
    settings: ReportSettings = ReportSettings(),
) -> StreamingQuery:
    """Publish a snapshot per micro-batch. Rejected reports are logged without failing the stream.

    Numbers in CSV and JSON files are read as strings and parsed with the batch job's logic.
    """
    table = order_counts_table(spark, output_dir)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        counts = checkpoint(aggregate_order_counts(batch_df))
        table.upsert(
            batch_id,
            merge_order_counts(
                counts.unionByName(table.current(counts, before=batch_id))
            ),
        )
        try_publish_report(table.current(), output_dir, settings, run_no=batch_id)

    schema = ORDER_FEED.schema if orders.file_format == "parquet" else _TEXT_SCHEMA
    return orders.each_batch(spark, schema, output_dir, process_batch)


def read_current_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the snapshot covering all orders received, or no rows if that report was rejected."""
    snapshots = snapshot_table(spark, output_dir)
    last_batch = order_counts_table(spark, output_dir).batches()[-1:]
    return snapshots.read(
        [batch_id for batch_id in snapshots.batches() if batch_id in last_batch]
    )
