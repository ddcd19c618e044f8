"""Publish a sales report for each order file as it is uploaded."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from siftline.plans.report import (
    METRIC_COLUMNS,
    SNAPSHOT_SCHEMA,
    ReportSettings,
    with_snapshot_columns,
)
from siftline.plans.upload_reports import PUBLISHED, report_each_file
from siftline.sources.batch_tables import BATCH_COLUMN, BatchTable
from siftline.sources.documents import empty_documents
from siftline.sources.tables import ORDER_FILES
from siftline.streaming.arrivals import Arrivals
from siftline.workspace import run_concurrently


def upload_snapshots_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the table of report snapshots, one per published file."""
    return BatchTable(
        spark, f"{output_dir}/file_snapshots", f"file_id bigint, {SNAPSHOT_SCHEMA}"
    )


def refused_uploads_table(spark: SparkSession, output_dir: str) -> BatchTable:
    """Return the quarantine table of rejected files, with their contents and rejection reason."""
    schema = f"{ORDER_FILES.schema}, outcome string, absent_columns array<string>"
    return BatchTable(spark, f"{output_dir}/refused_files", schema)


def report_upload_stream(
    spark: SparkSession,
    uploads: Arrivals,
    output_dir: str,
    settings: ReportSettings = ReportSettings(),
) -> StreamingQuery:
    """Publish or quarantine each upload once. A rejected file does not stop the stream.

    With the ``csv`` format, each input file is one upload. With other formats, each row is one
    upload, with ``file_id``, ``file_name`` and ``csv_text`` columns.
    """
    snapshots = upload_snapshots_table(spark, output_dir)
    rejected = refused_uploads_table(spark, output_dir)

    def publish_batch(batch_id: int, files: DataFrame) -> None:
        reports = report_each_file(files, settings.top_n)
        writes = [
            partial(
                snapshots.write,
                batch_id,
                with_snapshot_columns(reports.figures, settings),
            ),
            partial(rejected.write, batch_id, reports.refused),
        ]
        run_concurrently(spark, writes)

    def publish_documents(batch_id: int, documents: DataFrame) -> None:
        # The stream emits no rows for zero-byte files, so find them by listing the directory.
        prior_rejects = rejected.read().filter(col(BATCH_COLUMN) < batch_id)
        empty = empty_documents(spark, uploads.folder).join(
            prior_rejects, "file_id", "left_anti"
        )
        publish_batch(
            batch_id, documents.unionByName(empty).withColumnRenamed("text", "csv_text")
        )

    if uploads.file_format == "csv":
        return uploads.consume(uploads.documents(spark), output_dir, publish_documents)
    return uploads.each_batch(spark, ORDER_FILES.schema, output_dir, publish_batch)


def read_upload_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each published file's metrics, plus one row with ``place`` 0 per rejected file."""
    published = (
        upload_snapshots_table(spark, output_dir)
        .read()
        .withColumn("outcome", lit(PUBLISHED))
    )
    rejected = (
        refused_uploads_table(spark, output_dir).read().withColumn("place", lit(0))
    )
    outcomes = published.unionByName(rejected, allowMissingColumns=True)
    return outcomes.select("file_id", "outcome", *METRIC_COLUMNS)
