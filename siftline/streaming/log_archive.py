"""Ingest CSV access logs with varying headers and line endings into a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftline.plans.logs import ALIASES, REQUIRED_COLUMNS
from siftline.sources.batch_tables import BATCH_COLUMN, BatchTable
from siftline.sources.csv_files import parse_lines
from siftline.sources.csv_records import read_lines
from siftline.streaming.arrivals import Arrivals

ARCHIVE_SCHEMA = "ip string, ts string, path string, status string, user_agent string"


def read_requests(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read a log directory in batch mode, returning the rows ``archive_logs`` would write."""
    return _parse_requests(read_lines(spark, log_dir))


def archive_logs(
    spark: SparkSession, logs: Arrivals, output_dir: str
) -> StreamingQuery:
    """Append every request to ``requests`` as raw strings, including duplicate and late records.

    Empty fields stay empty. Only ``user_agent`` can be null, when a file lacks that column.
    """
    table = _archive_table(spark, output_dir)
    return logs.consume(
        logs.lines(spark),
        output_dir,
        lambda batch_id, df: table.write(batch_id, _parse_requests(df)),
    )


def read_archived_requests(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all archived requests."""
    return _archive_table(spark, output_dir).read().drop(BATCH_COLUMN)


def _archive_table(spark: SparkSession, output_dir: str) -> BatchTable:
    return BatchTable(spark, f"{output_dir}/requests", ARCHIVE_SCHEMA)


def _parse_requests(lines: DataFrame) -> DataFrame:
    return parse_lines(lines, REQUIRED_COLUMNS, ["user_agent"], ALIASES)
