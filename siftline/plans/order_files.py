"""Ingestion of CSV order files uploaded by branches, with varying headers and contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from siftline.operators.evaluation import ensure_parallelism
from siftline.plans.order_cleaning import (
    ORDER_COLUMNS,
    REQUIRED_COLUMNS,
    cast_order_columns,
)
from siftline.sources.csv_documents import (
    infer_column_types,
    read_csv_documents,
    read_records,
    require_header_columns,
    with_absent_columns,
)
from siftline.sources.sinks import save_tables
from siftline.sources.tables import ORDER_FILES
from siftline.workspace import scratch_path


def scan_files(files: DataFrame) -> DataFrame:
    """Parse each file using its own header and return all records with string columns."""
    return read_records(ensure_parallelism(files, "file_id"), [*ORDER_COLUMNS, "note"])


def scan_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply ``scan_files`` to a directory of uploaded order files."""
    return scan_files(read_csv_documents(spark, input_dir))


def ingest_files(files: DataFrame, output_dir: str, strict: bool = False) -> DataFrame:
    """Write the typed ``orders`` table and the ``refused_files`` table; return the saved orders.

    A file is rejected if its header lacks a required column. With ``strict``, that fails the job.
    """
    if strict:
        require_header_columns(files, REQUIRED_COLUMNS)
    validated = with_absent_columns(
        ensure_parallelism(files, "file_id"), REQUIRED_COLUMNS
    )
    has_valid_header = size("absent_columns") == 0
    orders = cast_order_columns(
        read_records(validated.filter(has_valid_header), ORDER_COLUMNS)
    )
    tables = {
        "orders": orders.withColumn("order_date", col("order_date").cast("date")),
        "refused_files": validated.filter(~has_valid_header),
    }
    return save_tables(tables, output_dir)["orders"]


def run_order_ingest(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load a directory of uploaded order files into one typed table."""
    return ingest_files(read_csv_documents(spark, input_dir), output_dir, strict)


def scan_csv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all uploaded files by column name, with every field as a string."""
    return scan_files(ORDER_FILES.load(spark, data_dir))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to detect schema drift across uploads."""
    return infer_column_types(
        ensure_parallelism(ORDER_FILES.load(spark, data_dir), "file_id")
    )


def check_required_columns(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report each file's missing required columns. With ``strict``, raise if any are missing."""
    files = ORDER_FILES.load(spark, data_dir)
    if strict:
        require_header_columns(files, REQUIRED_COLUMNS)
    return with_absent_columns(files, REQUIRED_COLUMNS).select(
        "file_id",
        "file_name",
        (size("absent_columns") == 0).alias("accepted"),
        array_join("absent_columns", ",").alias("missing_columns"),
    )


def ingest_order_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the files with valid headers into one typed table and return its rows."""
    output_dir = output_dir or scratch_path(spark, "order-files")
    return ingest_files(ORDER_FILES.load(spark, data_dir), output_dir)
