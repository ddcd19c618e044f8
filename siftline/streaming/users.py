"""Streaming validation of user API responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siftline.operators.validation import ERRORS_TYPE
from siftline.plans.users import USER, ValidatedUsers, split_pages_by_validity
from siftline.sources.batch_tables import BatchTable
from siftline.sources.tables import USER_PAGES
from siftline.streaming.arrivals import Arrivals
from siftline.workspace import run_concurrently

_SCHEMAS = {
    "users": f"page_id bigint, idx int, {USER.table_schema}",
    "quarantine": f"page_id bigint, idx int, record_json string, errors {ERRORS_TYPE}",
    "unusable_pages": f"{USER_PAGES.schema}, verdict string",
}


def validate_user_stream(
    spark: SparkSession, pages: Arrivals, output_dir: str
) -> StreamingQuery:
    """Write each record once to ``users`` or ``quarantine``, and bad pages to ``unusable_pages``."""
    tables = _output_tables(spark, output_dir)

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        outputs = vars(split_pages_by_validity(batch_df))
        run_concurrently(
            spark,
            [partial(tables[name].write, batch_id, outputs[name]) for name in tables],
        )

    return pages.each_batch(
        spark, USER_PAGES.schema, output_dir, write_batch, ["page_id", "body"]
    )


def read_validated_users(spark: SparkSession, output_dir: str) -> ValidatedUsers:
    """Read the tables written by ``validate_user_stream``."""
    tables = _output_tables(spark, output_dir)
    return ValidatedUsers(**{name: table.read() for name, table in tables.items()})


def _output_tables(spark: SparkSession, output_dir: str) -> dict[str, BatchTable]:
    return {
        name: BatchTable(spark, f"{output_dir}/{name}", schema)
        for name, schema in _SCHEMAS.items()
    }
