"""Parse whole CSV documents stored in a string column, each with its own header.

Spark's CSV reader applies one schema to all input files. These functions instead take a DataFrame
with ``file_id`` and ``csv_text`` columns and parse it with regular expressions, so each document
uses its own header and a malformed document does not affect the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    when,
)

from siftline.errors import MissingColumnsError
from siftline.functions.csv_text import FIELD_PATTERN, split_fields
from siftline.functions.parsing import (
    empty_to_null,
    parse_date,
    parse_decimal,
    parse_integer,
)
from siftline.operators.evaluation import with_column_once
from siftline.sources.documents import read_documents

_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_RECORD_PATTERN = (
    rf"{_BYTE_ORDER_MARK}(?:\r?\n)*+({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)"
)


def read_csv_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of CSV files as ``file_id``, ``file_name`` and ``csv_text``."""
    return read_documents(spark, input_dir).withColumnRenamed("text", "csv_text")


def with_absent_columns(documents: DataFrame, required: Sequence[str]) -> DataFrame:
    """Add ``absent_columns``, the sorted missing required columns. Parses only the header."""
    missing = array_except(lit(sorted(required)), _parse_header())
    return with_column_once(documents, "absent_columns", missing)


def require_header_columns(documents: DataFrame, required: Sequence[str]) -> None:
    """Raise ``MissingColumnsError`` listing the required columns missing from any header."""
    missing = with_absent_columns(documents, required).select(explode("absent_columns"))
    missing_names = [row[0] for row in missing.distinct().collect()]
    if missing_names:
        raise MissingColumnsError(missing_names)


def read_records(documents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``file_id``, a 1-based ``record_no`` and the given columns as untrimmed strings.

    A value is null if its column is missing from the header or the record has too few fields.
    """
    positions = array(
        *(array_position("header", name).cast("int") - 1 for name in columns)
    )
    values = (
        get("fields", col("positions")[index]).alias(name)
        for index, name in enumerate(columns)
    )
    with_header = documents.withColumn("header", _parse_header()).withColumn(
        "positions", positions
    )
    return (
        _split_records(with_header, "positions")
        .filter(col("record_no") > 0)
        .select("file_id", "record_no", *values)
    )


def infer_column_types(documents: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each document.

    Returns ``file_id``, a 1-based ``col_no``, ``column_name``, ``inferred_type`` (``bigint``,
    ``double``, ``date`` or ``string``), ``n_values`` and ``n_missing``.
    """
    # Keep the header row so that a document with no data rows still reports its columns.
    is_data = col("record_no") > 0
    cells = (
        _split_records(documents.withColumn("header", _parse_header()), "header")
        .select("file_id", "record_no", posexplode(arrays_zip("header", "fields")))
        .filter(col("col.header").isNotNull())
        .withColumn("value", when(is_data, empty_to_null(col("col.fields"))))
    )
    value, n_values = col("value"), count("value")
    inferred_type = (
        when(n_values == 0, "string")
        .when(count(parse_integer(value)) == n_values, "bigint")
        .when(count(parse_decimal(value)) == n_values, "double")
        .when(count(parse_date(value)) == n_values, "date")
        .otherwise("string")
    )
    return cells.groupBy(
        "file_id",
        (col("pos") + 1).alias("col_no"),
        col("col.header").alias("column_name"),
    ).agg(
        inferred_type.alias("inferred_type"),
        n_values.alias("n_values"),
        (count_if(is_data) - n_values).alias("n_missing"),
    )


def _extract_first_record() -> Column:
    return regexp_extract("csv_text", _RECORD_PATTERN, 1)


def _parse_header() -> Column:
    return when(
        _extract_first_record() != "", split_fields(_extract_first_record())
    ).otherwise(array())


def _split_records(documents: DataFrame, extra_col: str) -> DataFrame:
    """Return the ``fields`` of each non-empty record; the header has ``record_no`` 0."""
    # The pattern skips empty lines, so empty matches occur only at the end of the text.
    records = regexp_extract_all("csv_text", lit(_RECORD_PATTERN), 1)
    return (
        documents.select(
            "file_id", extra_col, posexplode(records).alias("record_no", "record")
        )
        .filter(col("record") != "")
        .withColumn("fields", split_fields(col("record")))
        .drop("record")
    )
