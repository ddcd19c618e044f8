"""Read UTF-8 CSV files by column name, and write them so that values round-trip unchanged.

Each file is parsed using its own header, with the same rules regardless of file size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    lower,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from siftline.errors import require_columns
from siftline.functions.csv_text import Aliases, parse_header, split_fields
from siftline.functions.numeric import nan_to_null
from siftline.functions.parsing import (
    empty_to_null,
    parse_date,
    parse_decimal,
    parse_integer,
)
from siftline.functions.text import deduplicate_column_names
from siftline.operators.evaluation import with_column_once
from siftline.sources.csv_records import CsvRecords, read_lines

# RFC 4180: embedded quotes are doubled, and neither backslash nor NUL is an escape character.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def parse_lines(
    lines: DataFrame,
    required: Sequence[str] = (),
    optional: Sequence[str] | None = None,
    aliases: Aliases | None = None,
    position_col: str | None = None,
) -> DataFrame:
    """Parse the output of ``with_file_metadata`` into one row of raw strings per record.

    Returns the ``required`` columns, which every header must contain, followed by the ``optional``
    columns (default: all others found). A value is null only if its column is missing from the
    file's header; ``position_col`` falls back to the record's position in read order instead.
    Empty and duplicate column names are disambiguated with a number.
    """
    records = CsvRecords(lines)
    names = parse_header(col("header"), aliases)
    headers = records.headers().select(names.alias("names"))
    if required:
        missing = headers.select(explode(array_except(lit(list(required)), "names")))
        require_columns((), missing.agg(collect_set("col")).first()[0])
    if optional is None:
        min_positions = (
            headers.select(posexplode("names")).groupBy("col").min("pos").collect()
        )
        optional = [
            name for name, _ in sorted(min_positions, key=lambda row: row[::-1])
        ]
    columns = list(dict.fromkeys([*required, *optional]))
    ordinals = transform(
        lit(columns).cast("array<string>"),
        lambda name: array_position(names, name).cast("int"),
    )

    def get_field(index: int) -> Column:
        ordinal = col("layout")[index]
        text = when(ordinal > 0, coalesce(get("fields", ordinal - 1), lit("")))
        is_position_col = columns[index] == position_col
        return (
            text.otherwise(col("position").cast("string")) if is_position_col else text
        )

    df = with_column_once(
        records.below_headers(ordinals), "fields", split_fields(col("record"))
    )
    return df.select(*map(get_field, range(len(columns)))).toDF(
        *deduplicate_column_names(columns)
    )


def read_text_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    optional: Sequence[str] | None = None,
) -> DataFrame:
    """Read a file or directory with ``parse_lines``, converting empty fields to null.

    A missing path or ``required`` column raises an error before any record is processed.
    """
    raw_df = parse_lines(read_lines(spark, path), required, optional)
    return raw_df.select(*map(empty_to_null, _columns(raw_df))).toDF(*raw_df.columns)


def read_typed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns of ``schema`` by name and cast them with ``cast_to_schema``."""
    names = StructType.fromDDL(schema).names
    return cast_to_schema(parse_lines(read_lines(spark, path), names, ()), schema)


def cast_to_schema(raw_df: DataFrame, schema: str) -> DataFrame:
    """Cast string columns to ``schema``. Empty strings, NaN and uncastable values become null."""
    columns = []
    for field in StructType.fromDDL(schema):
        value = empty_to_null(col(field.name)).try_cast(field.dataType)
        value = nan_to_null(value) if isinstance(field.dataType, DoubleType) else value
        columns.append(value.alias(field.name))
    return raw_df.select(columns)


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files, inferring the narrowest type for each column in an extra pass."""
    raw_df = read_text_csv(spark, path)
    candidates = [_candidate_casts(column) for column in _columns(raw_df)]
    counts = raw_df.agg(
        array(*(array(*map(count, casts)) for casts in candidates))
    ).first()[0]
    typed_columns = (
        casts[n_valid.index(n_valid[-1])] for casts, n_valid in zip(candidates, counts)
    )
    return raw_df.select(*typed_columns).toDF(*raw_df.columns)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files, overwriting ``path``. Both null and ``''`` read back as null."""
    rows.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def _columns(rows: DataFrame) -> list[Column]:
    """Return all columns, quoting their names to handle dots and backticks."""
    return [col(f"`{name.replace('`', '``')}`") for name in rows.columns]


def _candidate_casts(text: Column) -> list[Column]:
    """Return candidate casts, narrowest first. The first one matches an all-null column."""
    integer = parse_integer(text)
    is_non_finite = text.rlike(r"\A(?:NaN|[+-]?Inf(?:inity)?)\z")
    return [
        lit(None).cast("string"),
        integer.try_cast("int"),
        integer,
        when(is_non_finite, text.try_cast("double")).otherwise(parse_decimal(text)),
        when(lower(text).isin("true", "false"), text.try_cast("boolean")),
        parse_date(text),
        when(parse_date(text.substr(1, 10)).isNotNull(), text.try_cast("timestamp")),
        text,
    ]
