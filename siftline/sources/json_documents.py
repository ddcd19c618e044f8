"""JSON API responses that wrap their records in an envelope: ``{"results": [...]}``.

The functions take a table with the columns ``page_id`` and ``body``. One outsized value does not
cost a page its records: see ``within_parser_limits``.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    from_json,
    is_variant_null,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_replace,
    struct,
    to_json,
    when,
)

from siftline.errors import DataError
from siftline.functions.json_values import (
    as_array,
    as_string,
    is_object,
    get_json_field,
    parse_json_strict,
    apply_parser_limits,
)
from siftline.operators.evaluation import let, with_column_once
from siftline.sources.documents import read_documents

RECORDS_KEY = "results"
STATUS_OK = "ok"

# Spark's size limit for a single parsed JSON value.
MAX_PAGE_BYTES = 128 * 1024 * 1024

_LOSSY_DOUBLE_PATTERN = r"[0-9](?:[0-9.]{16}|[eE][-+]?[0-9]{3})"
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([-+.0-9eE]++)'
_NUMBER_MARKER = f"number-{uuid.uuid4().hex}:"


def read_json_documents(
    spark: SparkSession, input_dir: str, json_lines: bool = False, strict: bool = False
) -> DataFrame:
    """Read a directory of responses as ``page_id``, ``file_name`` and ``body``.

    Reads one response per file, or one per non-empty line with ``json_lines``. With ``strict``, an
    unusable response raises ``DataError``.
    """
    if json_lines:
        lines = spark.read.text(input_dir, recursiveFileLookup=True).filter(
            col("value") != ""
        )
        documents = lines.select(
            monotonically_increasing_id(), "_metadata.file_path", "value"
        )
    else:
        documents = read_documents(spark, input_dir)
    pages = documents.toDF("page_id", "file_name", "body")
    return require_usable_pages(pages) if strict else pages


def explode_pages(pages: DataFrame, with_text: bool = False) -> DataFrame:
    """Explode pages into one row per record. A page with no records yields a row with null ``idx``.

    Returns ``page_id``, the page's parse status (``verdict``), a 0-based ``idx``, the variant
    ``element``, and ``unusable_page``, a struct of the input row (null if the status is ``ok``).
    The other statuses are ``not_json``, ``not_object``, ``no_results`` and ``too_large``. The last
    marks a page over ``MAX_PAGE_BYTES`` that failed to parse but may still be valid JSON.

    ``with_text`` adds ``record_json``. This requires a second parse, because a variant serializes
    ``1.0`` as ``1``, which could hide the reason a record was rejected.
    """
    page_cols = ("page_id", "verdict", "unusable_page")
    parsed = _parse_envelopes(pages)
    if not with_text:
        return parsed.select(
            *page_cols, posexplode_outer("elements").alias("idx", "element")
        )
    body = coalesce("_parsed.rewritten", "body")
    raw_json = from_json(_escape_numbers(body), f"{RECORDS_KEY} array<string>")
    pairs = arrays_zip(
        col("elements").alias("element"), raw_json[RECORDS_KEY].alias("text")
    )
    element = col("pair.element")
    # from_json strips the quotes from string elements and returns SQL NULL for null elements.
    needs_to_json = ~is_object(element) & (
        is_variant_null(element) | as_string(element).isNotNull()
    )
    text = when(needs_to_json, to_json(element)).otherwise(
        _unescape_numbers(col("pair.text"))
    )
    return parsed.select(
        *page_cols, posexplode_outer(pairs).alias("idx", "pair")
    ).select(*page_cols, "idx", element, text.alias("record_json"))


def is_record() -> Column:
    """Return whether a row from ``explode_pages`` represents a record."""
    return col("idx").isNotNull()


def unusable_pages(parsed: DataFrame) -> DataFrame:
    """Return the parsed pages that have no records array, along with their ``verdict``."""
    return parsed.filter(col("verdict") != STATUS_OK).select(
        "unusable_page.*", "verdict"
    )


def require_usable_pages(pages: DataFrame) -> DataFrame:
    """Return ``pages``, or raise ``DataError`` with an example if any page is unusable."""
    example = unusable_pages(_parse_envelopes(pages)).drop("body").first()
    if example is not None:
        raise DataError(f"unusable JSON document: {example.asDict()}")
    return pages


def _parse_envelopes(pages: DataFrame) -> DataFrame:
    document = col("_parsed.document")
    status = (
        when(document.isNull() & (octet_length("body") > MAX_PAGE_BYTES), "too_large")
        .when(document.isNull(), "not_json")
        .when(~is_object(document), "not_object")
        .when(col("elements").isNull(), "no_results")
        .otherwise(STATUS_OK)
    )
    return (
        with_column_once(pages, "_parsed", _parse_page(col("body")))
        .withColumn("elements", as_array(get_json_field(document, RECORDS_KEY)))
        .withColumn("verdict", status)
        .withColumn(
            "unusable_page", when(col("verdict") != STATUS_OK, struct(*pages.columns))
        )
    )


def _parse_page(body: Column) -> Column:
    """Return the parsed ``document``, plus the ``rewritten`` text if parsing needed a retry."""

    def attempt_parse(acc: Column, is_retry: Column) -> Column:
        def parse(text: Column) -> Column:
            rewritten = when(is_retry, text).alias("rewritten")
            return struct(parse_json_strict(text).alias("document"), rewritten)

        text = when(is_retry, apply_parser_limits(body)).otherwise(body)
        return when(acc["document"].isNull(), let(text, parse)).otherwise(acc)

    initial_value = lit(None).cast("struct<document: variant, rewritten: string>")
    return aggregate(lit([False, True]), initial_value, attempt_parse)


def _escape_numbers(body: Column) -> Column:
    """Escape numbers as tagged strings if ``from_json``'s conversion to double could alter any."""
    escaped = regexp_replace(body, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    return when(body.rlike(_LOSSY_DOUBLE_PATTERN), escaped).otherwise(body)


def _unescape_numbers(text: Column) -> Column:
    unescaped = regexp_replace(text, f'"?{_NUMBER_MARKER}([^"]++)"?', "$1")
    return when(text.contains(_NUMBER_MARKER), unescaped).otherwise(text)
