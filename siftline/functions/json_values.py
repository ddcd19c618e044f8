"""Strict JSON parsing and typed access to variant values.

The ``as_`` functions return null on a JSON type mismatch, whereas Spark's variant casts would
coerce ``true`` or ``1.5`` to 1.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    concat,
    element_at,
    is_variant_null,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    schema_of_variant,
    sha2,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from siftline.functions.numeric import finite_or_null
from siftline.functions.parsing import parse_date, parse_decimal, parse_whole_number

# Slightly below the limits of Spark's JSON parser on string length, key length and nesting depth.
MAX_STRING_LENGTH = 19_000_000
MAX_NAME_LENGTH = 16_000
MAX_DEPTH = 500

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_TOKEN = rf'{_STRING}(?:[ \t\r\n]*+:)?+|[^"\[\]{{}}]++|.'


def parse_json_strict(text: Column) -> Column:
    """Parse text that is exactly one JSON value; return null for anything else.

    ``try_parse_json`` stops after the first value and ignores trailing content. To detect it, the
    text is wrapped in an array with its own hash as a sentinel: the sentinel is parsed as the
    second element only if there is no trailing content.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    unwrapped = transform(
        array(wrapped),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )
    return element_at(unwrapped, 1)


def apply_parser_limits(text: Column) -> Column:
    """Rewrite JSON text to fit Spark's parser limits; return null if it cannot exceed them.

    Oversized keys are replaced by their hash. Oversized strings become JSON null, as does content
    nested deeper than ``MAX_DEPTH``, which is not validated. Everything else is unchanged.
    """

    def replace_oversized_token(token: Column) -> Column:
        is_long_key = token.endswith(":") & (length(token) > MAX_NAME_LENGTH)
        return (
            when(~token.startswith('"'), token)
            .when(is_long_key, concat(lit('"'), sha2(token, 256), lit('":')))
            .when(length(token) > MAX_STRING_LENGTH, "null")
            .otherwise(token)
        )

    def track_depth(state: Column, token: Column) -> Column:
        """Record the indices of tokens that open or close a value nested beyond ``MAX_DEPTH``."""
        depth = (
            state["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        crosses_limit = depth + state["depth"] == 2 * MAX_DEPTH + 1
        boundaries = when(
            crosses_limit, array_append(state["cuts"], state["at"])
        ).otherwise(state["cuts"])
        return struct(
            (state["at"] + 1).alias("at"),
            depth.alias("depth"),
            boundaries.alias("cuts"),
        )

    def rebuild_json(tokens: Column) -> Column:
        def prune_and_join_tokens(state: Column) -> Column:
            def rewrite_token(token: Column, index: Column) -> Column:
                is_pruned = (
                    size(F.filter(state["cuts"], lambda boundary: boundary < index)) % 2
                    == 1
                )
                is_boundary = array_contains(state["cuts"], index)
                return (
                    when(is_pruned, "")
                    .when(is_boundary, "null")
                    .otherwise(replace_oversized_token(token))
                )

            return array_join(transform(tokens, rewrite_token), "")

        initial_state = struct(lit(0), lit(0), array())
        initial_state = initial_state.cast(
            "struct<at: int, depth: int, cuts: array<int>>"
        )
        return aggregate(tokens, initial_state, track_depth, prune_and_join_tokens)

    may_exceed_depth = regexp_count(text, lit(r"[\[{]")) > MAX_DEPTH
    tokens = regexp_extract_all(text, lit(_TOKEN), 0)
    rewritten = transform(array(tokens), rebuild_json)[0]
    return when((length(text) > MAX_NAME_LENGTH) | may_exceed_depth, rewritten)


def get_json_field(value: Column, *keys: str) -> Column:
    """Extract a nested field. A missing key returns SQL null, which is distinct from JSON null."""
    return try_variant_get(
        value, "$" + "".join(f'["{key}"]' for key in keys), "variant"
    )


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object, without traversing its fields."""
    return value.try_cast("struct<_: variant>").isNotNull()


def json_type(value: Column) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    spark_type = schema_of_variant(value)
    return (
        when(is_object(value), "object")
        .when(as_array(value).isNotNull(), "array")
        .when(is_variant_null(value), "null")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def as_array(value: Column) -> Column:
    """Read a JSON array as an array of variants."""
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    """Read a JSON string."""
    return _cast_if_type_matches(value, "STRING")


def as_integer(value: Column) -> Column:
    """Read a JSON number that has no decimal point or exponent."""
    return _cast_if_type_matches(value, "BIGINT")


def as_boolean(value: Column) -> Column:
    """Read JSON ``true`` or ``false``."""
    return _cast_if_type_matches(value, "BOOLEAN")


def as_number(value: Column) -> Column:
    """Read a JSON number or a numeric string as a finite double."""
    spark_type = schema_of_variant(value)
    return when(spark_type == "STRING", parse_decimal(value.cast("string"))).when(
        spark_type != "BOOLEAN", finite_or_null(value.try_cast("double"))
    )


def as_whole_number(value: Column) -> Column:
    """Read a whole number, quoted or not: ``12``, ``12.0`` or ``"12"``."""
    return parse_whole_number(value.cast("string"))


def as_date(value: Column) -> Column:
    """Read a string containing a valid ``yyyy-MM-dd`` date."""
    return parse_date(value.cast("string"))


def _cast_if_type_matches(value: Column, spark_type: str) -> Column:
    return when(schema_of_variant(value) == spark_type, value.try_cast(spark_type))
