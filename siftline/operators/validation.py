"""Declarative record validation, evaluated as column expressions over whole tables.

A schema is a ``Record`` of ``Field`` objects::

    Record(Field("id", INTEGER), Field("price", NUMBER, [greater_than(0)]))

Validation adds two columns to every row: ``record``, the typed values, and ``errors``, an array
of ``(field, kind, message)`` that is empty for a valid row. Every invalid field is reported, each
with its first error only: ``missing``, then ``type``, then the kind of the first violated rule.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from siftline.errors import require_columns
from siftline.functions import json_values, parsing
from siftline.functions.text import full_match
from siftline.operators.evaluation import with_column_once

ERRORS_TYPE = "array<struct<field: string, kind: string, message: string>>"
WHOLE_RECORD = "$"

ColumnFunction = Callable[[Column], Column]
Path = tuple[str, ...]


@dataclass(frozen=True)
class ScalarType:
    """A scalar field type. Both parsers return null on a type mismatch."""

    description: str
    spark_type: str
    from_json: ColumnFunction
    from_text: ColumnFunction


TEXT = ScalarType("a string", "string", json_values.as_string, lambda text: text)
INTEGER = ScalarType(
    "an integer", "bigint", json_values.as_integer, parsing.parse_integer
)
BOOLEAN = ScalarType(
    "true or false", "boolean", json_values.as_boolean, parsing.parse_boolean
)
NUMBER = ScalarType("a number", "double", json_values.as_number, parsing.parse_decimal)
DATE = ScalarType(
    "a real yyyy-MM-dd date", "date", json_values.as_date, parsing.parse_date
)
WHOLE_NUMBER = ScalarType(
    "a whole number", "bigint", json_values.as_whole_number, parsing.parse_whole_number
)


@dataclass(frozen=True)
class CheckRule:
    """A rule that rejects a typed value unless ``passes`` is true for it."""

    kind: str
    message: str
    passes: ColumnFunction


@dataclass(frozen=True)
class TransformRule:
    """A rule that transforms a typed value. Subsequent rules and the output use the result."""

    apply: ColumnFunction


Rule = CheckRule | TransformRule


def between(min_value: float, max_value: float) -> CheckRule:
    """Require a value within inclusive bounds."""
    message = f"must be from {min_value} to {max_value}"
    return CheckRule(
        "range", message, lambda value: value.between(min_value, max_value)
    )


def greater_than(bound: float) -> CheckRule:
    """Require a value strictly greater than ``bound``."""
    return CheckRule("range", f"must be above {bound}", lambda value: value > bound)


def matches(pattern: str, description: str) -> CheckRule:
    """Require a string that fully matches a regular expression."""
    return CheckRule(
        "pattern", f"must be {description}", lambda value: full_match(value, pattern)
    )


@dataclass(frozen=True)
class ListOf:
    """A JSON array of scalars. The field's rules apply to each item."""

    item: ScalarType
    description = "an array"

    @property
    def spark_type(self) -> str:
        return f"array<{self.item.spark_type}>"

    def from_json(self, value: Column) -> Column:
        return json_values.as_array(value)


@dataclass(frozen=True)
class Field:
    """A schema field. Optional fields may be absent but not null; absent lists default to empty."""

    name: str
    type: ScalarType | ListOf | Record
    rules: Sequence[Rule] = ()
    optional: bool = False


class Record:
    """The schema of a JSON object or table row. Extra keys and columns are ignored."""

    description = "an object"

    def __init__(self, *fields: Field):
        self.fields = fields

    @property
    def spark_type(self) -> str:
        field_ddls = (
            f"`{field.name}`: {field.type.spark_type}" for field in self.fields
        )
        return f"struct<{', '.join(field_ddls)}>"

    @property
    def table_schema(self) -> str:
        """The DDL schema string, with one column per field."""
        return ", ".join(
            f"`{field.name}` {field.type.spark_type}" for field in self.fields
        )

    def from_json(self, value: Column) -> Column:
        return when(json_values.is_object(value), True)

    def with_rules(self, path: str, *rules: Rule) -> Record:
        """Return a copy with ``rules`` appended to the field at the dotted ``path``."""
        name, _, nested_path = path.partition(".")
        target = next((field for field in self.fields if field.name == name), None)
        if target is None or isinstance(target.type, Record) != bool(nested_path):
            raise KeyError(f"no field that takes rules at {path}")
        if nested_path:
            updated = replace(target, type=target.type.with_rules(nested_path, *rules))
        else:
            updated = replace(target, rules=(*target.rules, *rules))
        return Record(*(updated if field is target else field for field in self.fields))

    def walk(self, parent: Path = ()) -> Iterator[tuple[Path, Field]]:
        """Yield ``(path, field)`` for every field, including nested fields."""
        for field in self.fields:
            yield (*parent, field.name), field
            if isinstance(field.type, Record):
                yield from field.type.walk((*parent, field.name))


def validate_json(df: DataFrame, column: str, schema: Record) -> DataFrame:
    """Validate the variant ``column`` and replace it with ``record`` and ``errors``.

    A non-object value produces a single error at the root path ``$``.
    """
    fields = dict(schema.walk())
    document = col(column)
    parsed_df = df.withColumns(
        {
            _raw_column_name(path): json_values.get_json_field(document, *path)
            for path in fields
        }
    ).withColumns(
        {
            _typed_column_name(path): field.type.from_json(col(_raw_column_name(path)))
            for path, field in fields.items()
        }
    )
    record, errors = _validate_record(schema, ())
    root_type_error = array(
        _build_error_struct(lit(WHOLE_RECORD), "type", "must be an object")
    )
    errors = when(json_values.is_object(document), errors).otherwise(root_type_error)
    return _with_validation_result(
        parsed_df, [name for name in df.columns if name != column], record, errors
    )


def validate_text(df: DataFrame, schema: Record) -> DataFrame:
    """Validate flat string columns, adding ``record`` and ``errors``. Empty strings are missing."""
    fields = dict(schema.walk())
    if not all(isinstance(field.type, ScalarType) for field in fields.values()):
        raise TypeError("a table of text has no nested fields")
    require_columns(df.columns, (field.name for field in schema.fields))
    parsed_df = df.withColumns(
        {
            _raw_column_name(path): parsing.empty_to_null(col(field.name))
            for path, field in fields.items()
        }
    ).withColumns(
        {
            _typed_column_name(path): field.type.from_text(col(_raw_column_name(path)))
            for path, field in fields.items()
        }
    )
    return _with_validation_result(parsed_df, df.columns, *_validate_record(schema, ()))


def is_valid() -> Column:
    """Return whether a validated row has no errors."""
    return size("errors") == 0


def failing_fields() -> Column:
    """Return a validated row's error paths as a comma-separated string, sorted by code point."""
    return array_join(sort_array("errors.field"), ",")


def get_valid_records(validated_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the valid rows, selecting ``keep_cols`` followed by the typed fields."""
    return validated_df.filter(is_valid()).select(*keep_cols, "record.*")


def get_rejected_records(validated_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the invalid rows, selecting ``keep_cols`` followed by ``errors``."""
    return validated_df.filter(~is_valid()).select(*keep_cols, "errors")


def explode_errors(validated_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per error, with ``keep_cols``, ``field``, ``kind`` and ``message``."""
    return validated_df.select(*keep_cols, inline("errors"))


def _raw_column_name(path: Path) -> str:
    return "/".join(("_raw", *path))


def _typed_column_name(path: Path) -> str:
    return "/".join(("_typed", *path))


def _build_error_struct(field_path: Column, kind: str, message: str) -> Column:
    return struct(
        field_path.alias("field"),
        lit(kind).alias("kind"),
        lit(message).alias("message"),
    )


def _with_validation_result(
    parsed_df: DataFrame, keep_cols: Sequence[str], record: Column, errors: Column
) -> DataFrame:
    # array_compact and its argument are interpreted (no codegen), so compute the array separately.
    validated_df = with_column_once(
        parsed_df.withColumn("record", record), "errors", errors
    )
    return validated_df.select(
        *keep_cols, "record", array_compact("errors").alias("errors")
    )


def _validate_record(schema: Record, parent: Path) -> tuple[Column, Column]:
    """Return the typed struct and its error array, with null entries for values that pass."""
    results = [_validate_field(field, (*parent, field.name)) for field in schema.fields]
    values = (
        value.alias(field.name) for field, (value, _) in zip(schema.fields, results)
    )
    return struct(*values), concat(*(errors for _, errors in results))


def _validate_field(field: Field, path: Path) -> tuple[Column, Column]:
    typed_col = col(_typed_column_name(path))
    field_path = lit(".".join(path))
    missing_error = (
        None
        if field.optional
        else _build_error_struct(field_path, "missing", "is required")
    )
    error = when(col(_raw_column_name(path)).isNull(), missing_error).when(
        typed_col.isNull(),
        _build_error_struct(field_path, "type", f"must be {field.type.description}"),
    )
    if isinstance(field.type, ScalarType):
        value, error = _apply_rules(typed_col, error, field.rules, field_path)
        return value, array(error)
    if isinstance(field.type, Record):
        nested_record, nested_errors = _validate_record(field.type, path)
        value = when(typed_col, nested_record)
    else:
        value, nested_errors = _validate_items(
            typed_col, field.type.item, field.rules, field_path
        )
    return value, when(typed_col.isNull(), array(error)).otherwise(nested_errors)


def _validate_items(
    items: Column, item_type: ScalarType, rules: Sequence[Rule], field_path: Column
) -> tuple[Column, Column]:
    def validate_item(item: Column, index: Column) -> tuple[Column, Column]:
        item_path = concat_ws(".", field_path, index)
        type_error = _build_error_struct(
            item_path, "type", f"must be {item_type.description}"
        )
        return _apply_rules(item, when(item.isNull(), type_error), rules, item_path)

    typed_items = transform(items, item_type.from_json)
    values = transform(typed_items, lambda item, index: validate_item(item, index)[0])
    errors = transform(typed_items, lambda item, index: validate_item(item, index)[1])
    return coalesce(values, array()), errors


def _apply_rules(
    value: Column, error: Column, rules: Sequence[Rule], field_path: Column
) -> tuple[Column, Column]:
    """Apply rules in order, transforming ``value`` or extending the ``when`` chain in ``error``."""
    for rule in rules:
        if isinstance(rule, TransformRule):
            value = when(value.isNotNull(), rule.apply(value))
        else:
            is_violated = ~rule.passes(value).eqNullSafe(True)
            error = error.when(
                is_violated, _build_error_struct(field_path, rule.kind, rule.message)
            )
    return value, error
