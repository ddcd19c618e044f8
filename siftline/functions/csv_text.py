"""Column expressions for parsing the CSV dialect shared by all readers.

Fields are comma-delimited. A field that starts with a double quote extends to the closing quote and
may contain commas, line breaks and doubled quotes. Outside a quoted field, LF or CRLF terminates
the record. Every other character, including a backslash or a lone CR, is literal text.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_position,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

_QUOTED = r'(?:"[^"]*+")*+'
FIELD_PATTERN = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"

# Maps a canonical column name to the alias accepted when the header lacks that name.
Aliases = Mapping[str, str]


def split_fields(record: Column) -> Column:
    """Split a record, given without its line terminator, into untrimmed and unquoted fields."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(record, ",")
    )


def parse_header(header: Column, aliases: Aliases | None = None) -> Column:
    """Parse a header record into unique column names."""
    fields = split_fields(header)

    def resolve_column_name(field: Column, index: Column) -> Column:
        needs_suffix = (field == "") | (array_position(fields, field) <= index)
        name = when(needs_suffix, concat(field, lit("_c"), index.cast("string")))
        for canonical, alias in (aliases or {}).items():
            name = name.when(
                (field == alias) & ~array_contains(fields, canonical), canonical
            )
        return name.otherwise(field)

    return transform(fields, resolve_column_name)


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Return whether a line ends inside a quoted field, given whether it starts inside one."""
    text = concat(lit('"'), line) if starts_inside else line
    has_unclosed_quote = text.rlike(rf'\A(?:{_QUOTED}(?!")[^,]*+,)*+{_QUOTED}"[^"]*+\z')
    return when(line.contains('"'), has_unclosed_quote).otherwise(starts_inside)


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)
