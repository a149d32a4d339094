"""Parse CSV and JSON Lines input that may contain malformed records.

Spark's built-in readers fill the missing fields of a malformed record with nulls, and a null parent
would move the node to the root. This module parses each line separately with a corrupt-record
column, so a malformed line keeps its raw text, has all fields null, and cannot affect other lines.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    forall,
    from_csv,
    from_json,
    inline,
    isnull,
    lit,
    replace,
    schema_of_variant,
    split,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, StructType

# Columns added by ``parse_lines``: the raw line and its parse error, if any.
ORIGINAL_COLUMN = "original"
FAULT_COLUMN = "fault"

_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


@dataclass(frozen=True)
class Csv:
    r"""CSV with fields in schema order. An empty field is null, and ``""`` is the empty string.

    ``escape`` escapes a quote in a quoted field: another quote (RFC 4180) or a backslash (Spark's
    default when writing). With ``escaped_breaks``, line breaks are encoded as ``\n`` and ``\r``
    and a backslash as ``\\``. Any line containing only the column names is skipped as a header.
    """

    separator: str = ","
    escape: str = '"'
    escaped_breaks: bool = False

    def is_header(self, line: Column, schema: StructType) -> Column:
        return replace(line, lit('"')) == self.separator.join(schema.names)

    def is_whole(self, line: Column, schema: StructType) -> Column:
        """Check that all quotes are closed, since the parser accepts truncated quoted values."""
        separator = re.escape(self.separator)
        escape = re.escape(self.escape)
        escape_pattern = '""' if self.escape == '"' else f"{escape}."
        # Spark's parser treats an unquoted U+FFFF as the end of a record.
        field_pattern = (
            f'(?:"(?:[^"{escape}]++|{escape_pattern})*+"|[^"{separator}\\uFFFF]*+)'
        )
        return line.rlike(f"(?s)\\A{field_pattern}(?:{separator}{field_pattern})*+\\z")

    def parse(self, line: Column, schema: StructType) -> Column:
        # Lines never contain a line feed, so no quoted value can match this nullValue.
        options = {
            "sep": self.separator,
            "escape": self.escape,
            "nullValue": "\n",
            **_PERMISSIVE_OPTIONS,
        }
        # The parser drops NULs. Use a carriage return as a placeholder, as lines never contain one.
        return from_csv(
            replace(line, lit("\0"), lit("\r")), schema.simpleString(), options
        )

    def text(self, value: Column) -> Column:
        def unescape_line_breaks(part: Column) -> Column:
            return replace(replace(part, lit(r"\n"), lit("\n")), lit(r"\r"), lit("\r"))

        value = replace(value, lit("\r"), lit("\0"))
        if not self.escaped_breaks:
            return value
        return array_join(transform(split(value, r"\\\\"), unescape_line_breaks), "\\")


@dataclass(frozen=True)
class JsonLines:
    """One JSON object per line. Missing fields are null, and extra fields are ignored."""

    def is_header(self, line: Column, schema: StructType) -> Column:
        return lit(False)

    def is_whole(self, line: Column, schema: StructType) -> Column:
        """Check that the line is one JSON value with no duplicate keys or mistyped string fields.

        The parser would ignore anything after the first value and coerce any value to a string.
        """
        string_fields = [
            field.name for field in schema if isinstance(field.dataType, StringType)
        ]

        def is_single_record(json_array: Column) -> Column:
            def get_variant_type(path: str) -> Column:
                return schema_of_variant(try_variant_get(json_array, path, "variant"))

            is_valid = (
                get_variant_type("$[1]").eqNullSafe("BOOLEAN")
                & get_variant_type("$[2]").isNull()
            )
            for name in string_fields:
                is_valid &= coalesce(
                    get_variant_type(f"$[0].{name}").isin("STRING", "VOID"), lit(True)
                )
            return is_valid

        json_array = try_parse_json(concat(lit("["), line, lit(",true]")))
        return forall(array(json_array), is_single_record)

    def parse(self, line: Column, schema: StructType) -> Column:
        return from_json(line, schema, _PERMISSIVE_OPTIONS)

    def text(self, value: Column) -> Column:
        return value


TextFormat = Csv | JsonLines
TEXT_FORMATS: dict[str, TextFormat] = {
    "csv": Csv(),
    "spark-csv": Csv(escape="\\"),
    "escaped-csv": Csv(escaped_breaks=True),
    "tsv": Csv(separator="\t"),
    "json": JsonLines(),
}


def text_format(file_format: str | TextFormat) -> TextFormat | None:
    """Resolve ``file_format`` to a ``TextFormat``, or None if it is not a line-based format."""
    return (
        TEXT_FORMATS.get(file_format) if isinstance(file_format, str) else file_format
    )


def parse_lines(
    lines: DataFrame, file_format: TextFormat, schema: str, required: Sequence[str] = ()
) -> DataFrame:
    """Parse each non-blank ``value`` into the ``schema`` columns plus ``original`` and ``fault``.

    For a malformed line, all schema columns are null and ``fault`` is the first matching error:
    ``bad_utf8``; ``bad_syntax``, such as an unclosed quote or brace; ``bad_fields``, for too few,
    too many or mistyped fields; ``missing_value``, for a null in a ``required`` column. Supports
    both batch and streaming input.
    """
    record_schema = StructType.fromDDL(schema)
    line = col(ORIGINAL_COLUMN)
    records = lines.select(col("value").alias(ORIGINAL_COLUMN))
    records = records.where(
        line.rlike(r"\S") & ~file_format.is_header(line, record_schema)
    )
    parse_result = struct(
        file_format.parse(
            line, StructType([*record_schema]).add(_CORRUPT_RECORD_COLUMN, "string")
        ).alias("record"),
        file_format.is_whole(line, record_schema).alias("is_whole"),
    )
    # The generator blocks predicate pushdown, so each line is parsed once however it is used.
    parsed = records.select(line, inline(array(parse_result)))
    is_missing_required = " OR ".join(
        ["false", *(f"record.{name} IS NULL" for name in required)]
    )
    fault = f"""CASE WHEN NOT is_valid_utf8({ORIGINAL_COLUMN}) THEN 'bad_utf8'
                     WHEN NOT is_whole THEN 'bad_syntax'
                     WHEN record.{_CORRUPT_RECORD_COLUMN} IS NOT NULL THEN 'bad_fields'
                     WHEN {is_missing_required} THEN 'missing_value' END"""

    def extract_field(name: str) -> Column:
        value = when(isnull(FAULT_COLUMN), col("record")[name])
        is_string = isinstance(record_schema[name].dataType, StringType)
        return (file_format.text(value) if is_string else value).alias(name)

    return parsed.withColumn(FAULT_COLUMN, expr(fault)).select(
        *map(extract_field, record_schema.names), line, FAULT_COLUMN
    )
