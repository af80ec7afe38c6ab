"""Strict line parsers for vendor exports.

Spark's CSV and JSON readers are lenient: they round decimals, coerce numbers to strings and accept
stray quotes. Such lines should be quarantined instead, so each line is first split into string
fields, and every field must exactly match the format of its declared type.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame

from readerbase.functions import literal, literals
from readerbase.operators.frames import project
from readerbase.sources.schemas import (
    AFFILIATE_CLICKS,
    CREATED_AT,
    TIMESTAMP_TYPE,
    WEB_EVENTS,
    Field,
    Table,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_JSON_OBJECT_PATTERN = r"(?s)\A\s*\{.*\}\s*\z"
_JSON_TYPES = {"int": "BIGINT", "boolean": "BOOLEAN"}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def _parse_csv_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse CSV lines into a ``texts`` struct of strings, with empty fields as null.

    Also adds ``well_formed``, which is true when the quoting and field count are valid.
    """
    schema = ", ".join(f"{field.name} string" for field in fields)
    record_pattern = (
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(fields) - 1}}}\z"
    )
    flagged_df = project(
        lines, "*", well_formed=f"line_text RLIKE {literal(record_pattern)}"
    )
    texts_expr = f"""from_csv(if(well_formed, line_text, NULL), '{schema}', map('escape', '"'))"""
    return project(flagged_df, "*", texts=texts_expr)


def _parse_json_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse JSON lines into a ``texts`` struct of strings.

    Also adds ``well_formed``, which is true when the line is exactly one complete object and every
    non-null value has the expected JSON type.
    """
    schema = ", ".join(f"{field.name} variant" for field in fields)
    options = literals(chain.from_iterable(_STRICT_JSON_OPTIONS.items()))
    parse_expr = f"from_json(line_text, '{schema}, unparsed string', map({options}))"
    validity_checks = [
        f"line_text RLIKE {literal(_JSON_OBJECT_PATTERN)}",
        "object.unparsed IS NULL",
        # from_json ignores trailing content, so wrap the line in an array to detect it.
        "json_array_length(concat('[', line_text, ', 0]')) <=> 2",
        *(
            f"coalesce(schema_of_variant(object.{field.name}), 'VOID')"
            f" IN ('VOID', '{_JSON_TYPES.get(field.type, 'STRING')}')"
            for field in fields
        ),
    ]
    string_fields = ", ".join(
        f"string(object.{field.name}) AS {field.name}" for field in fields
    )
    return project(
        project(lines, "*", object=parse_expr),
        *lines.columns,
        well_formed=" AND ".join(validity_checks),
        texts=f"struct({string_fields})",
    )


@dataclass(frozen=True)
class ExportFormat:
    """A vendor's file format: one record per line, with all ``table`` columns but ``created_at``."""

    feed: str
    table: Table
    split: Callable[[DataFrame, Sequence[Field]], DataFrame]
    timestamp_form: str
    header_lines: int = 0

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse numbered lines into the table's columns and a ``malformed`` flag, skipping headers.

        Missing values are filled with their defaults. For a malformed line, all table columns are
        null except ``created_at``, which is the time its file landed.
        """
        fields = [field for field in self.table.fields if field != CREATED_AT]
        split_df = self.split(lines.filter(f"line_no > {self.header_lines}"), fields)
        typed_df = project(
            split_df, "*", **{field.name: self._value(field) for field in fields}
        )
        cast_failed = " OR ".join(
            f"texts.{f.name} IS NOT NULL AND {f.name} IS NULL" for f in fields
        )
        flagged_df = project(
            typed_df, "*", malformed=f"NOT well_formed OR {cast_failed}"
        )
        value_exprs = {
            field.name: f"if(malformed, NULL, coalesce({field.name}, {literal(field.default)}))"
            for field in fields
        }
        return project(
            flagged_df,
            *lines.columns,
            "malformed",
            **value_exprs,
            created_at="landed_at",
        )

    def _value(self, field: Field) -> str:
        """Build SQL that casts the field's text, yielding null unless its format matches exactly."""
        text_column = f"texts.{field.name}"
        if field.type == "string":
            return text_column
        patterns = {
            "int": r"-?\d+",
            "boolean": "true|false",
            "date": _DATE_PATTERN,
            TIMESTAMP_TYPE: self.timestamp_form,
        }
        if decimal_match := re.fullmatch(r"decimal\(\d+,(\d+)\)", field.type):
            patterns[field.type] = rf"-?\d+(\.\d{{1,{decimal_match[1]}}}0*)?"
        pattern = literal(rf"\A(?:{patterns[field.type]})\z")
        return f"if({text_column} RLIKE {pattern}, try_cast({text_column} AS {field.type}), NULL)"


WEB_EXPORT = ExportFormat(
    "web", WEB_EVENTS, _parse_json_lines, rf"{_DATE_PATTERN}T{_TIME_PATTERN}\.\d{{6}}"
)
AFFILIATE_EXPORT = ExportFormat(
    "affiliate",
    AFFILIATE_CLICKS,
    _parse_csv_lines,
    f"{_DATE_PATTERN} {_TIME_PATTERN}",
    header_lines=1,
)
EXPORTS = {export.feed: export for export in (WEB_EXPORT, AFFILIATE_EXPORT)}
