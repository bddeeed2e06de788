"""Parse and serialize typed records as unquoted, delimited text.

Spark's CSV reader parses numbers and timestamps leniently and can't report which field is invalid,
so lines are split and validated with column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    isnull,
    lit,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.text import parse_strictly, value_text

LINE_COLUMN = "record_txt"
REJECT_REASON = "reject_reason"
WRONG_FIELD_COUNT = "FIELD_COUNT"

_BIGINT_DIGITS = 19
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}"


def _with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column via ``explode``, so that filter pushdown can't inline and recompute it."""
    return df.withColumn(name, explode(array(expr)))


@dataclass(frozen=True)
class RecordFormat:
    """A delimited record format: schema, field separator and digit limits for integer fields."""

    schema: StructType
    separator: str = "\t"
    max_digits: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in "0123456789-.: \r\n":
            raise ValueError(
                "the separator must be one character that no number or time contains"
            )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse ``record_txt``, adding ``reject_reason`` and a typed column for each field.

        Empty fields become null. The reason is null for a valid line. Otherwise it is
        ``FIELD_COUNT`` or the name of the first invalid field, and all parsed fields are null.
        Malformed lines never raise an error.
        """
        split_df = _with_pushdown_barrier(
            lines_df, "_texts", split(LINE_COLUMN, re.escape(self.separator))
        )
        raw_values = {
            f.name: get("_texts", index) for index, f in enumerate(self.schema)
        }
        values = struct(
            *(self._typed(raw_values[f.name], f).alias(f.name) for f in self.schema)
        )
        typed_df = _with_pushdown_barrier(split_df, "_values", values)

        reason = when(size("_texts") != len(raw_values), WRONG_FIELD_COUNT)
        for name, raw_value in raw_values.items():
            if not isinstance(self.schema[name].dataType, StringType):
                reason = reason.when(
                    isnull(f"_values.{name}") & (raw_value != ""), name
                )
        validated_df = _with_pushdown_barrier(typed_df, REJECT_REASON, reason)
        parsed_df = validated_df.withColumn(
            "_values", when(isnull(REJECT_REASON), col("_values"))
        )
        return parsed_df.select(*lines_df.columns, REJECT_REASON, "_values.*")

    def accepted(self, lines_df: DataFrame) -> DataFrame:
        """Parse the lines and return only the valid records."""
        return (
            self.parse(lines_df).where(isnull(REJECT_REASON)).select(self.schema.names)
        )

    def line(self) -> Column:
        """Serialize a row as one line. Nulls and empty strings both become empty fields."""
        fields = [
            coalesce(value_text(f.name, f.dataType), lit("")) for f in self.schema
        ]
        return concat_ws(self.separator, *fields)

    def unwritable_field(self) -> Column:
        """Return the name of the first field that can't be serialized, or null if there is none."""
        violations = [lit(None).cast("string")]
        for column in self.schema:
            value = col(column.name)
            if isinstance(column.dataType, StringType):
                has_newline = value.contains("\r") | value.contains("\n")
                violations.append(
                    when(has_newline | value.contains(self.separator), column.name)
                )
            elif self.max_digits.get(column.name, _BIGINT_DIGITS) < _BIGINT_DIGITS:
                max_value = 10 ** self.max_digits[column.name] - 1
                violations.append(
                    when(~value.between(-max_value, max_value), column.name)
                )
        return coalesce(*violations)

    def _typed(self, raw_value: Column, column: StructField) -> Column:
        match column.dataType:
            case StringType():
                return when(raw_value != "", raw_value)
            case LongType():
                pattern = (
                    f"-?[0-9]{{1,{self.max_digits.get(column.name, _BIGINT_DIGITS)}}}"
                )
            case DecimalType(scale=scale):
                pattern = rf"-?[0-9]+(?:\.[0-9]{{1,{scale}}})?" if scale else "-?[0-9]+"
            case DateType():
                pattern = _DATE_PATTERN
            case TimestampNTZType():
                pattern = f"{_DATE_PATTERN} {_TIME_PATTERN}"
            case other:
                raise TypeError(
                    f"{column.name}: a record can't hold a {other.simpleString()}"
                )
        return parse_strictly(raw_value, pattern, column.dataType)
