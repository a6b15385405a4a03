"""Cast landing columns to the target table's types without data loss.

Source types drift between batches: a year may arrive as a long, as a double if the column has nulls, or as a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, to_json, trim, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rollcall.schemas import rescued_column_name

_NUMERIC_TYPES = (NumericType, BooleanType)
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)

# Validate the format first: Spark's parser accepts a bare year or hour and silently truncates excess precision.
_ISO_DATE = r"[+-]?\d{4,6}-\d\d-\d\d"
_ISO_TIME = _ISO_DATE + r"([T ]\d\d:\d\d(:\d\d(\.\d{1,6}0*)?)?)?"
_TEMPORAL_PATTERNS = {
    DateType(): _ISO_DATE,
    TimestampNTZType(): _ISO_TIME,
    TimestampType(): _ISO_TIME + r" ?(Z|UTC|[+-]\d\d(:?\d\d)?)?",
}


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast columns whose types differ from ``target_schema``.

    Values that cannot be cast losslessly become null and are preserved as strings in ``rescued_<column>``.
    """
    target_fields = {field.name.lower(): field for field in target_schema}
    updates = {}
    for field in df.schema:
        target_field = target_fields.get(field.name.lower(), field)
        if target_field.dataType != field.dataType:
            value = col(f"`{field.name}`")
            updates[target_field.name] = converted = _cast_lossless(
                value, field.dataType, target_field.dataType
            )
            updates[rescued_column_name(target_field.name)] = when(
                converted.isNull(), _cast_to_string(value, field.dataType)
            )
    return df.withColumns(updates)


def _cast_lossless(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    if isinstance(target_type, StringType):
        return _cast_to_string(value, source_type)
    if isinstance(source_type, StringType) and isinstance(target_type, _TEMPORAL_TYPES):
        return when(
            trim(value).rlike(f"^{_TEMPORAL_PATTERNS[target_type]}$"),
            value.try_cast(target_type),
        )
    if isinstance(source_type, StringType) and isinstance(target_type, _NUMERIC_TYPES):
        return regexp_replace(value, r"^([^.]+)\.0+$", "$1").try_cast(target_type)
    if any(
        isinstance(source_type, family) and isinstance(target_type, family)
        for family in (_NUMERIC_TYPES, _TEMPORAL_TYPES)
    ):
        return when(
            value.try_cast(target_type).try_cast(source_type) == value,
            value.try_cast(target_type),
        )
    return lit(None).cast(target_type)


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    """Cast to string, using JSON for nested types and plain notation for floats that fit in decimal(38, 18)."""
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return to_json(value)
    text = value.cast("string")
    if not isinstance(data_type, (FloatType, DoubleType)):
        return text
    decimal = text.try_cast("decimal(38, 18)")
    return when(
        decimal.cast(data_type) == value,
        regexp_replace(decimal.cast("string"), r"(?<=\d)0+$", ""),
    ).otherwise(text)
