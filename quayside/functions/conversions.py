"""Strict conversions between scalar types, independent of the session time zone.

Spark's casts are lenient: they accept ``yes`` as true, ``2025-3`` as a date and ``1e999`` as infinity.
These conversions accept only unambiguous values and return null otherwise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, btrim, concat, length, lit, to_json, trim, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

TEXT_TYPES = (StringType, VarcharType, CharType)
NESTED_TYPES = (ArrayType, MapType, StructType)

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Accepted string formats.
_INTEGER = r"[+-]?[0-9]+"
_NUMBER = rf"{_INTEGER}(?:\.[0-9]+)?(?:[eE]{_INTEGER})?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS_AND_MINUTES = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_LOCAL_TIME = rf"{_DATE}[T ]{_HOURS_AND_MINUTES}:[0-5][0-9](?:\.[0-9]{{1,6}})?"
_ZONE = rf"(?:Z|[+-]{_HOURS_AND_MINUTES})"


def try_convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert ``value`` to the scalar ``target_type``, returning null on failure. Strings are never truncated."""
    if isinstance(target_type, TEXT_TYPES):
        text = _to_text(value, source_type)
        return (
            text
            if isinstance(target_type, StringType)
            else when(length(text) <= target_type.length, text)
        )
    if source_type == target_type:
        return value
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        return _cast_numeric(value, target_type)
    if isinstance(source_type, DateType) and isinstance(
        target_type, TimestampType | TimestampNTZType
    ):
        return try_convert(value.cast("timestamp_ntz"), TimestampNTZType(), target_type)
    return _from_text(trim(_to_text(value, source_type)), target_type)


def is_absent(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Check whether ``value`` is null, treating blank strings as null for non-string target types."""
    if isinstance(source_type, TEXT_TYPES) and not isinstance(target_type, TEXT_TYPES):
        return value.isNull() | (trim(value) == "")
    return value.isNull()


def _to_text(value: Column, source_type: DataType) -> Column:
    if isinstance(source_type, NESTED_TYPES):
        return to_json(value, JSON_OPTIONS)
    if isinstance(source_type, TimestampType):
        return btrim(
            to_json(when(value.isNotNull(), array(value)), JSON_OPTIONS), lit('["]')
        )
    return value.cast("string")


def _cast_numeric(value: Column, target_type: NumericType) -> Column:
    converted = value.try_cast(target_type)
    if isinstance(target_type, IntegralType):
        return when(value % 1 == 0, converted)
    return when(_is_finite(converted) | ~_is_finite(value), converted)


def _from_text(text: Column, target_type: DataType) -> Column:
    def matches(pattern: str) -> Column:
        return text.rlike(rf"\A{pattern}\z")

    match target_type:
        case IntegralType():
            return when(matches(_INTEGER), text.try_cast(target_type))
        case DecimalType():
            # Treat tiny values as zero: rounding a number with a huge negative exponent would expand all its zeros.
            is_near_zero = F.abs(text.try_cast("double")) < 1e-40
            return when(
                matches(_NUMBER),
                when(is_near_zero, "0").otherwise(text).try_cast(target_type),
            )
        case FractionalType():
            return when(
                matches(_NUMBER) & _is_finite(text.try_cast(target_type)),
                text.try_cast(target_type),
            )
        case BooleanType():
            return when(matches("(?i:true|false)"), text.try_cast(target_type))
        case DateType():
            return when(matches(_DATE), text.try_cast(target_type))
        case TimestampNTZType():
            return when(matches(_LOCAL_TIME), text.try_cast(target_type))
        case TimestampType():
            zoned = when(matches(_LOCAL_TIME + _ZONE), text).when(
                matches(_LOCAL_TIME), concat(text, lit("Z"))
            )
            return zoned.try_cast(target_type)
    return text.try_cast(target_type)


def _is_finite(number: Column) -> Column:
    return F.abs(number.cast("double")) < float("inf")
