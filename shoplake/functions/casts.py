"""Safe casts that return null for invalid values instead of failing the job, with ANSI mode on or off."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER = r"[+-]?\d++"
_NUMBER = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_NOT_FINITE = r"(?i:nan|[+-]?infinity)"
_BOOLEAN = r"(?i:true|false)"
_TIMESTAMP = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d++)?"

_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
_FLOATING_TYPES = ("float", "double")
_PATTERNS_BY_TYPE = {
    **dict.fromkeys(_INTEGRAL_TYPES, _INTEGER),
    **dict.fromkeys(_FLOATING_TYPES, _NUMBER),
    "boolean": _BOOLEAN,
    "timestamp": _TIMESTAMP,
    "timestamp_ntz": _TIMESTAMP,
}

# Below the smallest positive value that any decimal type can represent.
_UNDERFLOW_THRESHOLD = 1e-40


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a machine-generated field, returning null unless it strictly matches the format of `data_type`.

    A plain Spark cast would also accept `yes` as a boolean, `1.5f` as a number and `2026` as a timestamp.
    """
    pattern = _PATTERNS_BY_TYPE.get(data_type)
    is_valid = text.rlike(rf"\A{pattern}\z") if pattern else text != ""
    return F.when(is_valid, text.try_cast(data_type))


def parse_fields(column_types: Mapping[str, str]) -> list[Column]:
    """Apply `parse_field` to each string column in `column_types`."""
    return [
        parse_field(F.col(name), data_type).alias(name)
        for name, data_type in column_types.items()
    ]


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a manually entered number, allowing surrounding whitespace but not commas or units.

    Decimal types are rounded half up and integral types are truncated. Out-of-range values become null.
    """
    if data_type in _FLOATING_TYPES:
        return F.when(
            text.rlike(rf"\A\s*+(?:{_NUMBER}|{_NOT_FINITE})\s*+\z"),
            text.try_cast(data_type),
        )
    if data_type in _INTEGRAL_TYPES:
        return parse_number(text, "decimal(38,18)").try_cast(data_type)
    # Check for underflow first: rounding a string like 1e-999999999 as a decimal would expand the exponent.
    safe_text = F.when(
        F.abs(text.try_cast("double")) < _UNDERFLOW_THRESHOLD, "0"
    ).otherwise(text)
    return F.when(text.rlike(rf"\A\s*+{_NUMBER}\s*+\z"), safe_text.try_cast(data_type))


def coerce_types(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to `column_types` without dropping rows. Columns missing from `df` are skipped."""
    return df.withColumns(
        {
            name: _coerce(F.col(name), source_type, column_types[name])
            for name, source_type in df.dtypes
            if column_types.get(name, source_type) != source_type
        }
    )


def _coerce(value: Column, source_type: str, target_type: str) -> Column:
    is_numeric = (
        target_type in _INTEGRAL_TYPES + _FLOATING_TYPES
        or target_type.startswith("decimal")
    )
    return (
        parse_number(value, target_type)
        if source_type == "string" and is_numeric
        else value.try_cast(target_type)
    )
