"""Handle schema drift by conforming incoming files to a stored schema without data loss."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from hubwright.functions.clock import as_utc
from hubwright.functions.columns import any_of, quote, record
from hubwright.functions.parsing import DATE_PATTERN, amount, cast_if_matching
from hubwright.sources.tables import find_new_fields

_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_TYPE_FAMILIES = (NumericType, _TEMPORAL_TYPES)
_SCALAR_TYPES = (NumericType, BooleanType, *_TEMPORAL_TYPES)
_TIMESTAMP_PATTERN = (
    rf"{DATE_PATTERN}([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]{{1,6}})?)?)?"
)
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def evolve_schema(
    known: StructType, arrived: StructType, reserved_names: Collection[str]
) -> StructType:
    """Append new columns to the known schema. Each column keeps its first observed type."""
    new_fields = [
        field
        for field in find_new_fields(known, arrived)
        if field.name.lower() not in reserved_names
        and not isinstance(field.dataType, NullType)
    ]
    return StructType([*known.fields, *new_fields])


def conform(
    arrived: StructType,
    known: StructType,
    file_path: Column,
    amounts: Collection[str] = (),
) -> dict[str, Column]:
    """Build expressions for missing or type-mismatched `known` columns, plus `_rescued_data`.

    Column names are matched case-insensitively. A mismatched value is cast if the cast is
    lossless. Otherwise the column is null and `_rescued_data` stores the value as JSON, along with
    the file path. Strings in the `amounts` columns must parse as monetary amounts.
    """
    unmatched_fields = {field.name.lower(): field for field in arrived}
    columns, rescued_values = {}, {}
    for target_field in known:
        source_field = unmatched_fields.pop(target_field.name.lower(), None)
        if source_field is None:
            columns[target_field.name] = F.lit(None).cast(target_field.dataType)
        elif (
            source_field.dataType.simpleString() != target_field.dataType.simpleString()
        ):
            value = F.col(quote(source_field.name))
            converted = _cast_losslessly(
                value,
                source_field.dataType,
                target_field.dataType,
                target_field.name in amounts,
            )
            columns[target_field.name] = converted
            rescued_values[target_field.name] = F.when(converted.isNull(), value)
    rescued_values |= {
        field.name: F.col(quote(field.name)) for field in unmatched_fields.values()
    }
    return columns | {"_rescued_data": _to_json(rescued_values, file_path)}


def _cast_losslessly(
    value: Column, source_type: DataType, target_type: DataType, is_amount: bool
) -> Column:
    """Cast a value to the target type, returning null if the cast would be lossy."""
    if isinstance(source_type, TimestampType):
        return _cast_losslessly(
            as_utc(value), TimestampNTZType(), target_type, is_amount
        )
    if isinstance(target_type, TimestampType):
        timestamp_ntz = _cast_losslessly(
            value, source_type, TimestampNTZType(), is_amount
        )
        return F.concat(timestamp_ntz.cast("string"), F.lit("Z")).try_cast(target_type)
    if isinstance(source_type, StringType):
        if (
            is_amount
            and isinstance(target_type, DecimalType)
            and target_type.scale >= 2
        ):
            return amount(value, target_type)
        if pattern := _text_pattern(target_type):
            return cast_if_matching(F.trim(value), pattern, target_type)
    if isinstance(target_type, StringType) and isinstance(source_type, _SCALAR_TYPES):
        return value.cast(target_type)
    if any(
        isinstance(source_type, family) and isinstance(target_type, family)
        for family in _TYPE_FAMILIES
    ):
        converted = value.try_cast(target_type)
        return F.when(converted.try_cast(source_type) == value, converted)
    return F.lit(None).cast(target_type)


def _text_pattern(target_type: DataType) -> str | None:
    """Return a regex for strings that cast to the target type without truncation or ambiguity."""
    match target_type:
        case IntegralType():
            return "[-+]?[0-9]+"
        case DecimalType(scale=scale):
            return f"[-+]?[0-9]+([.](?=[0-9])[0-9]{{0,{scale}}}0*)?"
        case FractionalType():
            return "[-+]?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]{1,2})?"
        case BooleanType():
            return "(?i)true|false"
        case DateType():
            return DATE_PATTERN
        case TimestampNTZType():
            return _TIMESTAMP_PATTERN
    return None


def _to_json(values: Mapping[str, Column], file_path: Column) -> Column:
    if not values:
        return F.lit(None).cast("string")
    rescued_json = F.to_json(
        record(**{**values, "_file_path": file_path}), _LOSSLESS_JSON_OPTIONS
    )
    return F.when(any_of(map(F.isnotnull, values.values())), rescued_json)
