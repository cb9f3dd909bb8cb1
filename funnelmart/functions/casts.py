"""Casting and schema enforcement that reject invalid values instead of silently nulling them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Required date and number formats in source text files.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# Require a full date: Spark would otherwise parse a bare year or year-month as its first day.
_DATE_PREFIX_PATTERN = r"\A\s*[0-9]{4}-[0-9]{1,2}-[0-9]"


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its schema."""


def cast_or_null(value: Column, target_type: DataType) -> Column:
    """Cast a value to the target type, returning null if the cast fails.

    Excess decimal places are rounded half away from zero. Integral targets are cast via a
    decimal, because a direct cast would truncate instead of rounding.
    """
    if isinstance(target_type, IntegralType):
        value = value.try_cast(DecimalType(38, 0))
    return value.try_cast(target_type)


def parse_text(text: Column, target_type: DataType) -> Column:
    """Parse a source text field as the target type, returning null if it is invalid."""
    if isinstance(target_type, StringType):
        return text
    pattern = DATE_PATTERN if isinstance(target_type, DateType) else NUMBER_PATTERN
    return when(text.rlike(pattern), cast_or_null(text, target_type))


def strict_cast(name: str, source_type: DataType, target_type: DataType) -> str:
    """Build a SQL expression that casts the named column and fails the job on an invalid value.

    Returns SQL so it can also be used in catalog views. Converts like :func:`cast_or_null`,
    regardless of ANSI mode. Safe casts use a plain ``CAST`` to allow predicate pushdown.
    """
    column = f"`{name}`"
    sql_type = target_type.simpleString()
    if _is_safe_cast(source_type, target_type):
        return f"CAST({column} AS {sql_type}) AS {column}"
    value_expr = column
    if isinstance(source_type, StringType) and isinstance(target_type, DateType):
        value_expr = (
            f"CASE WHEN {column} RLIKE r'{_DATE_PREFIX_PATTERN}' THEN {column} END"
        )
    if isinstance(target_type, IntegralType):
        value_expr = f"TRY_CAST({value_expr} AS DECIMAL(38, 0))"
    error_expr = f"raise_error('Column {name} cannot take type {sql_type}: ' || CAST({column} AS STRING))"
    cast_expr = f"coalesce(TRY_CAST({value_expr} AS {sql_type}), {error_expr})"
    return f"CASE WHEN {column} IS NOT NULL THEN {cast_expr} END AS {column}"


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise :class:`MissingColumnsError` if any of the named columns is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"The input lacks the columns {', '.join(missing)}.")


def strict_casts(df: DataFrame, schema: StructType) -> list[str]:
    """Build a strict SQL cast expression for each column in the schema, in schema order."""
    require_columns(df, schema.names)
    source_types = {field.name: field.dataType for field in df.schema}
    return [strict_cast(f.name, source_types[f.name], f.dataType) for f in schema]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns using :func:`strict_casts`."""
    return df.selectExpr(*strict_casts(df, schema))


def _is_safe_cast(source_type: DataType, target_type: DataType) -> bool:
    if source_type == target_type or isinstance(target_type, StringType):
        return True
    if isinstance(source_type, DecimalType) and isinstance(target_type, DecimalType):
        return (
            source_type.scale <= target_type.scale
            and source_type.precision - source_type.scale
            <= target_type.precision - target_type.scale
        )
    return isinstance(source_type, (TimestampType, TimestampNTZType)) and isinstance(
        target_type, DateType
    )
