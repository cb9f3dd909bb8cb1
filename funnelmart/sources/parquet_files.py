"""Detect columns missing from a Parquet file, which Spark would silently read as nulls.

A column can declare a default for files that do not contain it. Here that default is a sentinel far
outside the range of real values, so filtering on it skips valid files using their statistics alone.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    when,
)
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from funnelmart.functions.casts import MissingColumnsError

_EXISTS_DEFAULT_KEY = "EXISTS_DEFAULT"
_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "date": "DATE '+200000-01-01'",
    "timestamp": "TIMESTAMP '+200000-01-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ '+200000-01-01'",
    "int": f"{-(2**31) + 1}",
    "bigint": f"{-(2**63) + 1}L",
    "double": "-1.5E308",
}


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a read schema that fills missing columns with sentinel values."""
    return StructType(
        [
            (
                StructField(
                    f.name, f.dataType, metadata={_EXISTS_DEFAULT_KEY: sentinel}
                )
                if (sentinel := _get_sentinel(f.dataType))
                else f
            )
            for f in schema
        ]
    )


def fail_on_missing_columns(df: DataFrame) -> DataFrame:
    """Add a check that fails the job on the first sentinel from :func:`with_sentinel_defaults`."""
    return df.filter(
        assert_true(~_has_missing_columns(df), _missing_columns_message(df)).isNull()
    )


def validate_file_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise :class:`MissingColumnsError` if any non-empty file under ``path`` lacks a column."""
    df = spark.read.schema(with_sentinel_defaults(schema)).parquet(path)
    errors = df.filter(reduce(or_, _missing_column_conditions(df).values())).select(
        _missing_columns_message(df)
    )
    if first_error := errors.first():
        raise MissingColumnsError(first_error[0])


def _get_sentinel(data_type: DataType) -> str | None:
    if isinstance(data_type, DecimalType):
        # Spark's reader only supports defaults of up to 18 digits.
        return f"-{'9' * (min(data_type.precision, 18) - 1)}7E-{data_type.scale}BD"
    return _SENTINELS.get(data_type.simpleString())


def _missing_column_conditions(df: DataFrame) -> dict[str, Column]:
    sentinels = {field.name: _get_sentinel(field.dataType) for field in df.schema}
    return {
        name: col(name) == expr(sentinel)
        for name, sentinel in sentinels.items()
        if sentinel
    }


def _has_missing_columns(df: DataFrame) -> Column:
    return coalesce(reduce(or_, _missing_column_conditions(df).values()), lit(False))


def _missing_columns_message(df: DataFrame) -> Column:
    names = concat_ws(
        ", ",
        *(
            when(is_missing, name)
            for name, is_missing in _missing_column_conditions(df).items()
        ),
    )
    return concat("_metadata.file_path", lit(" lacks the columns "), names)
