"""DataFrame factories with defaults, so tests only need to specify the relevant values."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)

from funnelmart import schemas

DEFAULTS = {
    "event_id": "e1",
    "campaign_id": "k1",
    "client_id": "c1",
    "account_id": "a1",
    "event_date": "2026-03-01",
    "event_type": "click",
    "loaded_at": "2026-03-02",
    "channel": "email",
    "account_name": "Firm",
    "spend_date": "2026-03-01",
    "export_date": "2026-03-02",
}

day = date.fromisoformat


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame, accepting ISO strings for dates and timestamps and numbers for decimals."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    typed_rows = [
        {
            f.name: _coerce_value(value, f.dataType)
            for f, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(typed_rows, to_arrow_schema(schema)), schema
    )


def events(spark: SparkSession, *rows: dict) -> DataFrame:
    return _make_df_with_defaults(spark, schemas.EVENTS, rows)


def make_arrivals_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return _make_df_with_defaults(spark, schemas.ARRIVING_EVENTS, rows)


def campaigns(spark: SparkSession, *rows: dict) -> DataFrame:
    return _make_df_with_defaults(spark, schemas.CAMPAIGNS, rows)


def accounts(spark: SparkSession, *rows: dict) -> DataFrame:
    return _make_df_with_defaults(spark, schemas.ACCOUNTS, rows)


def ad_spend(spark: SparkSession, *rows: dict) -> DataFrame:
    return _make_df_with_defaults(spark, schemas.AD_SPEND, rows)


def make_exports_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return _make_df_with_defaults(spark, schemas.SPEND_EXPORTS, rows)


def _make_df_with_defaults(
    spark: SparkSession, schema: StructType, rows: tuple[dict, ...]
) -> DataFrame:
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return make_df(
        spark, schema, [tuple(map((DEFAULTS | row).get, schema.names)) for row in rows]
    )


def _coerce_value(value, data_type: DataType):
    if isinstance(value, str) and isinstance(data_type, DateType):
        return day(value)
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    return value
