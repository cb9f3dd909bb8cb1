"""Schemas for events, campaigns, accounts and ad spend."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DAY = DateType()
MONEY = DecimalType(28, 6)
MONEY_TOTAL = DecimalType(38, 6)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


EVENTS = _build_schema(
    event_id=TEXT,
    campaign_id=TEXT,
    client_id=TEXT,
    event_date=DAY,
    event_type=TEXT,
    account_id=TEXT,
    revenue_influenced=MONEY,
)

CAMPAIGNS = _build_schema(
    campaign_id=TEXT,
    client_id=TEXT,
    channel=TEXT,
    campaign_name=TEXT,
    start_date=DAY,
    end_date=DAY,
    budget=MONEY,
)

ACCOUNTS = _build_schema(
    account_id=TEXT,
    account_name=TEXT,
    industry=TEXT,
    employee_count=IntegerType(),
    client_id=TEXT,
)

AD_SPEND = _build_schema(campaign_id=TEXT, spend_date=DAY, actual_spend=MONEY)

# Schemas of the feeds that clients deliver as CSV, with fields in file order.
CSV_FEEDS = {"events": EVENTS, "campaigns": CAMPAIGNS, "accounts": ACCOUNTS}

# The control total column of each raw table, whose sum is reconciled with the sender.
CONTROL_COLUMNS = {
    "events": "revenue_influenced",
    "campaigns": "budget",
    "accounts": "employee_count",
    "ad_spend": "actual_spend",
}

# Delivered Parquet files also include each row's arrival time.
ARRIVING_EVENTS = StructType([*EVENTS, StructField("loaded_at", TimestampNTZType())])
SPEND_EXPORTS = StructType([*AD_SPEND, StructField("export_date", DAY)])
SPEND_DELIVERIES = StructType(
    [*SPEND_EXPORTS, StructField("delivered_at", TimestampNTZType())]
)


def id_columns(schema: StructType) -> list[str]:
    """Return the primary and foreign key columns (those ending in ``_id``), in schema order."""
    return [name for name in schema.names if name.endswith("_id")]
