"""Schema definitions for the raw feed and the three market tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base`, if given, followed by `columns`."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


ASSET_DESCRIPTION_SCHEMA = schema(
    id=TEXT,
    symbol=TEXT,
    name=TEXT,
    market_cap_rank=INT,
    current_price=DOUBLE,
    market_cap=DOUBLE,
    total_volume=DOUBLE,
)
QUOTE_SCHEMA = schema(
    crypto_id=TEXT, date=DATE, price=DOUBLE, market_cap=DOUBLE, volume=DOUBLE
)

# Raw feed schemas. `seq`, `update_seq`, `response_id` and `line_id` record arrival order.
RAW_ASSETS_SCHEMA = schema(ASSET_DESCRIPTION_SCHEMA, seq=LONG, fetched_at=TIMESTAMP)
RAW_QUOTES_SCHEMA = schema(QUOTE_SCHEMA, seq=LONG, fetched_at=TIMESTAMP)
QUOTE_UPDATES_SCHEMA = schema(
    QUOTE_SCHEMA, update_seq=LONG, batch_no=INT, fetched_at=TIMESTAMP
)
COLLECTION_RUNS_SCHEMA = schema(
    run_id=LONG, started_at=TIMESTAMP, days_of_history=INT, cryptos=ArrayType(TEXT)
)
API_RESPONSES_SCHEMA = schema(
    response_id=LONG,
    run_id=LONG,
    crypto_id=TEXT,
    endpoint=TEXT,
    status=INT,
    fetched_at=TIMESTAMP,
    body=TEXT,
)
LANDING_LINES_SCHEMA = schema(line_id=LONG, folder_id=LONG, file_name=TEXT, line=TEXT)

# Market table schemas. Monetary values are in US dollars; returns, changes and volatilities are in percent.
ASSETS_SCHEMA = schema(crypto_id=TEXT, symbol=TEXT, name=TEXT)
PRICES_SCHEMA = schema(
    crypto_id=TEXT, date=DATE, price_usd=DOUBLE, market_cap=DOUBLE, total_volume=DOUBLE
)
METRICS_SCHEMA = schema(
    crypto_id=TEXT,
    date=DATE,
    daily_return=DOUBLE,
    volatility_7d=DOUBLE,
    volatility_30d=DOUBLE,
    volume_change_24h=DOUBLE,
    market_cap_rank=INT,
)

TABLE_NAMES = ("cryptocurrencies", "price_history", "metrics")
PRICE_KEY = ["crypto_id", "date"]
PRICE_VALUE_COLUMNS = ["price_usd", "market_cap", "total_volume"]
