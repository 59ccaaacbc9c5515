"""Test helpers for loading one synthetic asset with three prices and building quote updates."""

from quotemill import Warehouse
from quotemill.plans import load
from quotemill.schemas import RAW_ASSETS_SCHEMA, RAW_QUOTES_SCHEMA
from tests.feeds import day, make_df, moment

ALPHA = {
    "id": "alpha",
    "symbol": "ALP",
    "name": "Alpha",
    "seq": 1,
    "fetched_at": moment(5),
}
ALPHA_QUOTES = [
    ("alpha", day(day_offset), 1.0 + day_offset, 1e9, 1e9, day_offset)
    for day_offset in range(3)
]


def load_rows(
    warehouse: Warehouse, assets=(ALPHA,), quotes=ALPHA_QUOTES, job=load.load, **options
):
    spark = warehouse.spark
    return job(
        make_df(spark, RAW_ASSETS_SCHEMA, assets),
        make_df(spark, RAW_QUOTES_SCHEMA, quotes),
        warehouse,
        **options
    )


def update(
    crypto_id: str, day_offset: int, price: float | None, seq: int, batch_no: int = 1
) -> tuple:
    return crypto_id, day(day_offset), price, 1e9, 1e9, seq, batch_no
