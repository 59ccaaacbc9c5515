"""Feature engineering shared by the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numeric import clamp
from quotemill.operators.metrics import history, with_returns
from quotemill.schemas import PRICE_KEY

# Without clipping, a price that is wrong by a factor of 100 would outweigh thousands of valid returns.
RETURN_LIMIT_PCT = 20.0


def compute_clipped_returns(prices: DataFrame) -> DataFrame:
    """Return `(crypto_id, date, daily_return)` for every price, with returns clipped and nulls preserved."""
    clipped = clamp("daily_return", -RETURN_LIMIT_PCT, RETURN_LIMIT_PCT)
    return with_returns(prices).select(*PRICE_KEY, clipped.alias("daily_return"))


def lag_names(count: int) -> list[str]:
    return [f"lag{offset}" for offset in range(1, count + 1)]


def compute_lagged_returns(prices: DataFrame, count: int) -> DataFrame:
    """Return clipped returns with `count` lag columns, most recent first, dropping rows with any null."""
    lags = {
        name: F.lag("daily_return", offset).over(history())
        for offset, name in enumerate(lag_names(count), 1)
    }
    return compute_clipped_returns(prices).withColumns(lags).dropna()
