"""Daily crypto-asset market analytics on Spark: from landed quotes to tables, reports and models."""

from quotemill.market import Market
from quotemill.session import build_session
from quotemill.sources.feed import Feed
from quotemill.sources.warehouse import Warehouse

__all__ = ["Feed", "Market", "Warehouse", "build_session"]
