"""Collect, load and analyse in one run."""

from pyspark.sql import DataFrame

from quotemill.market import AsOf
from quotemill.plans.collect import collect
from quotemill.plans.load import load
from quotemill.reports.catalogue import volatility_ranking
from quotemill.sources.feed import Feed
from quotemill.sources.landing_files import LandingFolder
from quotemill.sources.landing_lines import ASSET_FILE, QUOTE_FILE
from quotemill.sources.tables import write_dataset
from quotemill.sources.warehouse import Warehouse

STAGES = ("collect", "load", "analyse")


def run_end_to_end(
    feed: Feed, output: str, as_of: AsOf = "today", start_at: str = STAGES[0]
) -> DataFrame:
    """Collect the feed's responses into `landing`, load `tables`, and write the volatility ranking to `reports`.

    Each stage reads only what the previous stage wrote under `output`, so a run can restart from any stage.
    """
    stages = STAGES[STAGES.index(start_at) :]
    landing = LandingFolder(feed.spark, f"{output}/landing")
    warehouse = Warehouse(feed.spark, f"{output}/tables")
    if "collect" in stages:
        collect(feed.api_responses(), landing)
    if "load" in stages:
        load(landing.read(ASSET_FILE), landing.read(QUOTE_FILE), warehouse)
    return write_dataset(
        volatility_ranking(warehouse.market(), as_of),
        f"{output}/reports",
        "volatility_ranking",
    )
