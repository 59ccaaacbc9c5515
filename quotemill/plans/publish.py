"""Reporting jobs: write a set of reports from one consistent snapshot of the tables, each to its own folder."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from inspect import signature

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.correlation.watchlists import Watchlists
from quotemill.market import AsOf, Market
from quotemill.reports import catalogue, charts, summaries
from quotemill.runtime import cached, run_concurrently
from quotemill.sources.tables import write_dataset
from quotemill.sources.warehouse import MarketTables

# Maps each report to its headline metric: the column whose range appears in the job summary.
CATALOGUE = {
    catalogue.top_performers: "performance_30d_pct",
    catalogue.volatility_ranking: "avg_volatility_30d",
    catalogue.volume_ranking: "avg_volume_30d_billions",
    catalogue.market_dominance: "dominance_pct",
    catalogue.return_distribution: "avg_daily_return_pct",
    catalogue.weekly_trends: "weekly_range_pct",
    catalogue.risk_return: "risk_return_ratio",
    catalogue.moving_average_signal: "vs_ma30_pct",
    catalogue.market_overview: "total_market_cap_billions",
    catalogue.top_movers: "change_24h_pct",
}
ANALYSIS_HEADLINES = {
    "performers_summary": "perf_30d",
    "volatility_summary": "volatilite_moy",
    "dominance_summary": "dominance_pct",
    "price_evolution": "price_normalized",
    "volatility_comparison": "avg_volatility",
    "return_correlation": "correlation",
    "dominance_shares": "share_pct",
    "performance_comparison": "performance_30d",
    "volume_series": "volume_billions",
}


def publish_catalogue(
    tables: MarketTables,
    output: str,
    as_of: AsOf = "today",
    ranking_days: Sequence[int] = (),
) -> DataFrame:
    """Write the ten standard reports for one reporting date, and summarise each.

    Each period in `ranking_days` adds a top performers report, e.g. `top_performers_90d` for 90 days.
    """
    with tables.reading() as database:
        market = database.market
        as_of = market.resolve(as_of)
        builders, headlines = {}, {}
        for report, headline in CATALOGUE.items():
            kwargs = {"as_of": as_of} if "as_of" in signature(report).parameters else {}
            builders[report.__name__], headlines[report.__name__] = (
                partial(report, market, **kwargs),
                headline,
            )
        for days in ranking_days:
            name = f"top_performers_{days}d"
            builders[name] = partial(catalogue.top_performers, market, days)
            headlines[name] = f"performance_{days}d_pct"
        summary = summarise(_write_all(market, builders, output), headlines)
    return summary.select(
        F.col("dataset").alias("report"),
        market.day(0, as_of).alias("as_of"),
        *summary.columns[1:],
    )


def publish_analysis(tables: MarketTables, output: str, runs: DataFrame) -> DataFrame:
    """Write the three summaries and six chart datasets for the whole market, and summarise each.

    A correlation matrix grows quadratically, so assets are only correlated within each of the collection `runs`.
    """
    with tables.reading() as database:
        datasets = _write_analysis(
            database.market, Watchlists(database.market, runs), output
        )
    return summarise(datasets, ANALYSIS_HEADLINES)


def publish_watchlist_analysis(
    tables: MarketTables, output: str, ids: Sequence[str] | DataFrame
) -> dict[str, DataFrame]:
    """Write the nine analysis datasets for a market restricted to `ids`, and return them by name.

    Ordering, duplicates and nulls in `ids` are ignored. Ids with no matching asset or no prices are written
    to `unusable_ids`.
    """
    if not isinstance(ids, DataFrame):
        ids = tables.spark.createDataFrame(
            pa.table({"crypto_id": pa.array(ids, pa.string())})
        )
    ids = ids.toDF("crypto_id").dropna().distinct()
    reason = F.when(F.col("symbol").isNull(), "no_asset").otherwise("no_price")
    with tables.reading() as database:
        market = database.market.restricted_to(ids)
        unpriced = ids.join(market.prices, "crypto_id", "left_anti").join(
            market.assets, "crypto_id", "left"
        )
        write_dataset(
            unpriced.select("crypto_id", reason.alias("reason")), output, "unusable_ids"
        )
        return _write_analysis(market, Watchlists(market), output)


def run_sql(
    tables: MarketTables, statement: str, as_of: AsOf = "latest", analyse: bool = True
) -> DataFrame:
    """Run Spark SQL against the stored tables and views, and anything else `Database.sql_session` provides.

    If `analyse` is set, tables with no catalog statistics first have their row counts computed from file footers.
    """
    return tables.database(analyse).sql_session(as_of).sql(statement)


def summarise(
    datasets: Mapping[str, DataFrame], headlines: Mapping[str, str]
) -> DataFrame:
    """Return each dataset's row count and its headline metric's null count and range, including empty datasets."""

    def summarise_dataset(name: str) -> DataFrame:
        return datasets[name].agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(headlines[name]).isNull()).alias("null_count"),
            F.min(headlines[name]).alias("min_value"),
            F.max(headlines[name]).alias("max_value"),
        )

    return reduce(DataFrame.unionByName, map(summarise_dataset, headlines))


def extract_analysis_headlines(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the nine datasets in long format, with each row's symbols, date (if any) and headline `value`."""

    def select_headline(name: str) -> DataFrame:
        df = datasets[name].withColumnsRenamed(
            {"symbol_a": "symbol", "symbol_b": "other_symbol"}
        )
        dimensions = (
            column
            for column in ("symbol", "other_symbol", "date")
            if column in df.columns
        )
        return df.select(
            F.lit(name).alias("dataset"),
            *dimensions,
            F.col(ANALYSIS_HEADLINES[name]).alias("value"),
        )

    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(select_headline, ANALYSIS_HEADLINES),
    )
    return combined.select("dataset", "symbol", "other_symbol", "date", "value")


def _write_analysis(
    market: Market, watchlists: Watchlists, output: str
) -> dict[str, DataFrame]:
    market_reports = (
        summaries.performers_summary,
        summaries.volatility_summary,
        summaries.dominance_summary,
        charts.volatility_comparison,
        charts.dominance_shares,
        charts.performance_comparison,
    )
    with cached(charts.daily_series(market)) as series:
        builders = {
            "return_correlation": watchlists.return_correlation,
            "price_evolution": partial(series.select, *charts.PRICE_EVOLUTION_COLUMNS),
            "volume_series": partial(series.select, *charts.VOLUME_SERIES_COLUMNS),
            **{report.__name__: partial(report, market) for report in market_reports},
        }
        return _write_all(market, builders, output)


def _write_all(
    market: Market, builders: Mapping[str, Callable[[], DataFrame]], output: str
) -> dict[str, DataFrame]:
    def build_and_write(name: str) -> DataFrame:
        return write_dataset(builders[name](), output, name)

    written = run_concurrently(
        market.assets.sparkSession,
        *(partial(build_and_write, name) for name in builders),
    )
    return dict(zip(builders, written, strict=True))
