"""Price panels, common calendars and correlation matrices for the assets tracked by each collection run.

Each asset's history is stored as one row of arrays, bounded in size by the calendar. Joins are salted to
handle skew on both keys: one asset may be on most watchlists, and one list may be far longer than the rest.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.correlation import kernels
from quotemill.correlation.tiles import BLOCK_SIZE, apply_to_tiles
from quotemill.functions.arrays import daily_changes, let
from quotemill.functions.numeric import percent_of, has_multiple_values
from quotemill.market import Market
from quotemill.operators.metrics import collect_price_histories
from quotemill.operators.skew import salted_join
from quotemill.runtime import checkpoint

_NEVER = 2**31 - 1


class SymbolCollisionError(ValueError):
    """Two tracked assets have the same symbol and a price on the same date, so a panel cell is ambiguous."""


def column_names(symbols: Sequence[str]) -> list[str]:
    """Convert symbols to column names that are case-insensitively unique and distinct from `date`.

    On a collision, use the first available name among `<symbol>_2`, `<symbol>_3` and so on.
    """
    reserved = {symbol.casefold() for symbol in symbols}
    used = {"date", ""}
    names = []
    for symbol in symbols:
        candidates = (
            name
            for suffix in count(2)
            if (name := f"{symbol}_{suffix}").casefold() not in reserved
        )
        names.append(
            next(
                name
                for name in chain([symbol], candidates)
                if name.casefold() not in used
            )
        )
        used.add(names[-1].casefold())
    return names


class Watchlists:
    """Price series per run, one for each distinct id in its `cryptos` that is a known asset with prices.

    If `runs` is omitted, the whole market is treated as run 0. This only suits a small market because
    the matrix has a cell for every pair; use `market_wide` for large ones.

    If `carry_prices` is false, prices are not forward-filled, so a series has no return on a missing
    date or on the date after it.
    """

    def __init__(
        self, market: Market, runs: DataFrame | None = None, carry_prices: bool = True
    ):
        self._market = market
        self._runs = runs
        self._carry_prices = carry_prices

    @cached_property
    def series(self) -> DataFrame:
        """The `(run_id, crypto_id, symbol, dates, prices)` rows, computed once and checkpointed."""
        if self._runs is None:
            tracked_df = self._market.assets.select(
                F.lit(0).cast("bigint").alias("run_id"), "crypto_id"
            )
        else:
            tracked_df = self._runs.select(
                "run_id", F.explode(F.array_distinct("cryptos")).alias("crypto_id")
            )
        prices_df = self._market.prices_of(tracked_df.select("crypto_id").distinct())
        histories_df = self._market.named(collect_price_histories(prices_df)).drop(
            "name"
        )
        return checkpoint(
            salted_join(tracked_df, histories_df, ["crypto_id"], spread_by="run_id")
        )

    def symbol_clashes(self) -> DataFrame:
        """Return the symbol collisions that prevent building a run's panel, with the number of dates affected."""
        duplicate_symbols_df = (
            self.series.groupBy("run_id", "symbol").count().filter(F.col("count") > 1)
        )
        return (
            salted_join(
                self.series,
                duplicate_symbols_df,
                ["run_id", "symbol"],
                spread_by="crypto_id",
            )
            .select("run_id", "symbol", F.explode("dates").alias("date"))
            .groupBy("run_id", "symbol", "date")
            .count()
            .filter(F.col("count") > 1)
            .groupBy("run_id", "symbol")
            .agg(
                F.count("*").alias("clashing_dates"), F.min("date").alias("first_clash")
            )
        )

    def panels(self, collisions: DataFrame | None = None) -> DataFrame:
        """Return one row per run and date with the run's sorted `symbols` and their `prices`, null where missing.

        Runs with a symbol collision are excluded. Pass `collisions` to reuse the result of `symbol_clashes`.
        """
        excluded_df = self.symbol_clashes() if collisions is None else collisions
        symbols_df = self.series.groupBy("run_id").agg(
            F.sort_array(F.collect_set("symbol")).alias("symbols")
        )
        daily_df = (
            self.series.select(
                "run_id",
                "symbol",
                F.inline(F.arrays_zip("dates", "prices")).alias("date", "price"),
            )
            .groupBy("run_id", "date")
            .agg(F.collect_list(F.struct("symbol", "price")).alias("cells"))
        )
        panel_df = salted_join(
            daily_df,
            symbols_df.join(excluded_df, "run_id", "left_anti"),
            ["run_id"],
            spread_by="date",
        )

        null_price = F.lit(None).cast("double").alias("price")
        missing_symbols = F.array_except("symbols", F.col("cells")["symbol"])
        null_cells = F.transform(
            missing_symbols, lambda symbol: F.struct(symbol.alias("symbol"), null_price)
        )
        return panel_df.select(
            "run_id",
            "date",
            "symbols",
            F.sort_array(F.concat("cells", null_cells)).price.alias("prices"),
        )

    def wide_panel(self, run_id: int = 0) -> DataFrame:
        """Pivot one run's panel to a price column per symbol, named by `column_names`, with no column limit."""
        run = (
            self
            if self._runs is None
            else Watchlists(self._market, self._runs.filter(F.col("run_id") == run_id))
        )
        if collision := run.symbol_clashes().first():
            raise SymbolCollisionError(
                f"Run {run_id} has two prices for {collision.symbol!r} on {collision.first_clash}"
            )
        symbols = sorted(
            row.symbol for row in run.series.select("symbol").distinct().collect()
        )
        price_exprs = (f"prices[{index}]" for index in range(len(symbols)))
        return (
            run.panels()
            .orderBy("date")
            .selectExpr("date", *price_exprs)
            .toDF("date", *column_names(symbols))
        )

    def aligned_returns(self) -> DataFrame:
        """Compute each series' fractional returns, aligned to its run's common calendar.

        The calendar includes every date on which any series has a price, and missing prices are
        forward-filled. If any series has no return on a date (no prior price, or a prior price of zero),
        that date is dropped for the whole run, so the series that starts last truncates all the others.
        """
        daily_returns = F.inline(F.arrays_zip("calendar", "returns")).alias(
            "date", "aligned_return"
        )
        return self._return_vectors().select("run_id", "crypto_id", daily_returns)

    def return_correlation(self, block_size: int = BLOCK_SIZE) -> DataFrame:
        """Compute each run's full Pearson matrix of `aligned_returns`, one row per cell, including the diagonal."""
        return apply_to_tiles(
            self._return_vectors().select(
                "run_id", "crypto_id", "symbol", "returns", "series_count"
            ),
            F.ceil(F.col("series_count") / block_size),
            kernels.all_cells,
            "run_id BIGINT, crypto_id_a STRING, crypto_id_b STRING, symbol_a STRING, symbol_b STRING,"
            " observations BIGINT, correlation DOUBLE",
            group=["run_id"],
        )

    def portfolio_risk(self) -> DataFrame:
        """Compute the return, volatility and per-asset risk contribution of each run's equal-weight portfolio.

        Metrics are daily percentages over the dates of `aligned_returns`; a run needs at least two dates. Risk
        contribution is the asset's weighted covariance with the portfolio divided by the portfolio variance,
        which takes a single pass and no pairwise covariance matrix.
        """
        vectors_df = self._return_vectors().filter(F.size("calendar") > 1)
        series_df = checkpoint(
            vectors_df.select("run_id", "crypto_id", "series_count", "returns")
        )
        portfolios_df = (
            series_df.select("run_id", F.posexplode("returns").alias("day", "own"))
            .groupBy("run_id", "day")
            .agg(F.avg(F.col("own") * 100).alias("pooled"))
            .groupBy("run_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("day", "pooled"))).pooled.alias(
                    "pooled"
                )
            )
        )
        daily_df = salted_join(
            series_df, portfolios_df, ["run_id"], spread_by="crypto_id"
        ).select(
            "run_id",
            "crypto_id",
            "series_count",
            F.inline(F.arrays_zip("returns", "pooled")).alias("own", "pooled"),
        )
        asset_return_pct = F.col("own") * 100
        risk_share = percent_of(
            F.covar_samp(asset_return_pct, "pooled"),
            F.max("series_count") * F.var_samp("pooled"),
        )
        return daily_df.groupBy("run_id", "crypto_id").agg(
            F.count("*").alias("observations"),
            F.stddev_samp(asset_return_pct).alias("asset_volatility"),
            F.avg("pooled").alias("portfolio_return"),
            F.stddev_samp("pooled").alias("portfolio_volatility"),
            F.when(has_multiple_values("pooled"), risk_share).alias("risk_share_pct"),
        )

    def _return_vectors(self) -> DataFrame:
        """Add the run's `calendar` and `series_count` to each series, plus a `returns` array aligned by date."""

        def align_to_calendar(changes: Column) -> Column:
            # The price is forward-filled past the series' last date, which gives a return of zero.
            first_date = F.get("dates", 0)
            return F.transform(
                "calendar",
                lambda day: F.zeroifnull(
                    F.get(changes, F.datediff(day, first_date) - 1)
                ),
            )

        with_calendar_df = salted_join(
            self.series, self._calendars(), ["run_id"], spread_by="crypto_id"
        )
        return with_calendar_df.withColumn(
            "returns", let(daily_changes("dates", "prices"), align_to_calendar)
        )

    def _calendars(self) -> DataFrame:
        """Compute each run's series count and the sorted dates on which every series has a return."""
        index = F.col("index")
        # After a zero price, returns are undefined up to and including the date of the next price.
        next_price_day = F.coalesce(
            F.unix_date(F.get("dates", index + 1)), F.lit(_NEVER)
        )
        daily_df = (
            self.series.select(
                "run_id",
                "dates",
                "prices",
                F.posexplode("dates").alias("index", "date"),
            )
            .groupBy("run_id", "date")
            .agg(
                F.count("*").alias("priced"),
                F.count_if(index == 0).alias("listings"),
                F.max(F.when(F.get("prices", index) == 0, next_price_day)).alias(
                    "blocks_until"
                ),
            )
        )
        run_window = Window.partitionBy("run_id").orderBy("date")
        preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = run_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        if self._carry_prices:
            price_pair_count = F.sum("listings").over(preceding_window)
        else:
            price_pair_count = F.least(
                "priced", F.lag("priced", default=0).over(run_window)
            )
        is_complete = price_pair_count == F.sum("listings").over(full_window)
        follows_zero_price = (
            F.max("blocks_until").over(preceding_window) >= F.unix_date("date")
        ).eqNullSafe(True)
        return (
            daily_df.withColumn(
                "kept", F.when(is_complete & ~follows_zero_price, F.col("date"))
            )
            .groupBy("run_id")
            .agg(
                F.sum("listings").alias("series_count"),
                F.sort_array(F.collect_list("kept")).alias("calendar"),
            )
        )
