"""Version history (SCD Type 2) of daily prices, with a validity interval for each version.

At any point in time, the current quote is the last to arrive among those fetched so far. Polling frequency is
unbounded, so hot (asset, date) keys are split into time slots instead of using a single window partition. Each slot
is joined with the state it needs from the others: the previous current quote, the number of earlier versions, and the
start of the next version. Quotes for all other keys are shuffled once.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.cleaning import to_price_rows, has_price, deduplicate_keep_last
from quotemill.operators.skew import broadcast_if_small
from quotemill.runtime import checkpoint
from quotemill.schemas import PRICE_KEY, PRICE_VALUE_COLUMNS

_SLOT_KEY = [*PRICE_KEY, "slot"]


def price_versions(
    raw_quotes: DataFrame,
    slot_duration: timedelta = timedelta(minutes=10),
    window_quotes: int = 100_000,
) -> DataFrame:
    """Return each `version` per asset and date, numbered from 1, with its values, `valid_from` and `valid_to`.

    Unchanged values create no version. `valid_to` is exclusive, and null for the latest version. Keys with more than
    `window_quotes` quotes are split into slots of `slot_duration`; neither parameter affects the result.
    """
    quotes = to_price_rows(raw_quotes.filter(has_price()), "seq", "fetched_at")
    hot_keys = broadcast_if_small(
        quotes.groupBy(*PRICE_KEY)
        .count()
        .filter(F.col("count") > window_quotes)
        .drop("count")
    )
    unskewed_versions = _build_versions_single_window(
        quotes.join(hot_keys, PRICE_KEY, "left_anti")
    )
    if hot_keys.isEmpty():
        return unskewed_versions
    return unskewed_versions.unionByName(
        _build_versions_by_slot(
            quotes.join(hot_keys, PRICE_KEY, "left_semi"), slot_duration
        )
    )


def _build_versions_single_window(quotes: DataFrame) -> DataFrame:
    # Break `fetched_at` ties by descending `seq`, so only the last arrival can start a version.
    window = Window.partitionBy(*PRICE_KEY).orderBy("fetched_at", F.desc("seq"))
    previous_quote = F.max(_quote_struct()).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    changes = quotes.withColumn("known", previous_quote).filter(
        _is_new_version(_quote_struct())
    )
    return changes.select(
        *PRICE_KEY,
        F.row_number().over(window).alias("version"),
        *PRICE_VALUE_COLUMNS,
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(window).alias("valid_to"),
    )


def _build_versions_by_slot(quotes: DataFrame, slot_duration: timedelta) -> DataFrame:
    slotted_quotes = deduplicate_keep_last(
        quotes, [*PRICE_KEY, "fetched_at"], "seq"
    ).select(
        *PRICE_KEY,
        F.floor(
            F.unix_micros("fetched_at") / (slot_duration // timedelta(microseconds=1))
        ).alias("slot"),
        F.col("fetched_at").alias("valid_from"),
        _quote_struct().alias("quote"),
    )
    within_slot = Window.partitionBy(*_SLOT_KEY).orderBy("valid_from")
    across_slots = Window.partitionBy(*PRICE_KEY).orderBy("slot")
    prior_rows, prior_slots = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (within_slot, across_slots)
    )

    prior_state = (
        slotted_quotes.groupBy(*_SLOT_KEY)
        .agg(F.max(F.max("quote")).over(prior_slots).alias("carried"))
        .dropna()
    )
    previous_quote = F.greatest("carried", F.max("quote").over(prior_rows))
    with_previous = slotted_quotes.join(prior_state, _SLOT_KEY, "left").withColumn(
        "known", previous_quote
    )
    changes = checkpoint(
        with_previous.filter(_is_new_version(F.col("quote"))).select(
            *_SLOT_KEY, "valid_from", "quote.figures.*"
        )
    )

    slot_bounds = changes.groupBy(*_SLOT_KEY).agg(
        F.sum(F.count("*")).over(prior_slots).alias("versions_before"),
        F.lead(F.min("valid_from")).over(across_slots).alias("next_start"),
    )
    return changes.join(
        slot_bounds.dropna("all", subset=["versions_before", "next_start"]),
        _SLOT_KEY,
        "left",
    ).select(
        *PRICE_KEY,
        (F.zeroifnull("versions_before") + F.row_number().over(within_slot))
        .cast("int")
        .alias("version"),
        *PRICE_VALUE_COLUMNS,
        "valid_from",
        F.coalesce(F.lead("valid_from").over(within_slot), "next_start").alias(
            "valid_to"
        ),
    )


def _quote_struct() -> Column:
    return F.struct("seq", F.struct(*PRICE_VALUE_COLUMNS).alias("figures"))


def _is_new_version(quote: Column) -> Column:
    """Check whether `quote` is the first, or arrived after the `known` quote and has different values."""
    previous = F.col("known")
    return previous.isNull() | (
        (quote["seq"] > previous["seq"]) & (quote["figures"] != previous["figures"])
    )


def get_prices_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the daily price table at `as_of`, for reproducing past reports."""
    is_current = (F.col("valid_from") <= as_of) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    )
    return versions.filter(is_current).select(*PRICE_KEY, *PRICE_VALUE_COLUMNS)
