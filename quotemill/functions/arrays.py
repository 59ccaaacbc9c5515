"""Column expressions for arrays that hold a single series, window frame or record."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.numeric import ColumnOrName, as_column, relative_change


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it repeatedly or inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_median(values: ColumnOrName) -> Column:
    """Return the exact median of a null-free array, or null if empty. Even lengths average the middle two values."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            F.get(sorted_values, F.shiftright(size - 1, 1))
            + F.get(sorted_values, F.shiftright(size, 1))
        ) / 2

    return let(F.sort_array(values), compute_median)


def daily_changes(dates: ColumnOrName, prices: ColumnOrName) -> Column:
    """Compute a series' relative change for every calendar day after its first date, through its last.

    Missing days are forward-filled, so their change is 0. A change from a zero price is null.
    """

    def compute_changes(series: Column) -> Column:
        def fill_interval(day: Column, prev_idx: Column) -> Column:
            gap_changes = F.array_repeat(
                F.lit(0.0), F.datediff(day, series.dates[prev_idx]) - 1
            )
            return F.array_append(
                gap_changes,
                relative_change(series.prices[prev_idx + 1], series.prices[prev_idx]),
            )

        return F.flatten(
            F.transform(F.slice(series.dates, 2, F.size(series.dates)), fill_interval)
        )

    return let(
        F.struct(as_column(dates).alias("dates"), as_column(prices).alias("prices")),
        compute_changes,
    )
