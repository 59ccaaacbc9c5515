"""Post-load verification and profiling of the warehouse tables and views."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quotemill.reports import summaries
from quotemill.runtime import run_concurrently, create_local_dataframe
from quotemill.schemas import DATE, DOUBLE, INT, TABLE_NAMES, TEXT, schema
from quotemill.sources.database import Database
from quotemill.sources.warehouse import MarketTables

HEADLINES_SCHEMA = schema(section=TEXT, place=INT, label=TEXT, date=DATE, value=DOUBLE)
PREVIEW_ROWS = 5

# The (label, value) columns used to build each section's headline rows.
_HEADLINE_COLUMNS = {
    "table_counts": ("table_name", "row_count"),
    "date_range": ("bound", None),
    "preview": ("symbol", "price_usd"),
    "top_market_caps": ("symbol", "market_cap_billions"),
    "most_volatile": ("symbol", "avg_volatility"),
}
# The column summed as a control total to detect value changes in each table or view.
_SUMMED_COLUMNS = {
    "price_history": "price_usd",
    "metrics": "volatility_30d",
    "vw_price_analysis": "volatility_30d",
    "vw_monthly_performance": "avg_price",
}


@dataclass(frozen=True)
class VerificationReport:
    """The five report `sections` with all their columns, plus their combined `headlines` in long format."""

    sections: dict[str, DataFrame]
    headlines: DataFrame


def verify_tables(tables: MarketTables) -> VerificationReport:
    """Report row counts, the date range, a price view preview, and the largest and most volatile assets.

    Raises `IncompleteLoad` if the sections cannot be read from one consistent table state. Each section has
    at most five rows and is collected to the driver, so later updates cannot change it.
    """
    with tables.reading() as database:
        market = database.market
        row_counts = (
            database.spark.table(name).agg(F.lit(name), F.count("*"))
            for name in TABLE_NAMES
        )
        date_bounds = market.prices.agg(
            F.min("date").alias("min_date"), F.max("date").alias("max_date")
        )
        queries = {
            "table_counts": reduce(DataFrame.union, row_counts).toDF(
                "table_name", "row_count"
            ),
            "date_range": date_bounds.unpivot([], date_bounds.columns, "bound", "date"),
            "preview": _preview_price_view(database, latest_only=True),
            "top_market_caps": summaries.top_market_caps(market),
            "most_volatile": summaries.most_volatile(market),
        }
        rows = dict(
            zip(
                queries,
                run_concurrently(
                    database.spark, *(df.collect for df in queries.values())
                ),
                strict=True,
            )
        )
        if len(rows["preview"]) < PREVIEW_ROWS:
            rows["preview"] = _preview_price_view(database, latest_only=False).collect()
    rows["table_counts"].sort(key=lambda row: TABLE_NAMES.index(row.table_name))

    headlines = [
        _build_headline_row(section, position, row)
        for section in rows
        for position, row in enumerate(rows[section], 1)
    ]
    sections = {
        section: create_local_dataframe(
            tables.spark, queries[section].schema, rows[section]
        )
        for section in rows
    }
    return VerificationReport(
        sections, create_local_dataframe(tables.spark, HEADLINES_SCHEMA, headlines)
    )


def profile_objects(tables: MarketTables) -> DataFrame:
    """Profile every stored table and view, reading each by name from one consistent table state.

    Returns one row per object with its sorted `column_names`, row count, latest date or month, and control total.
    """
    with tables.reading() as database:

        def profile_object(name: str, kind: str) -> DataFrame:
            df = database.spark.table(f"`{name}`")
            period = next(
                (F.col(column) for column in ("date", "month") if column in df.columns),
                F.lit(None),
            )
            return df.agg(
                F.lit(name).alias("object_name"),
                F.lit(kind).alias("kind"),
                F.lit(sorted(df.columns)).alias("column_names"),
                F.count("*").alias("row_count"),
                F.max(period).cast(TEXT).alias("latest_period"),
                F.sum(_SUMMED_COLUMNS.get(name, F.lit(None).cast(DOUBLE))).alias(
                    "value_sum"
                ),
            )

        profiles = reduce(
            DataFrame.union,
            (profile_object(*entry) for entry in database.kinds().items()),
        )
        return create_local_dataframe(tables.spark, profiles.schema, profiles.collect())


def _preview_price_view(database: Database, latest_only: bool) -> DataFrame:
    """Return the most recent rows of the price view. Reading only the latest date almost always yields enough rows."""
    view = database.spark.table("vw_price_analysis")
    if latest_only:
        view = view.filter(F.col("date") == database.market.day())
    return view.orderBy(
        F.desc("date"), *(name for name in view.columns if name != "date")
    ).limit(PREVIEW_ROWS)


def _build_headline_row(section: str, position: int, row: Row) -> tuple:
    label, value = map(row.asDict().get, _HEADLINE_COLUMNS[section])
    return (
        section,
        position,
        label,
        row.asDict().get("date"),
        None if value is None else float(value),
    )
