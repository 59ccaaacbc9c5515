"""Monthly selection of tracked assets by market cap, as an alternative to a manually maintained list."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import month_label
from quotemill.market import Market
from quotemill.operators.skew import broadcast_if_small
from quotemill.runtime import checkpoint, run_with_observation

_MEMBER_KEY = ["month", "crypto_id"]


def tracked_list_review(market: Market, size: int = 50) -> DataFrame:
    """Return each month's top `size` assets by market cap, and which `entered`, `stayed` or `left` since last review.

    Every month in which a known asset has a price is reviewed. Assets are ranked by their last non-null market cap of
    the month and excluded unless it is positive; ties are broken by ascending id. Spark applies a per-task top-N
    before the shuffle for a `size` up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    last_cap = F.max_by(
        "market_cap", F.when(F.col("market_cap").isNotNull(), F.col("date"))
    ).alias("market_cap")
    monthly = market.prices.groupBy(
        F.trunc("date", "month").alias("month"), "crypto_id"
    ).agg(last_cap)
    monthly = (
        market.named(monthly).drop("name").withColumn("month", month_label("month"))
    )
    caps, observed = run_with_observation(
        monthly,
        checkpoint,
        months=F.concat_ws(",", F.sort_array(F.collect_set("month"))),
    )

    rank = F.row_number().over(
        Window.partitionBy("month").orderBy(F.desc("market_cap"), "crypto_id")
    )
    members = checkpoint(
        caps.filter(F.col("market_cap") > 0)
        .withColumn("place", rank)
        .filter(F.col("place") <= size)
    )
    months = F.split(F.lit(observed["months"]), ",")
    next_review = F.get(months, F.array_position(months, F.col("month")).cast("int"))
    prev_members = members.select(
        next_review.alias("month"),
        "crypto_id",
        "symbol",
        F.col("place").alias("previous_place"),
    )
    prev_members = prev_members.dropna(subset=["month"])
    current_caps = caps.join(
        broadcast_if_small(prev_members.select(_MEMBER_KEY)), _MEMBER_KEY, "left_semi"
    )

    combined = members.unionByName(prev_members, allowMissingColumns=True).unionByName(
        current_caps, allowMissingColumns=True
    )
    aggregates = (
        F.max(name).alias(name) for name in ("market_cap", "place", "previous_place")
    )
    status = (
        F.when(F.isnull("place"), "left")
        .when(F.isnull("previous_place"), "entered")
        .otherwise("stayed")
    )
    review = (
        combined.groupBy(*_MEMBER_KEY, "symbol")
        .agg(*aggregates)
        .withColumn("status", status)
    )
    return review.orderBy("month", F.asc_nulls_last("place"), "previous_place")


def write_latest_list(review: DataFrame, output_dir: str) -> str:
    """Write the latest list's ids, one per line in rank order, and return the path for `analyse --assets-file`."""
    path = f"{output_dir}/tracked_ids.txt"
    latest = review.filter(
        (F.col("month") == review.agg(F.max("month")).scalar())
        & F.col("place").isNotNull()
    )
    latest.repartition(1).sortWithinPartitions("place").select("crypto_id").write.mode(
        "overwrite"
    ).text(path)
    return path
