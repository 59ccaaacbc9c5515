"""Collection job: convert landed API responses into CSV landing files and one manifest per run.

The process that lands the responses calls the provider; `build_retry_list` gives it the pending requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import format_utc_iso
from quotemill.operators.skew import can_broadcast, salted_join
from quotemill.runtime import cached, run_concurrently
from quotemill.sources.landing_files import LandingFolder
from quotemill.sources.landing_lines import ASSET_FILE, QUOTE_FILE
from quotemill.sources.responses import (
    CHART,
    ENDPOINTS,
    INFO,
    asset_rows,
    good_responses,
    validate_responses,
    extract_quotes,
    rejected_responses,
)
from quotemill.sources.tables import write_dataset

REQUEST_KEY = ["run_id", "crypto_id", "endpoint"]


def collect(
    responses: DataFrame, landing: LandingFolder, runs: DataFrame | None = None
) -> None:
    """Write the asset and quote files with run and fetch metadata on each row, and quarantine invalid responses.

    All valid responses are kept, including retries and duplicates, and invalid ones never fail the job. If
    `runs` is given, responses from other runs are ignored and each run gets a manifest. Otherwise, all responses
    are treated as a single collection.
    """
    if runs is not None:
        responses = _filter_known_runs(responses, runs.select("run_id"))
    body_if_rejected = F.when(F.col("reason").isNotNull(), F.col("body"))
    with cached(
        validate_responses(responses).withColumn("body", body_if_rejected)
    ) as validated:
        writes = [
            lambda: landing.write(ASSET_FILE, asset_rows(validated)),
            lambda: landing.write(QUOTE_FILE, extract_quotes(validated)),
            lambda: write_dataset(
                rejected_responses(validated), landing.folder, "rejected_responses"
            ),
        ]
        if runs is not None:
            writes.append(
                lambda: landing.write_manifests(build_manifests(validated, runs))
            )
        run_concurrently(landing.spark, *writes)


def build_manifests(validated: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's request parameters and its asset and quote counts, including runs with no responses."""
    point_count = F.when(F.col("endpoint") == CHART, F.size("chart.prices"))
    counts = (
        good_responses(validated)
        .groupBy("run_id")
        .agg(
            F.count_if(F.col("endpoint") == INFO).alias("assets"),
            F.sum(point_count).alias("points"),
        )
    )
    return runs.join(counts, "run_id", "left").select(
        "run_id",
        format_utc_iso("started_at").alias("collection_date"),
        F.zeroifnull("assets").alias("cryptos_count"),
        "days_of_history",
        F.zeroifnull("points").alias("data_points"),
        "cryptos",
    )


def build_retry_list(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's pending requests, with their attempt count and last failure.

    A run expects both endpoints for each id it tracks. A request is complete once it has any valid response.
    """
    expected = runs.select(
        "run_id",
        "days_of_history",
        F.explode(F.array_distinct(F.array_compact("cryptos"))).alias("crypto_id"),
    ).withColumn("endpoint", F.explode(F.lit(list(ENDPOINTS))))
    attempted = (
        validate_responses(responses)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(F.col("reason").isNull()).alias("settled"),
            F.max(F.struct("fetched_at", "response_id", "status", "reason")).alias(
                "last"
            ),
        )
    )
    pending = expected.join(attempted, REQUEST_KEY, "left").filter(
        ~F.col("settled").eqNullSafe(True)
    )
    return pending.select(
        *REQUEST_KEY,
        "days_of_history",
        F.zeroifnull("attempts").alias("attempts"),
        F.col("last.status").alias("last_status"),
        F.coalesce("last.reason", F.lit("not_attempted")).alias("last_reason"),
    )


def _filter_known_runs(responses: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Keep only the responses that belong to `run_ids`.

    Response bodies are shuffled only if `run_ids` is too large to broadcast. The join is then salted to handle skew.
    """
    if can_broadcast(run_ids):
        return responses.join(F.broadcast(run_ids), "run_id", "left_semi")
    return salted_join(responses, run_ids, ["run_id"], spread_by="response_id")
