"""Validate the provider's JSON responses and flatten the valid ones into asset and quote rows.

Each response body is validated independently and parsed once, in the JVM.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from quotemill.functions.dates import epoch_millis_to_date
from quotemill.functions.numeric import finite_or_null
from quotemill.operators.skew import repartition_small_scan
from quotemill.runtime import cached, run_concurrently
from quotemill.schemas import API_RESPONSES_SCHEMA, DOUBLE, LONG, TEXT, schema
from quotemill.sources.tables import write_dataset

INFO, CHART = "info", "market_chart"
ENDPOINTS = (INFO, CHART)

# Unlike typed fields, variant fields distinguish a missing key from a null, and a string from a number.
_VARIANT = VariantType()
_CURRENCY_SCHEMA = schema(usd=_VARIANT)
INFO_BODY_SCHEMA = schema(
    id=_VARIANT,
    symbol=_VARIANT,
    name=_VARIANT,
    market_cap_rank=_VARIANT,
    market_data=schema(
        current_price=_CURRENCY_SCHEMA,
        market_cap=_CURRENCY_SCHEMA,
        total_volume=_CURRENCY_SCHEMA,
    ),
)
_POINTS_TYPE = ArrayType(ArrayType(DOUBLE))
CHART_BODY_SCHEMA = schema(
    prices=_POINTS_TYPE, market_caps=_POINTS_TYPE, total_volumes=_POINTS_TYPE
)

_INFO_TEXT_FIELDS = ("id", "symbol", "name")
_INFO_NUMERIC_FIELDS = INFO_BODY_SCHEMA["market_data"].dataType.names
_NUMERIC_TYPE_PATTERN = "^(BIGINT|DECIMAL|DOUBLE)"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# Years 1 to 9999, in epoch milliseconds.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def is_request_successful() -> Column:
    """Check that the request returned a non-error HTTP status. Timed-out requests have a null status."""
    return F.coalesce(F.col("status") < 400, F.lit(False))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed `info` and `chart` bodies and a rejection `reason`, which is null for valid responses.

    The reason is the first match among `request_failed`, `bad_json` (not a single complete JSON object),
    `bad_shape` (unknown endpoint, or a required key is missing or has the wrong type) and `unequal_arrays`.
    """
    parsed = F.struct(
        _parse_body(INFO, INFO_BODY_SCHEMA).alias("info"),
        _parse_body(CHART, CHART_BODY_SCHEMA).alias("chart"),
    )
    # A generator expression stops the optimizer from duplicating the parse in every downstream filter and projection.
    parsed_df = repartition_small_scan(responses, "response_id").select(
        "*", F.inline(F.array(parsed))
    )
    documents_df = parsed_df.withColumns(
        {
            "info": _extract_document(F.col("info")),
            "chart": _extract_document(F.col("chart")),
        }
    )
    price_count, cap_count, volume_count = (
        F.size(F.col("chart")[name]) for name in CHART_BODY_SCHEMA.names
    )
    reason = (
        F.when(~is_request_successful(), "request_failed")
        .when(_is_asset_document(F.col("info")), None)
        .when(
            _is_chart(F.col("chart")),
            F.when(
                (price_count != cap_count) | (price_count != volume_count),
                "unequal_arrays",
            ),
        )
        .when(_is_json_object(), "bad_shape")
        .otherwise("bad_json")
    )
    return documents_df.withColumn("reason", reason)


def good_responses(validated_df: DataFrame, endpoint: str | None = None) -> DataFrame:
    valid_df = validated_df.filter(F.col("reason").isNull())
    return (
        valid_df if endpoint is None else valid_df.filter(F.col("endpoint") == endpoint)
    )


def rejected_responses(validated_df: DataFrame) -> DataFrame:
    """Return the raw rejected responses, including body and status, with their rejection reason."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        *API_RESPONSES_SCHEMA.names, "reason"
    )


def asset_rows(validated_df: DataFrame) -> DataFrame:
    """Return one asset row per valid `info` response, with an uppercase symbol and USD values."""
    info = F.col("info")
    return good_responses(validated_df, INFO).select(
        "run_id",
        "response_id",
        "fetched_at",
        info["id"].cast("string").alias("id"),
        F.upper(info["symbol"].cast("string")).alias("symbol"),
        info["name"].cast("string").alias("name"),
        _integer_or_null(info["market_cap_rank"]).alias("market_cap_rank"),
        *(
            finite_or_null(info["market_data"][name]["usd"].try_cast("double")).alias(
                name
            )
            for name in _INFO_NUMERIC_FIELDS
        ),
    )


def extract_quotes(validated_df: DataFrame) -> DataFrame:
    """Explode valid charts into one quote per point. Arrays are zipped by position; dates come from price timestamps."""
    points = F.arrays_zip(
        *(F.col("chart")[name].alias(name) for name in CHART_BODY_SCHEMA.names)
    )
    exploded_df = good_responses(validated_df, CHART).select(
        "run_id",
        "response_id",
        "crypto_id",
        "fetched_at",
        F.posexplode(points).alias("position", "point"),
    )
    price, cap, volume = (F.col("point")[name] for name in CHART_BODY_SCHEMA.names)
    return exploded_df.select(
        "run_id",
        "response_id",
        "position",
        "crypto_id",
        "fetched_at",
        epoch_millis_to_date(price[0]).alias("date"),
        finite_or_null(price[1]).alias("price"),
        finite_or_null(cap[1]).alias("market_cap"),
        finite_or_null(volume[1]).alias("volume"),
    )


def fetch_order(df: DataFrame) -> Column:
    """Return a sort key that orders asset or quote rows from oldest to newest fetch, regardless of arrival time."""
    return F.struct(
        *(
            name
            for name in ("fetched_at", "response_id", "position")
            if name in df.columns
        )
    )


def split_responses(
    responses: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write every response to `good_responses` or `rejected_responses` under `output`; return both."""
    with cached(validate_responses(responses).drop("info", "chart")) as validated_df:
        valid_df, rejected_df = run_concurrently(
            responses.sparkSession,
            lambda: write_dataset(
                good_responses(validated_df).drop("reason"),
                output_dir,
                "good_responses",
            ),
            lambda: write_dataset(
                rejected_responses(validated_df), output_dir, "rejected_responses"
            ),
        )
    return valid_df, rejected_df


def _wrap_body_with_checksum() -> Column:
    """Wrap the body in a JSON object whose last field, `seal`, is the body's checksum.

    `from_json` stops after the first value and ignores trailing content. It only reaches the checksum if the
    body is exactly one JSON value.
    """
    return F.concat(
        F.lit('{"document":'),
        "body",
        F.lit(',"seal":'),
        F.xxhash64("body").cast("string"),
        F.lit("}"),
    )


def _parse_body(endpoint: str, body_schema: StructType) -> Column:
    parsed = F.from_json(
        _wrap_body_with_checksum(),
        schema(document=body_schema, seal=LONG, error=TEXT),
        _STRICT_JSON_OPTIONS,
    )
    return F.when(is_request_successful() & (F.col("endpoint") == endpoint), parsed)


def _is_fully_parsed(parsed: Column) -> Column:
    return parsed["error"].isNull() & (parsed["seal"] == F.xxhash64("body"))


def _extract_document(parsed: Column) -> Column:
    return F.when(_is_fully_parsed(parsed), parsed["document"])


def _is_json_object() -> Column:
    """Check JSON object syntax only. This second parse runs only for bodies that fail schema validation."""
    parsed = F.from_json(
        _wrap_body_with_checksum(), schema(seal=LONG, error=TEXT), _STRICT_JSON_OPTIONS
    )
    return F.col("body").rlike(r"^\s*\{") & _is_fully_parsed(parsed)


def _is_asset_document(info: Column) -> Column:
    string_checks = [
        F.schema_of_variant(info[name]) == "STRING" for name in _INFO_TEXT_FIELDS
    ]
    usd_values = (info["market_data"][name]["usd"] for name in _INFO_NUMERIC_FIELDS)
    numeric_checks = [
        F.schema_of_variant(value).rlike(f"{_NUMERIC_TYPE_PATTERN}|^VOID")
        for value in usd_values
    ]
    return reduce(and_, string_checks + numeric_checks)


def _is_chart(chart: Column) -> Column:
    """Validate the chart's points. Only price timestamps are converted to dates, so only those are range-checked."""

    def is_valid_point(point: Column) -> Column:
        return (F.size(point) == 2) & F.get(point, 0).isNotNull()

    has_valid_timestamps = F.forall(
        chart["prices"], lambda point: F.get(point, 0).between(*_EPOCH_MILLIS_RANGE)
    )
    return reduce(
        and_,
        (F.forall(chart[name], is_valid_point) for name in CHART_BODY_SCHEMA.names),
        has_valid_timestamps,
    )


def _integer_or_null(value: Column) -> Column:
    """Cast a variant to int, returning null for strings, booleans and fractions, which a plain cast would coerce."""
    int_value = value.try_cast("int")
    return F.when(
        F.schema_of_variant(value).rlike(_NUMERIC_TYPE_PATTERN)
        & (int_value == value.try_cast("double")),
        int_value,
    )
