"""Market-wide model that forecasts volatility over the next seven rows.

Volatility is persistent but mean-reverting, so the model is a linear combination of short, medium
and long-term measures, following Corsi's heterogeneous autoregressive (HAR) model (2009).
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.labels import RISK_CLASSES
from quotemill.functions.numeric import round_half_away
from quotemill.market import Market
from quotemill.models.features import compute_clipped_returns
from quotemill.operators.metrics import history, rolling_volatility
from quotemill.runtime import checkpoint
from quotemill.schemas import PRICE_KEY
from quotemill.sources.tables import write_dataset

FEATURES = ("recent_volatility", "fortnight_move", "usual_move")

# Shrink towards the no-change baseline by this weight, to allow for assets that never revert to their mean.
_BASELINE_WEIGHT = 0.25
# Task completion order affects a fit's last digits, so round forecasts to keep them reproducible.
_DECIMAL_PLACES = 6


def forecast_volatility(
    market: Market, output: str, holdout_days: int = 30
) -> DataFrame:
    """Train on labels known before the last `holdout_days`, then forecast the labelled holdout rows.

    `model` and its holdout `evaluation` are written under `output`.
    """
    examples = checkpoint(_compute_features_and_labels(market.prices).dropna())
    model = _train(
        examples.filter(F.col("known_on") <= market.day(holdout_days)), output
    )
    forecasts = _predict(
        examples.filter(F.col("date") > market.day(holdout_days)), model
    ).select(
        *PRICE_KEY, "recent_volatility", "actual_volatility", "predicted_volatility"
    )
    write_dataset(evaluate_forecasts(forecasts), output, "evaluation")
    return forecasts


def volatility_outlook(market: Market, output: str) -> DataFrame:
    """Train on all labelled rows, then forecast volatility and its risk class from the latest date."""
    examples = checkpoint(_compute_features_and_labels(market.prices))
    outlook = _predict(
        examples.filter(F.col("date") == market.day()),
        _train(examples.dropna(), output),
    )
    expected_class = RISK_CLASSES.classify("predicted_volatility").alias(
        "expected_risk_category"
    )
    return outlook.select(
        *PRICE_KEY, "recent_volatility", "predicted_volatility", expected_class
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of the no-change baseline."""

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - F.col("actual_volatility")) ** 2))

    return forecasts.agg(
        F.count("*").alias("examples"),
        rmse("predicted_volatility").alias("rmse"),
        rmse("recent_volatility").alias("baseline_rmse"),
    )


def _compute_features_and_labels(prices: DataFrame) -> DataFrame:
    """Compute `FEATURES` for rows with 30 trailing returns, plus `actual_volatility` and `known_on` if 7 follow."""
    window = history()
    abs_return = F.abs("daily_return")
    feature_cols = {
        "recent_volatility": rolling_volatility(
            "daily_return", window.rowsBetween(-6, 0)
        ),
        "fortnight_move": F.avg(abs_return).over(window.rowsBetween(-13, 0)),
        "usual_move": F.avg(abs_return).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "returns": F.count(abs_return).over(window.rowsBetween(-29, 0)),
    }
    label_cols = {
        "actual_volatility": F.lead("recent_volatility", 7).over(window),
        "known_on": F.lead("date", 7).over(window),
    }
    examples = (
        compute_clipped_returns(prices)
        .withColumns(feature_cols)
        .withColumns(label_cols)
    )
    return examples.filter(F.col("returns") == 30).select(
        *PRICE_KEY, *FEATURES, *label_cols
    )


def _train(examples: DataFrame, output: str) -> LinearRegressionModel | None:
    """Fit the model and save it as `model` under `output`. Return None if the training set is empty."""
    if examples.isEmpty():
        return None
    change = F.col("actual_volatility") - F.col("recent_volatility")
    train_df = examples.withColumn(
        "label", F.col("recent_volatility") + (1 - _BASELINE_WEIGHT) * change
    )
    # The features are highly collinear; a small ridge penalty stabilises their weights on small datasets.
    model = LinearRegression(regParam=0.05, solver="normal").fit(
        _with_features(train_df)
    )
    model.write().overwrite().save(f"{output}/model")
    return model


def _predict(df: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Add `predicted_volatility`, falling back to the no-change baseline if `model` is None."""
    if model is None:
        return df.withColumn("predicted_volatility", F.col("recent_volatility"))
    forecast = round_half_away(F.greatest("prediction", F.lit(0.0)), _DECIMAL_PLACES)
    return model.transform(_with_features(df)).withColumn(
        "predicted_volatility", forecast
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*FEATURES)))
