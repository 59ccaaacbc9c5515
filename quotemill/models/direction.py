"""Market-wide logistic regression that predicts price direction from three lagged returns."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.market import Market
from quotemill.models.features import lag_names, compute_lagged_returns
from quotemill.runtime import checkpoint
from quotemill.schemas import PRICE_KEY
from quotemill.sources.tables import write_dataset

LAGS = 3


def predict_direction(
    market: Market, output: str, holdout_days: int = 30, penalty: float = 0.005
) -> DataFrame:
    """Train on all but the last `holdout_days`, then score the holdout set with the saved model.

    The model minimises mean log loss plus `penalty` times the squared weights. `model` and its holdout
    `evaluation` are written under `output`. Scores are null unless the training set contains both classes.
    """
    examples = checkpoint(compute_lagged_returns(market.prices, LAGS)).withColumn(
        "went_up", F.col("daily_return") > 0
    )
    is_training = F.col("date") <= market.day(holdout_days)
    train_df = examples.filter(is_training)
    holdout_df = examples.filter(~is_training)

    if train_df.agg(F.bool_or("went_up") & ~F.bool_and("went_up")).first()[0]:
        # Spark ML halves its L2 penalty and applies it to standardised features by default.
        estimator = LogisticRegression(
            regParam=2 * penalty, standardization=False, family="binomial", tol=1e-9
        )
        model = estimator.fit(
            _with_features(train_df).withColumn(
                "label", F.col("went_up").cast("double")
            )
        )
        model.write().overwrite().save(f"{output}/model")
        scored = score_direction(holdout_df, f"{output}/model")
    else:
        scored = holdout_df.withColumn("probability_up", F.lit(None).cast("double"))

    probability = F.col("probability_up")
    scores = scored.select(
        *PRICE_KEY, "went_up", probability, (probability > 0.5).alias("predicted_up")
    )
    write_dataset(evaluate_direction(scores), output, "evaluation")
    return scores


def score_direction(examples: DataFrame, model_path: str) -> DataFrame:
    """Score the output of `compute_lagged_returns` with a saved model, adding `probability_up`."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_features(examples)
    )
    return scored.select(
        *examples.columns,
        vector_to_array(F.col("probability"))[1].alias("probability_up"),
    )


def evaluate_direction(scores: DataFrame) -> DataFrame:
    """Compute accuracy and log loss, with the positive class rate as a baseline."""
    probability = F.col("probability_up")
    return scores.agg(
        F.count("*").alias("examples"),
        F.avg(F.col("went_up").cast("double")).alias("share_up"),
        F.avg((F.col("predicted_up") == F.col("went_up")).cast("double")).alias(
            "accuracy"
        ),
        F.avg(
            -F.log(F.when(F.col("went_up"), probability).otherwise(1 - probability))
        ).alias("log_loss"),
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.array(*lag_names(LAGS))))
