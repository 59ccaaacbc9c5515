"""Report labels that classify volatility, risk-adjusted return, daily price changes and trends."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.numeric import ColumnOrName, as_column


@dataclass(frozen=True)
class ThresholdLabels:
    """Labels a value by the highest threshold it strictly exceeds, with a default for the rest, including null."""

    above: dict[float, str]
    otherwise: str

    def classify(self, value: ColumnOrName) -> Column:
        value = as_column(value)
        branches = [
            F.when(value > threshold, label)
            for threshold, label in sorted(self.above.items(), reverse=True)
        ]
        return F.coalesce(*branches, F.lit(self.otherwise))


# Thresholds and published labels. Downstream report consumers match on these exact strings.
RISK_CLASSES = ThresholdLabels(
    {5: "Très volatile", 3: "Volatile", 1.5: "Modérément volatile"}, "Peu volatile"
)
SUMMARY_RISK_CLASSES = ThresholdLabels({5: "Très volatile", 3: "Volatile"}, "Modéré")
RISK_RETURN_RATINGS = ThresholdLabels(
    {0.5: "Excellent", 0.2: "Bon", 0: "Moyen"}, "Faible"
)
MOVEMENTS = ThresholdLabels(
    {10: "🚀 Strong Up", 5: "📈 Up", -5: "➡️ Stable", -10: "📉 Down"}, "💥 Strong Down"
)
RISING_TREND = "Bullish"
FALLING_TREND = "Bearish"
NO_TREND = "Neutre"


def trend_signal(
    price: ColumnOrName,
    short_ma: ColumnOrName,
    long_ma: ColumnOrName,
    tolerance: float = 0.0,
) -> Column:
    """Classify `price` as above both moving averages, below both or neither. A null average gives no trend.

    A price within the relative `tolerance` of an average is treated as equal to it.
    """
    price = as_column(price)
    margin = F.abs(price) * tolerance
    short_diff = price - as_column(short_ma)
    long_diff = price - as_column(long_ma)
    return (
        F.when((short_diff > margin) & (long_diff > margin), RISING_TREND)
        .when((short_diff < -margin) & (long_diff < -margin), FALLING_TREND)
        .otherwise(NO_TREND)
    )
