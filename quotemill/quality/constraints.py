"""Primary key, unique and not-null constraints. Parquet does not enforce them, so loads check them before writing."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """Raised when rows to be written violate their table's constraints."""


@dataclass(frozen=True)
class TableRules:
    """A table's primary key (unique and non-null) and its other not-null constraints, mapping rule name to column."""

    table: str
    key: tuple[str, ...]
    not_null: Mapping[str, str]

    def violations(self, df: DataFrame, *group_columns: str) -> DataFrame:
        """Count violating rows per rule as `(table_name, rule, violations)`, including zero counts.

        If `group_columns` are given, each group is validated and counted as a separate table.

        Duplicates are counted as rows with a non-null key minus distinct keys, so tasks only hold the keys in memory.
        """
        has_key = reduce(and_, (F.col(column).isNotNull() for column in self.key))
        conditions = {
            "key_unique": has_key,
            "key_not_null": ~has_key,
            **{rule: F.col(column).isNull() for rule, column in self.not_null.items()},
        }
        row_flags = df.select(
            *group_columns,
            *(
                condition.cast("long").alias(rule)
                for rule, condition in conditions.items()
            ),
        )
        distinct_key_offsets = (
            df.filter(has_key)
            .select(*group_columns, *self.key)
            .distinct()
            .select(*group_columns, F.lit(-1).alias("key_unique"))
        )
        combined_df = row_flags.unionByName(
            distinct_key_offsets, allowMissingColumns=True
        )
        totals = combined_df.groupBy(*group_columns).agg(
            *(F.zeroifnull(F.sum(rule)).alias(rule) for rule in conditions)
        )
        rule_counts = totals.unpivot(
            list(group_columns), list(conditions), "rule", "violations"
        )
        return rule_counts.select(
            *group_columns, F.lit(self.table).alias("table_name"), "rule", "violations"
        )


ASSET_RULES = TableRules(
    "cryptocurrencies",
    ("crypto_id",),
    {"symbol_not_null": "symbol", "name_not_null": "name"},
)
PRICE_RULES = TableRules(
    "price_history", ("crypto_id", "date"), {"price_not_null": "price_usd"}
)


def find_market_violations(
    assets: DataFrame, prices: DataFrame, *group_columns: str
) -> DataFrame:
    """Count asset and price constraint violations. Metrics are skipped because they inherit the price key."""
    return ASSET_RULES.violations(assets, *group_columns).unionByName(
        PRICE_RULES.violations(prices, *group_columns)
    )


def describe_violations(violations: DataFrame) -> list[str]:
    """Return a message for each failed rule in an ungrouped violations report."""
    failed_rules = violations.filter(F.col("violations") > 0).collect()
    return [
        f"{row.table_name}.{row.rule} ({row.violations} rows)" for row in failed_rules
    ]


def raise_on_violations(violations: DataFrame) -> None:
    if messages := describe_violations(violations):
        raise ConstraintViolation(
            f"Nothing was stored, because rows break {', '.join(messages)}"
        )
