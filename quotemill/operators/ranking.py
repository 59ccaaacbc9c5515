"""Exact ranking within groups that are too large for a single task."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.runtime import get_shuffle_partitions

_TIE_SALT_BUCKETS = 256


def with_descending_rank(
    df: DataFrame, group_col: str, value_col: str, spread_by: str, output: str
) -> DataFrame:
    """Add the rank column `output`: 1 plus the number of rows in the same group with a strictly greater value.

    A window over `group_col` would sort a whole group in one task. Instead, as in a sample sort, values are
    bucketed by quantile, ranked within each bucket and offset by the row count of the higher buckets. Each
    quantile value gets its own bucket, so a very frequent value is isolated and its tied rows are salted
    by `spread_by`. The quantiles affect only partition balance, not the ranks.

    `value_col` must be a finite, non-null double. `df` is read three times, so it should be checkpointed.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    quantiles = df.approxQuantile(
        value_col,
        [i / num_partitions for i in range(num_partitions)],
        0.25 / num_partitions,
    ) or [0.0]
    splits = {
        split + 0.0
        for quantile in quantiles
        for split in (quantile, math.nextafter(quantile, math.inf))
    }
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, *splits, math.inf}),
        inputCol="level",
        outputCol="band",
    )
    tie_salt = F.when(
        F.col("level").isin(quantiles),
        F.pmod(F.xxhash64(spread_by), F.lit(_TIE_SALT_BUCKETS)),
    ).otherwise(0)
    # Adding 0.0 normalises -0.0 to 0.0, so both fall into the same bucket.
    bucketed = bucketizer.transform(
        df.withColumn("level", F.col(value_col) + 0.0)
    ).withColumn("salt", tie_salt)

    salted_key = [group_col, "band", "salt"]
    higher_buckets = (
        Window.partitionBy(group_col)
        .orderBy(F.desc("band"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy(*salted_key)
        .count()
        .select(*salted_key, F.sum("count").over(higher_buckets).alias("rows_above"))
    )
    local_rank = F.rank().over(Window.partitionBy(*salted_key).orderBy(F.desc("level")))
    joined = bucketed.join(offsets.repartition(*salted_key), salted_key)
    return joined.select(
        *df.columns, (F.zeroifnull("rows_above") + local_rank).alias(output)
    )
