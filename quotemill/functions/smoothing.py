"""Exponential smoothing, the only series calculation that cannot be expressed as a window function.

Each value depends on the previous result, back to the start of the series. Each series is passed as one
array, and each step of the recurrence is vectorized in NumPy across all series in an Arrow batch.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.numeric import ColumnOrName


def exponential_moving_average(series: ColumnOrName, alpha: float) -> Column:
    """Compute the EMA of an array as `previous + alpha * (value - previous)`, seeded with its first value."""

    @F.arrow_udf("array<double>")
    def smooth(batch: pa.Array) -> pa.Array:
        offsets = batch.offsets.to_numpy() - batch.offsets[0].as_py()
        starts, lengths = offsets[:-1], np.diff(offsets)
        values = np.array(batch.flatten(), dtype=np.float64, copy=True)
        for step in range(1, lengths.max(initial=0)):
            indices = starts[lengths > step] + step
            previous = values[indices - 1]
            values[indices] = previous + alpha * (values[indices] - previous)
        return pa.ListArray.from_arrays(offsets, values)

    return smooth(series)
