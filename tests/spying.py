"""Test helpers for inspecting a job's physical plans and output files."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import date
from pathlib import Path
from typing import NamedTuple
from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from quotemill.sources.tables import Table
from tests.compare import physical_plan

LABEL_CONFIG_KEY = "spark.quotemill.test.label"
_ACTIONS = {
    DataFrame: ("checkpoint", "collect"),
    DataFrameWriter: ("parquet", "insertInto", "csv", "json"),
}


class Plan(NamedTuple):
    label: str
    action: str
    text: str


@contextmanager
def recorded_plans() -> Iterator[list[Plan]]:
    """Record the physical plan and session label of every checkpoint, collect and write inside the block."""
    plans = []

    def patch_action(target_class: type, action: str):
        original = getattr(target_class, action)

        def record_plan(self, *args, **kwargs):
            df = self if isinstance(self, DataFrame) else self._df
            plans.append(
                Plan(
                    df.sparkSession.conf.get(LABEL_CONFIG_KEY, ""),
                    action,
                    physical_plan(df),
                )
            )
            return original(self, *args, **kwargs)

        return mock.patch.object(target_class, action, record_plan)

    with ExitStack() as patches:
        for target_class, actions in _ACTIONS.items():
            for action in actions:
                patches.enter_context(patch_action(target_class, action))
        yield plans


def list_data_files(table: Table) -> dict[date, set[Path]]:
    return {
        day: set(Path(table.path, f"date={day}").glob("*.parquet"))
        for day in table.dates()
    }
