"""Run a SQL script's statements in order against a consistent table state and write each result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import CalendarIntervalType, NullType, NumericType

from quotemill.market import AsOf
from quotemill.runtime import run_with_observation, create_local_dataframe
from quotemill.schemas import DOUBLE, INT, LONG, TEXT, schema
from quotemill.sources.sql_text import split_statements
from quotemill.sources.tables import claim, write_dataset
from quotemill.sources.warehouse import MarketTables

COLUMN_SUMMARY_SCHEMA = schema(
    statement_no=INT,
    column_no=INT,
    column_name=TEXT,
    row_count=LONG,
    null_count=LONG,
    min_value=DOUBLE,
    max_value=DOUBLE,
)
_STATEMENTS_SCHEMA = schema(statement_no=INT, value=TEXT)


class StatementFailed(RuntimeError):
    """Raised when a script statement fails. Earlier results are already written; later statements are not run."""

    def __init__(self, statement_no: int, cause: Exception):
        super().__init__(f"Statement {statement_no} failed: {cause}")
        self.statement_no = statement_no


def run_script(
    tables: MarketTables,
    script: str,
    output_dir: str,
    as_of: AsOf = "latest",
    analyse: bool = True,
) -> DataFrame:
    """Run the statements of `script`, numbered from 1, and summarise every column of their results.

    Statements share one session (see `publish.run_sql`), so they can use views defined earlier in the script.
    Each statement's text and full `result` dataset are written to `<output_dir>/statements/statement_no=<n>`.
    Every run overwrites the whole `statements` folder and writes `summary` last. If a load or update starts
    during the run, `IncompleteLoad` is raised and no summary is written.
    """
    statements = list(enumerate(split_statements(script), 1))
    statements_dir = f"{output_dir}/statements"
    summary_rows = []
    with tables.reading(analyse) as database:
        session = database.sql_session(as_of)
        claim(session, output_dir, "a SQL script")
        writer = create_local_dataframe(
            session, _STATEMENTS_SCHEMA, statements
        ).write.option("partitionOverwriteMode", "static")
        writer.partitionBy("statement_no").mode("overwrite").text(statements_dir)
        for statement_no, statement in statements:
            try:
                column_stats = _write_result(
                    session.sql(statement),
                    f"{statements_dir}/statement_no={statement_no}",
                )
            except Exception as error:
                raise StatementFailed(statement_no, error) from error
            summary_rows += [(statement_no, *stats) for stats in column_stats]
        # Recheck the table state, since statements such as REFRESH TABLE reload the file listing.
        tables.require_state(database.state)
    return write_dataset(
        create_local_dataframe(
            tables.spark, COLUMN_SUMMARY_SCHEMA, summary_rows
        ).coalesce(1),
        statements_dir,
        "summary",
    )


def _write_result(result_df: DataFrame, folder: str) -> list[tuple]:
    """Write the result if it has columns, and return (position, name, row count, null count, min, max) for each."""
    fields = dict(enumerate(result_df.schema, 1))
    if not fields:
        return []
    aggregations = {"rows": F.count("*")}
    output_columns = []
    used_names = set()
    for column_no, field in fields.items():
        column = F.col(f"column_{column_no}")
        aggregations[f"nulls_{column_no}"] = F.count_if(column.isNull())
        if isinstance(field.dataType, NumericType):
            aggregations |= {
                f"min_{column_no}": F.min(column).cast(DOUBLE),
                f"max_{column_no}": F.max(column).cast(DOUBLE),
            }
        is_storable = not isinstance(field.dataType, NullType | CalendarIntervalType)
        output_columns.append(
            _with_unique_alias(
                column if is_storable else column.cast(TEXT),
                field.name,
                column_no,
                used_names,
            )
        )

    renamed_df = result_df.toDF(*(f"column_{column_no}" for column_no in fields))
    _, stats = run_with_observation(
        renamed_df,
        lambda df: write_dataset(df.select(output_columns), folder, "result"),
        **aggregations,
    )
    return [
        (
            column_no,
            field.name,
            stats["rows"],
            *(stats.get(f"{stat}_{column_no}") for stat in ("nulls", "min", "max")),
        )
        for column_no, field in fields.items()
    ]


def _with_unique_alias(
    column: Column, name: str, column_no: int, used_names: set[str]
) -> Column:
    """Alias a column, suffixing duplicate names with its position because files require unique column names."""
    while name.lower() in used_names:
        name = f"{name}_{column_no}"
    used_names.add(name.lower())
    return column.alias(name)
