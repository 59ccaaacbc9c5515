"""Reference SQL definitions of the queries, in DuckDB's dialect, used to validate the Spark results.

Each definition is in the `sql` directory next to its query's code and reads the feed's tables by name. A
`-- uses: a, b` directive includes the definitions `a` and `b` as CTEs with those names. With
`a as b`, the definition `a` overrides `b`, including in definitions that are included later.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def definition_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the definition `name`, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(definition_name: str, alias: str) -> None:
        sql = definition_files()[definition_name].read_text(encoding="utf-8")
        for dependency, dependency_alias in re.findall(
            r"(\w+)(?: as (\w+))?", ", ".join(_USES_PATTERN.findall(sql))
        ):
            add_cte(dependency, dependency_alias or dependency)
        ctes.setdefault(alias, f"{alias} AS (\n{sql})")

    add_cte(name, name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
