"""Discovery of named queries and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rotorwake.plans import charts, flights, learning, logs, polls, streams, topic

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (logs, polls, topic, charts, flights, streams, learning)
_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _resolve_sql_dependencies(name: str, sql_by_name: dict[str, str]) -> dict[str, str]:
    """Return the SQL for `name` and its transitive `-- uses: a, b` dependencies, each once, in dependency order."""
    resolved = {}
    for line in _USES_PATTERN.findall(sql_by_name[name]):
        for dependency in line.split(", "):
            resolved |= _resolve_sql_dependencies(dependency, sql_by_name)
    return resolved | {name: _USES_PATTERN.sub("", sql_by_name[name])}


def load_reference_sql() -> dict[str, str]:
    """Build one DuckDB statement over the standard table views for each query that has a SQL file."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
    statements = {}
    for name in get_named_queries():
        if name in sql_by_name:
            ctes = ",\n".join(
                f"{cte_name} AS (\n{sql})"
                for cte_name, sql in _resolve_sql_dependencies(
                    name, sql_by_name
                ).items()
            )
            statements[name] = f"WITH {ctes}\nSELECT * FROM {name}"
    return statements
