"""DuckDB reference queries for the job results, written independently of the Spark code.

Each file is named after the result it computes and selects from the archive tables and the
results of other files. Files named ``<job>_fixed`` cover only the job's columns that do not
depend on a trained model, message text, timing or file sizes.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib import resources

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def list_sql_jobs() -> frozenset[str]:
    """Return the names of all results that have a SQL file."""
    return frozenset(_load_sql_files())


def resolve_query_steps(name: str) -> dict[str, str]:
    """Return the SQL for a result and its transitive dependencies, in topological order."""
    queries = _load_sql_files()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current not in dependencies:
            dependencies[current] = sorted(
                queries.keys() & _TABLE_NAME_PATTERN.findall(queries[current])
            )
            pending += dependencies[current]
    return {
        step: queries[step] for step in TopologicalSorter(dependencies).static_order()
    }


def build_query(name: str) -> str:
    """Build a self-contained query for a result that reads only the archive tables."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql}\n)"
        for step, sql in resolve_query_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
