"""Reference implementations of the jobs in plain DuckDB SQL, for validating the Spark jobs on small data.

The statements live next to the code, in ``<package>/sql/<name>.sql``, and are written for clarity
rather than speed. A statement can select from another by name, and can apply a macro from
``functions/sql`` to a column using function call syntax.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_definitions() -> list[str]:
    """Return the names of the jobs and shared relations that have a SQL definition."""
    return sorted(_load_statements())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query over the staged tables and ``landing_files``, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def expand_macros(sql: str) -> str:
    """Expand macro calls such as ``as_time(birthdate)`` in the SQL."""
    call_pattern = rf"\b({'|'.join(_load_macros())})\((\w+)\)"
    return re.sub(
        call_pattern,
        lambda match: f"({_load_macros()[match[1]].replace('$1', match[2])})",
        sql,
    )


def _resolve_dependencies(name: str) -> list[str]:
    references = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_statements()[name])
    dependencies = [
        dep
        for ref in references
        if ref in _load_statements()
        for dep in _resolve_dependencies(ref)
    ]
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _load_macros() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PACKAGE_DIR.glob("functions/sql/*.sql")
    }


@cache
def _load_statements() -> dict[str, str]:
    paths = (
        path
        for path in _PACKAGE_DIR.glob("*/sql/*.sql")
        if path.stem not in _load_macros()
    )
    return {
        path.stem: expand_macros(path.read_text(encoding="utf-8")) for path in paths
    }
