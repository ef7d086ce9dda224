"""Reference DuckDB SQL that defines each query's expected result, written for clarity rather than scale.

A file can declare dependencies on the results of other files in ``-- uses:`` lines::

    -- uses: build_voyages, dedup_events
    -- uses: clean = build_scores(vessel_events: dedup_events)

The second form defines an alias for a query evaluated with other results substituted for its inputs.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBSTITUTION_PATTERN = re.compile(r"(\w+) = (\w+)\((.+)\)")


def _read_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return path.read_text(encoding="utf-8").strip()


def _prepend_ctes(ctes: Mapping[str, str], sql: str) -> str:
    definitions = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def _register_cte(name: str, ctes: dict[str, str]) -> None:
    if name not in ctes:
        _register_dependencies(_read_sql(name), ctes)
        ctes[name] = _read_sql(name)


def _register_dependencies(sql: str, ctes: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(sql):
        if match := _SUBSTITUTION_PATTERN.fullmatch(line):
            alias, name, arguments = match.groups()
            substitutions = dict(
                argument.split(": ") for argument in arguments.split(", ")
            )
            for replacement in substitutions.values():
                _register_cte(replacement, ctes)
            inner_ctes = {
                table: f"FROM {replacement}"
                for table, replacement in substitutions.items()
            }
            _register_dependencies(_read_sql(name), inner_ctes)
            ctes[alias] = _prepend_ctes(inner_ctes, _read_sql(name))
        else:
            for name in line.split(", "):
                _register_cte(name, ctes)


def complete(sql: str) -> str:
    """Resolve ``-- uses:`` lines into CTEs, producing a single statement that reads only the input tables."""
    ctes: dict[str, str] = {}
    _register_dependencies(sql, ctes)
    return _prepend_ctes(ctes, sql)


def build_statement(name: str) -> str:
    """Build the full statement for the named SQL file, including its dependencies."""
    return complete(_read_sql(name))


def list_sql_results() -> set[str]:
    """Return the names of all results that have a SQL file."""
    return {path.stem for path in Path(__file__).parent.glob("*/*.sql")}
