"""Reference implementations of the jobs in plain DuckDB SQL.

The statements live in the ``sql`` directories next to the jobs and read the input tables by name. They are
written for clarity rather than scale, share no code with the jobs, and give the tests an
independent check. A statement can select from another by its file name.
"""

import re
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from rollcall.registry import get_all_jobs

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_EXCLUDED_COLUMNS_PATTERN = re.compile(r"-- Leaves out: (.+)")


@dataclass(frozen=True)
class Crosscheck:
    """A self-contained reference query and the job columns it cannot reproduce, such as surrogate keys."""

    sql: str
    left_out: tuple[str, ...]


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def _resolve_dependencies(query: str) -> list[str]:
    """Return the names of a query's direct and transitive dependencies, in topological order."""
    direct_deps = (
        name
        for name in _TABLE_REFERENCE_PATTERN.findall(query)
        if name in _load_statements()
    )
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_statements()[name]), name)
        )
    )


def with_ctes(query: str) -> str:
    """Prepend the statements that a SELECT depends on as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\n{query}" if ctes else query


@cache
def crosschecks() -> dict[str, Crosscheck]:
    """Return the crosscheck for each job that has one, keyed by job name."""

    def build_crosscheck(name: str) -> Crosscheck:
        excluded = _EXCLUDED_COLUMNS_PATTERN.match(_load_statements()[name])
        return Crosscheck(
            with_ctes(f"SELECT * FROM {name}"),
            tuple(excluded[1].split(", ")) if excluded else (),
        )

    return {
        name: build_crosscheck(name)
        for name in get_all_jobs()
        if name in _load_statements()
    }
