"""Reference SQL definitions of the jobs' results, in DuckDB's dialect.

They specify *what* a job computes without regard to scale, and tests compare job output against
them. Each lives in the ``sql`` directory next to the job's module. A ``-- uses: a, b`` line makes
the statements ``a`` and ``b`` available as common table expressions (CTEs).
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("plans", "models", "streaming")
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in _PACKAGES
        for path in files("cutline").joinpath(package, "sql").iterdir()
    }


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _load_sql_statements()


def sql_definition(name: str) -> str:
    """Build a self-contained query over the input tables, with dependencies included as CTEs."""
    ctes = [
        f"{cte} AS (\n{_load_sql_statements()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES.findall(_load_sql_statements()[name])
        for dep in line.split(", ")
    ]
    return [
        resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)
    ] + [name]
