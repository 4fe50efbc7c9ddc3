"""Reference SQL definitions of each job's output, used to validate the jobs against DuckDB.

The ``sql`` directory next to a job's code has one file per result, written for readability rather than scale. A
file can reference other definitions as tables by declaring them in a line such as ``-- uses: actions, sessions``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_definitions()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def sql_definition(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_definitions()[dep]})"
        for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
