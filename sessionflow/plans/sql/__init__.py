"""Reference implementations of each query in single-node SQL (DuckDB dialect).

The tests compare the Spark queries against these statements. Each statement references the input
tables by name and declares any statements it depends on in a ``-- uses: first, second`` comment.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql`` with its dependencies inlined."""
    return inline_dependencies(_read_sql_file(name))


def inline_dependencies(sql: str) -> str:
    """Return ``sql`` with its direct and transitive dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for line in _USES_PATTERN.findall(statement):
            for name in line.split(", "):
                if name not in ctes:
                    collect_dependencies(_read_sql_file(name))
                    ctes[name] = f"{name} AS (\n{_read_sql_file(name)})"

    collect_dependencies(sql)
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
