"""Load the DuckDB SQL reference implementations that tests compare with the models' results.

Each statement is stored next to its model as ``<name>.sql`` and references the input tables by name.
A ``-- uses: a, b`` directive makes other statements available to it as tables, in that order.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_statement_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map statement names to the SQL files found in this package and in ``extra_dirs``."""
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *extra_dirs)
        for path in folder.rglob("*.sql")
    }


def load_statement(name: str, *extra_dirs: Path) -> str:
    """Return a statement as a self-contained query, with its dependencies inlined as CTEs."""
    paths = find_statement_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = paths[cte_name].read_text(encoding="utf-8")
            for directive in _USES_PATTERN.findall(sql):
                for dependency in directive.split(","):
                    add_cte(dependency.strip())
            ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
