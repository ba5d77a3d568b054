"""DuckDB reference queries that define each job's expected output for tests.

Each file is named after its result and reads the source tables as views. A ``-- uses: a, b``
directive includes other files as CTEs of the same name.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def build_equivalent_sql(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained statement for the named query, with its dependencies as CTEs."""
    files = {
        path.stem: path
        for sql_dir in (SQL_DIR, *extra_dirs)
        for path in sql_dir.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text()
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
