"""Reference implementations of the plans in plain DuckDB SQL, not designed to scale.

The tests compare each plan's output with that of its SQL statement. A statement can read the input
tables and reference other statements by file name.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statement(name: str) -> str:
    """Load the named SQL statement, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency not in ctes and (_SQL_DIR / f"{dependency}.sql").exists():
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
