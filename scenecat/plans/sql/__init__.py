"""Reference implementations of the jobs, written as plain DuckDB SQL over the input tables.

The queries favour clarity over performance, and the tests compare job output against them.
A file may start with ``-- uses: a, b`` to include other files as CTEs. With ``a as c``, file ``a``
overrides the table or file ``c`` for the rest of the query.
"""

import re
from importlib import resources


def statement(name: str) -> str:
    """Build a self-contained query from ``<name>.sql`` and its transitive dependencies."""
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, alias: str | None = None) -> None:
        if (alias or file_stem) in ctes:
            return
        sql = (
            resources.files(__name__)
            .joinpath(f"{file_stem}.sql")
            .read_text(encoding="utf-8")
        )
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(*dependency.split(" as "))
        ctes[alias or file_stem] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
