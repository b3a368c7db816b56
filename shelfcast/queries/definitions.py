"""Reference implementations of the queries in DuckDB SQL."""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)")


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.glob("*/*.sql")
    }


def build_reference_sql(name: str) -> str:
    """Build the query in ``<name>.sql``, prepending the SQL files it depends on as CTEs."""
    statements = _load_sql_statements()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in _TABLE_REFERENCE_PATTERN.findall(statements[cte_name]):
            if dependency in statements and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = statements[cte_name]

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{statement})" for cte_name, statement in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
