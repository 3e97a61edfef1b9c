"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than speed.

The tests validate the Spark results against them. A file may select from the input tables and from
any other file by name. DuckDB lowercases each character independently, so it differs from Spark's
full Unicode case mapping for a dotted capital I and a final capital sigma.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> list[str]:
    """List the names of all ``.sql`` files, both queries and shared intermediate steps."""
    return sorted(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build a self-contained statement for the named ``.sql`` file."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(statement: str) -> str:
    """Prepend a CTE for each ``.sql`` file that the statement references, directly or transitively."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in _SQL_FILES and name not in ctes:
                body = _SQL_FILES[name].read_text(encoding="utf-8")
                resolve_dependencies(body)
                ctes[name] = body

    resolve_dependencies(statement)
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement}\n)" if cte_sql else statement
