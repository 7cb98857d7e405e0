"""Reference SQL implementations of the queries, for DuckDB with the time zone set to UTC.

They live in each package's `sql` folder and share no code with the Spark jobs, so tests can compare
the two. A statement may reference another by file name, as if it were a view.
"""

import re
from functools import cache
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_plain_sql(name: str) -> str:
    """Build the query `name` over the input tables, with its dependencies included as CTEs."""
    statements = _load_statements()
    resolved: dict[str, None] = {}

    def resolve_dependencies(statement_name: str) -> None:
        for relation in _RELATION.findall(statements[statement_name]):
            if relation in statements and relation not in resolved:
                resolve_dependencies(relation)
        resolved[statement_name] = None

    resolve_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]})" for cte_name in resolved
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
