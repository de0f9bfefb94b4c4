"""Reference SQL queries, run on DuckDB to independently verify the Spark jobs' results.

Each ``sql/<name>.sql`` file contains one SELECT over the input tables. A ``-- uses: a, b as c`` directive
includes other files as named CTEs. An ``as`` alias applies to the whole statement, so one file's logic can be
run against another file's output.
"""

import re
from collections.abc import Iterable
from pathlib import Path

LIBRARY = Path(__file__).parent

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _collect_sql_dependencies(
    name: str, queries: dict[str, str], ctes: dict[str, str]
) -> dict[str, str]:
    for directive in _USES_DIRECTIVE.findall(queries[name]):
        for item in directive.split(", "):
            dependency, _, alias = item.partition(" as ")
            if (alias or dependency) not in ctes:
                _collect_sql_dependencies(dependency, queries, ctes)[
                    alias or dependency
                ] = queries[dependency]
    return ctes


def load_expected_sql(folders: Iterable[Path] = (LIBRARY,)) -> dict[str, str]:
    """Load the SQL files under ``folders`` as self-contained statements, keyed by file stem."""
    queries = {
        path.stem: path.read_text("utf-8")
        for folder in folders
        for path in folder.glob("**/sql/*.sql")
    }
    statements = {}
    for name, query in sorted(queries.items()):
        ctes = [
            f'"{cte}" AS MATERIALIZED (\n{body})'
            for cte, body in _collect_sql_dependencies(name, queries, {}).items()
        ]
        statements[name] = (
            "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})"
            if ctes
            else query
        )
    return statements
