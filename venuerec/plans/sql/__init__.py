"""Brute-force reference implementations in DuckDB SQL for the named queries with deterministic results.

Each `<query>.sql` reads the input tables as views. A `${name}` placeholder expands to `shared/<name>.sql`.
"""

import re
from importlib.resources import files


def get_query_sql(query_name: str) -> str:
    """Return the fully expanded SQL for a named query."""
    return expand_sql_fragments(
        (files(__name__) / f"{query_name}.sql").read_text("utf-8")
    )


def get_all_query_sql() -> dict[str, str]:
    """Return the fully expanded SQL for every query with a SQL file, keyed by query name."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    query_names = sorted(
        filename.removesuffix(".sql")
        for filename in filenames
        if filename.endswith(".sql")
    )
    return {query_name: get_query_sql(query_name) for query_name in query_names}


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace each `${name}` placeholder with its shared SQL fragment, wrapped in parentheses."""

    def load_fragment(match: re.Match) -> str:
        return (
            "(\n"
            + expand_sql_fragments(
                (files(__name__) / "shared" / f"{match[1]}.sql").read_text("utf-8")
            )
            + ")"
        )

    return re.sub(r"\$\{(\w+)\}", load_fragment, sql)
