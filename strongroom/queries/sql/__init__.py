"""DuckDB SQL reference implementations that the tests compare each query's results against.

``<name>.sql`` implements the query function of that name over a snapshot's tables, assuming the default
run and a UTC session time zone. The statements share no logic with the Spark code.
"""

from __future__ import annotations

import re
from importlib import resources

from strongroom.queries.sql.definitions import SHARED_CTES


def load_statements() -> dict[str, str]:
    """Load all SQL statements with their required CTEs, keyed by query function name."""
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): prepend_ctes(file.read_text("utf-8"))
        for file in files
    }


def prepend_ctes(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` depends on, directly or transitively."""
    search_text, required_ctes = statement, []
    for name, definition in reversed(SHARED_CTES.items()):
        if re.search(rf"\b{name}\b", search_text):
            required_ctes.insert(0, f"{name} AS ({definition})")
            search_text += f"\n{definition}"
    return (
        "WITH " + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{statement})"
        if required_ctes
        else statement
    )
