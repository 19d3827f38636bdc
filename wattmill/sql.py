"""Plain DuckDB statements of what the queries compute, for checking them on a second engine.

Each lies in the ``sql`` folder of the package that holds its query. ``${name}`` inside a statement
stands for the statement ``name.sql`` as a subquery.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def get_equivalent_sql(name: str) -> str:
    """The statement called ``name``, complete with the statements that it builds on."""
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return expand_sql(path.read_text(encoding="utf-8"))
    raise KeyError(f"there is no SQL statement called {name!r}")


def expand_sql(statement: str) -> str:
    """Fill in every ``${name}`` of a statement."""
    return _INCLUDE_PATTERN.sub(
        lambda found: f"(\n{get_equivalent_sql(found[1])}\n)", statement.strip()
    )
