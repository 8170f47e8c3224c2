"""Reference implementations of the jobs in plain DuckDB SQL.

The queries favour obvious correctness over performance, and tests compare job output against them.
Each job's query is in the `sql` directory next to its module. It references the warehouse tables
by name and may use the common table expressions (CTEs) in `definitions.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_DEFINITIONS = Path(__file__).with_name("definitions.sql")


def with_definitions(query: str) -> str:
    """Wrap `query` in a single statement with the shared CTEs in scope."""
    return f"{_DEFINITIONS.read_text(encoding='utf-8')}\nSELECT * FROM (\n{query}\n)"


def sql_for(job: Callable) -> str | None:
    """Return the reference query for `job`, or None if it has no exact SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return with_definitions(path.read_text(encoding="utf-8")) if path.exists() else None
