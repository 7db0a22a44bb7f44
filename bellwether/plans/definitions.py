"""Plain SQL definitions of what the jobs return.

Each ``sql/<job>.sql`` beside a job's module states the result in the most direct way, for DuckDB and with the
default dates, and the tests hold the Spark job to it. A first line ``-- uses: a, b`` names other files whose
results the statement reads as tables.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_DIR = Path(__file__).parent / "sql"


def sql_definition(job: Callable) -> str | None:
    """One self-contained statement for the job's result, or None if no exact result can be stated."""
    folder = Path(inspect.getfile(job)).parent / "sql"
    if not (folder / f"{job.__name__}.sql").exists():
        return None
    statements: dict[str, str] = {}

    def include(name: str) -> None:
        if name in statements:
            return
        path = folder / f"{name}.sql"
        text = (path if path.exists() else _SHARED_DIR / f"{name}.sql").read_text(
            encoding="utf-8"
        )
        if uses := re.match(r"-- uses: (.*)", text):
            for used in uses[1].split(", "):
                include(used)
        statements[name] = text

    include(job.__name__)
    tables = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text})" for name, text in statements.items()
    )
    return f"WITH {tables}\nSELECT * FROM {job.__name__}"
