"""Reference SQL that specifies the expected result of each query. It is not optimized for scale."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).with_name("shared")


def sql_for(query: Callable) -> str | None:
    """Load a query's reference SQL from the file next to its module, or return None if there is no such file."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        expand_includes(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def expand_includes(sql: str) -> str:
    """Replace each {{name}} with the CTEs in shared/name.sql."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: (_SHARED_SQL_DIR / f"{match[1]}.sql")
        .read_text(encoding="utf-8")
        .strip(),
        sql,
    )
