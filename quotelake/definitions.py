"""Reference definitions of the queries, written in plain DuckDB SQL over snapshot tables.

Each package's `sql` directory holds one file per query. The statements favour clarity over speed,
and the tests check the Spark code against them. A `-- include: NAME` line expands to the shared
common table expressions in `operators/sql/NAME.sql`, or to the query with that name.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE / "operators" / "sql"


def sql_definitions() -> dict[str, str]:
    """Return all available reference SQL, keyed by query name."""
    paths = sorted(
        path for path in _PACKAGE.glob("*/sql/*.sql") if path.parent != _SHARED_SQL_DIR
    )
    return {path.stem: _expand_includes(path) for path in paths}


def _expand_includes(path: Path) -> str:
    return re.sub(
        r"(?m)^-- include: (\w+)$",
        lambda match: _expand_includes(next(_PACKAGE.glob(f"*/sql/{match[1]}.sql"))),
        path.read_text(encoding="utf-8").rstrip(),
    )
