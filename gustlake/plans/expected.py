"""Load the DuckDB queries that define the expected results of the plans.

Each `<area>/<plan>.sql` runs against views named after the source tables. A `$name` placeholder is
replaced with the fragment in `common/<name>.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_COMMON_DIR = _PLANS_DIR / "common"


def load_expected_sql() -> dict[str, str]:
    """Return the expanded SQL for each plan that has a `.sql` file, keyed by plan name."""
    paths = [
        path
        for path in sorted(_PLANS_DIR.glob("*/*.sql"))
        if path.parent != _COMMON_DIR
    ]
    return {path.stem: _load_statement(path) for path in paths}


def expand_fragments(sql: str) -> str:
    return re.sub(
        r"\$(\w+)", lambda match: _load_statement(_COMMON_DIR / f"{match[1]}.sql"), sql
    )


def _load_statement(path: Path) -> str:
    return expand_fragments(path.read_text("utf-8").strip())
