"""DuckDB SQL stating the results of the jobs, for checking them.

Each ``<name>.sql`` file beside this module holds one statement over the
tables registered as views under their own names.  Files whose name starts
with ``_`` are shared CTE fragments (the decoding rules of a topic); a line
``-- include _fragment`` is replaced by that fragment's text.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"^--\s*include\s+(_\w+)\s*$", re.MULTILINE)


def _expand(text: str, depth: int = 0) -> str:
    if depth > 5:
        raise ValueError("include nesting too deep")
    return _INCLUDE.sub(lambda m: _expand((SQL_DIR / f"{m.group(1)}.sql").read_text(), depth + 1),
                        text)


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a ``.sql`` file."""
    return {p.stem: _expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
