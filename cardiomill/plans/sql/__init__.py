"""DuckDB reference queries for jobs with exactly defined results. The tests compare job output against them.

A `-- with: a, b` directive expands to the common table expressions (CTEs) in `common/a.sql` and `common/b.sql`.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load a job's reference query. The query expects views named after the input tables."""

    def expand_ctes(match: re.Match) -> str:
        return "WITH " + ",\n".join(
            _text(f"common/{cte_name}").strip() for cte_name in match[1].split(", ")
        )

    return re.sub(r"^-- with: (.+)$", expand_ctes, _text(name), flags=re.MULTILINE)


def _text(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
