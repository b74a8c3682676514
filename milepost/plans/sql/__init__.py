"""Reference DuckDB queries that define each plan's expected output over views of landed tables.

The queries are deliberately naive: they enumerate pairs and use recursion to stay independent of
the plan implementations. The tests compare the two. In a query, ``{{name}}`` includes the file
``shared/name.sql``, and ``{{name: text}}`` also substitutes the text for that file's ``$ARG``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:: ([^{}]+))?\}\}")


def load_expected_sql(plan_name: str) -> str:
    """Load the reference query for ``plan_name`` with all includes expanded."""
    return _expand_includes(f"{plan_name}.sql", "")


def list_plans_with_sql() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def _expand_includes(path: str, argument: str) -> str:
    def render_include(match: re.Match) -> str:
        return "(" + _expand_includes(f"shared/{match[1]}.sql", match[2] or "") + ")"

    template = files(__name__).joinpath(path).read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(render_include, template.replace("$ARG", argument))
