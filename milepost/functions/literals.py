"""Helpers for rendering Python values as SQL."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime

LiteralValue = str | int | datetime


def literal(value: LiteralValue) -> str:
    """Render ``value`` as a SQL literal. Naive datetimes are treated as UTC."""
    if isinstance(value, datetime):
        utc = value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
        return f"TIMESTAMP_NTZ'{utc.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value:d}"


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, candidates: Iterable[LiteralValue]) -> str:
    """Build an ``IN`` predicate for ``value``, or ``false`` if ``candidates`` is empty."""
    in_list = ", ".join(map(literal, candidates))
    return f"({value} IN ({in_list}))" if in_list else "false"
