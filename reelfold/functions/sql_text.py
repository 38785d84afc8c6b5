"""Helpers for building expressions as SQL strings.

A large expression takes one JVM call as a SQL string, but thousands when built with the Column API.
"""

from __future__ import annotations

from collections.abc import Iterable


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def quote(text: str) -> str:
    """Build a SQL string literal. Dollar signs are also escaped to prevent Spark's ``${name}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def string_array(values: Iterable[str]) -> str:
    """Build a SQL ``array<string>`` literal. ``values`` may be empty."""
    return f"cast(array({', '.join(map(quote, values))}) AS array<string>)"


def is_in(column: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate, or ``false`` if ``values`` is empty."""
    literals = ", ".join(map(quote, sorted(values)))
    return f"{column} IN ({literals})" if literals else "false"
