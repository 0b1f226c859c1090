"""Render task parameters and data values as SQL literals.

A SQL string reaches the JVM in one call, while ``Column.isin`` makes several calls per value.
"""

from collections.abc import Collection


def literal(value: str | int) -> str:
    """Render an integer or string as a SQL literal. Strings are hex-encoded to avoid escaping."""
    return (
        f"string(X'{value.encode().hex()}')"
        if isinstance(value, str)
        else f"{value:d}L"
    )


def build_in_predicate(column: str, values: Collection[str | int]) -> str:
    """Build a SQL ``IN`` predicate, or ``false`` if ``values`` is empty."""
    return f"{column} IN ({', '.join(map(literal, values))})" if values else "false"
