"""Render Python values as Spark SQL literals and identifiers."""

from __future__ import annotations

import math
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Render a full-precision double literal. Without the ``D`` suffix, Spark would parse a decimal."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def text(value: str | None) -> str:
    """Render a string literal, hex-encoding it if it contains special characters."""
    if value is None:
        return "string(NULL)"
    if any(char in value for char in "'\\$"):
        return f"string(X'{value.encode().hex()}')"
    return f"'{value}'"


def text_array(values: Iterable[str]) -> str:
    """Render an ``ARRAY<STRING>`` literal, which may be empty."""
    return f"cast(array({', '.join(map(text, values))}) AS ARRAY<STRING>)"
