"""Format Python values as Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal

Scalar = str | int | float | Decimal | date | None

# "$" is escaped because Spark substitutes ${...} variables in SQL text before parsing it.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: Scalar) -> str:
    """Format ``value`` as a SQL literal. Floats become decimals, so a threshold of 0.15 is exact."""
    match value:
        case None:
            return "NULL"
        case int():
            return str(value)
        case float() | Decimal():
            return format(Decimal(str(value)), "f")
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def literals(values: Iterable[Scalar]) -> str:
    """Format ``values`` as comma-separated literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def double(value: float) -> str:
    """Format ``value`` as a double literal without loss of precision."""
    return f"({float(value)!r}D)"
