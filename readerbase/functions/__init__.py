"""Scalar and aggregate SQL expression builders.

Each takes and returns Spark SQL expression strings, for ``selectExpr``, ``where`` and ``F.expr``.
This way a wide projection needs one JVM call per column instead of one per operator.
"""

from readerbase.functions.literals import double, literal, literals
from readerbase.functions.numeric import (
    checked,
    clamp,
    first_match,
    mean,
    percent,
    ratio,
)
from readerbase.functions.text import email_hash, match_key, ordinal

__all__ = [
    "checked",
    "clamp",
    "double",
    "email_hash",
    "first_match",
    "literal",
    "literals",
    "match_key",
    "mean",
    "ordinal",
    "percent",
    "ratio",
]
