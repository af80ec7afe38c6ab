"""Exact arithmetic expressions. Division uses decimals and rounds half away from zero."""

from __future__ import annotations

from collections.abc import Iterable

from readerbase.functions.literals import Scalar, literal

_INTEGER_TYPES = ("smallint", "int", "bigint")


def ratio(numerator: str, count: str, result_type: str) -> str:
    """Return ``numerator / count`` rounded to ``result_type``, or null when the count is 0.

    The quotient has a scale of 18, enough to round correctly for a numerator with up to four
    decimal places and any count below 10^14.
    """
    quotient = f"try_divide(CAST({numerator} AS decimal(24,4)), CAST({count} AS decimal(15,0)))"
    if result_type in _INTEGER_TYPES:
        quotient = f"round({quotient})"
    return f"CAST({quotient} AS {result_type})"


def mean(value: str, result_type: str) -> str:
    """Average the non-null values, avoiding the double rounding of Spark's decimal ``avg``."""
    return ratio(f"sum({value})", f"count({value})", result_type)


def percent(part: str, total: str) -> str:
    """Return ``100 * part / total`` rounded to one decimal place."""
    return ratio(f"100 * ({part})", total, "decimal(4,1)")


def clamp(value: str, lower: Scalar, upper: Scalar) -> str:
    """Clamp ``value`` to the range from ``lower`` to ``upper``, treating null as 0."""
    return f"greatest({literal(lower)}, least({literal(upper)}, coalesce({value}, 0)))"


def checked(value: str, result_type: str, error_context: str) -> str:
    """Cast to a numeric type, treating null as 0. A value that does not fit fails the job.

    ``error_context`` is a string expression that identifies the value in the error message.
    """
    cast_expr = f"try_cast(coalesce({value}, 0) AS {result_type})"
    error_message = f"concat({error_context}, ' is ', {value}, ', which does not fit {result_type}')"
    return f"coalesce({cast_expr}, raise_error({error_message}))"


def first_match(cases: Iterable[tuple[str, Scalar]], otherwise: Scalar = None) -> str:
    """Build a CASE expression that returns the value of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in cases
    )
    return (
        f"CASE {branches} ELSE {literal(otherwise)} END"
        if branches
        else literal(otherwise)
    )
