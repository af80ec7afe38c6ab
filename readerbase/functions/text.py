"""Expressions for normalizing string join keys and encoding categories."""

from __future__ import annotations

from collections.abc import Sequence

from readerbase.functions.literals import literals


def match_key(text: str) -> str:
    """Normalize an email, hash or external id into a trimmed, lowercase join key."""
    return f"lower(trim({text}))"


def email_hash(email: str) -> str:
    """Return the hex SHA-256 of the normalized email, which third parties use as a join key."""
    return f"sha2({match_key(email)}, 256)"


def ordinal(category: str, levels: Sequence[str]) -> str:
    """Encode a category as its 1-based position in ``levels``, or 0 if null or unknown."""
    return (
        f"smallint(coalesce(array_position(array({literals(levels)}), {category}), 0))"
    )
