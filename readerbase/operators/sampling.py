"""Deterministic sampling for panels, campaign audiences and experiment groups.

Randomness comes from hashing the seed and the row's unique key, so results never depend on row
order, partitioning or task retries. Each sampling method uses its own salt, so panel membership is
independent of experiment group even with the same seed. Sizes are computed with exact fractions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readerbase.functions import first_match, literal
from readerbase.functions.literals import Scalar
from readerbase.operators.frames import project
from readerbase.operators.ranking import rank_rows

DEFAULT_SEED = 42
OTHER_STRATUM = "other"


def sample_exact(
    df: DataFrame, key: str, target: float | int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Mark exactly ``panel_size`` rows as ``selected``.

    ``target`` is a row count if it is an int, or a fraction of all rows (rounded down) if a float.
    """
    ranked, counts = rank_rows(df, [expr(_seeded_hash_expr("panel", key, seed)), key])
    total = counts.total()
    size = (
        min(target, total)
        if isinstance(target, int)
        else math.floor(_to_fraction(target) * total)
    )
    return project(
        ranked, *df.columns, selected=f"rank <= {size}", panel_size=f"{size}L"
    )


def sample_quota(
    df: DataFrame,
    key: str,
    group_col: str,
    rates: Mapping[str, float],
    fraction: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Select ``fraction`` of all rows, filling quotas for the priority groups in ``rates`` first.

    Each priority group is a ``stratum`` whose quota is its rate times its size, rounded half to
    even and capped at the remaining sample size. All other rows form a final stratum that fills
    the remainder.
    """
    if OTHER_STRATUM in rates:
        raise ValueError(
            f"{OTHER_STRATUM!r} names the remaining rows and cannot have a rate"
        )
    shares = {name: _to_fraction(rate) for name, rate in rates.items()} | {
        OTHER_STRATUM: Fraction(1)
    }
    stratum = first_match(
        [(f"{group_col} = {literal(name)}", name) for name in rates], OTHER_STRATUM
    )
    order_by = ["stratum", expr(_seeded_hash_expr("quota", key, seed)), key]
    ranked, sizes = rank_rows(
        project(df, "*", stratum=stratum), order_by, count_by="stratum"
    )

    remaining = math.floor(_to_fraction(fraction) * sizes.total())
    quotas, rank_cutoffs = [], []
    for name, share in shares.items():
        quota = min(round(share * sizes[name]), remaining)
        remaining -= quota
        rank_offset = sum(size for other, size in sizes.items() if other < name)
        quotas.append((f"stratum = {literal(name)}", quota))
        rank_cutoffs.append((f"stratum = {literal(name)}", rank_offset + quota))
    return project(
        ranked,
        *df.columns,
        "stratum",
        quota=f"bigint({first_match(quotas)})",
        selected=f"rank <= {first_match(rank_cutoffs)}",
    )


def allocate_group_sizes(total: int, weights: Sequence[float]) -> list[int]:
    """Split ``total`` into group sizes proportional to ``weights``, rounded half to even.

    The highest-weighted group absorbs the rounding difference. If that would make its size
    negative, the rest carries over to the next group.
    """
    shares = _normalize_weights(weights)
    sizes = [round(share * total) for share in shares]
    for group in sorted(range(len(sizes)), key=lambda i: -shares[i]):
        sizes[group] = max(0, sizes[group] + total - sum(sizes))
    return sizes


def allocate_proportional(
    df: DataFrame, key: str, weights: Sequence[float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign rows to groups 1, 2, ..., sized exactly by ``allocate_group_sizes``."""
    ranked, counts = rank_rows(
        df, [expr(_seeded_hash_expr("allocation", key, seed)), key]
    )
    cutoffs = accumulate(allocate_group_sizes(counts.total(), weights))
    group_no = first_match(
        (f"rank <= {cutoff}", i) for i, cutoff in enumerate(cutoffs, start=1)
    )
    return project(
        ranked, *df.columns, group_no=group_no, total_users=f"{counts.total()}L"
    )


def assign_weighted(
    df: DataFrame,
    key: str,
    group_col: str,
    weights_by_group: Mapping[Scalar, Mapping[str, float]],
    output_col: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``output_col``, sampled independently per row using its group's weights. No shuffle."""
    draw = f"shiftrightunsigned({_seeded_hash_expr('category', key, seed)}, 2)"
    branches = []
    for value, weights in weights_by_group.items():
        cutoffs = (
            math.floor(share * 2**62)
            for share in accumulate(_normalize_weights(weights.values()))
        )
        choice_expr = first_match(
            (f"{draw} < {cutoff}", choice) for cutoff, choice in zip(cutoffs, weights)
        )
        branches.append(f"WHEN {group_col} <=> {literal(value)} THEN {choice_expr}")
    return project(df, "*", **{output_col: f"CASE {' '.join(branches)} END"})


def _seeded_hash_expr(salt: str, key: str, seed: int) -> str:
    return f"xxhash64({literal(salt)}, {literal(seed)}, {key})"


def _to_fraction(fraction: float) -> Fraction:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    return Fraction(str(fraction))


def _normalize_weights(weights: Sequence[float]) -> list[Fraction]:
    exact_weights = [Fraction(str(weight)) for weight in weights]
    if not any(exact_weights) or min(exact_weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    return [weight / sum(exact_weights) for weight in exact_weights]
