"""Closed frequent itemset mining to find trait combinations shared by many readers.

Readers with identical traits are first aggregated into one weighted profile, so the cost scales
with the number of distinct profiles rather than audience size. Itemsets are then grown by
prefix-preserving closure extension (Uno et al., 2004), with one round of aggregation per level.
This visits each closed itemset once and skips the exponentially many non-closed ones.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from readerbase.functions import double, literal, literals
from readerbase.operators.frames import aggregate, project, union_all
from readerbase.operators.joins import lookup_join
from readerbase.sources.schemas import NEWSLETTERS
from readerbase.sources.scratch import ScratchSpace, materialize
from readerbase.sources.store_schema import SECTIONS

MIN_SHARE = 0.005
# A section counts as an interest when it exceeds this share of a reader's activity.
INTEREST_SHARE = 0.5


def reader_traits(store: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the ``traits`` of each labelled reader with an account. Null values add no trait."""
    labelled = store.filter("persona_label IS NOT NULL").join(
        accounts, "user_id", "left_semi"
    )
    trait_exprs = [
        "'persona=' || persona_label",
        *(
            f"if({attr}_score > 0, '{attr}=' || {attr}_score, NULL)"
            for attr in ("age", "income")
        ),
        *(
            f"if({f}, '{f}', NULL)"
            for f in ("has_subscription", "has_children", *NEWSLETTERS)
        ),
        *(
            f"if(ratio_{s} > {literal(INTEREST_SHARE)}, 'ratio_{s}', NULL)"
            for s in SECTIONS
        ),
    ]
    return project(
        labelled, "user_id", traits=f"array_compact(array({', '.join(trait_exprs)}))"
    )


def mine_closed_segments(readers: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Return every closed set of two or more ``traits`` held by at least ``min_share`` of readers.
    A set is closed if its readers have no other trait in common.

    ``segment`` joins the traits with '|' in code point order. ``lift`` is the observed ``share``
    of readers divided by the share expected if the traits were independent.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must lie above 0 and not above 1")
    with ScratchSpace() as scratch:
        profiles = scratch.keep(aggregate(readers, "traits", readers="count(*)"))
        num_readers = aggregate(profiles, total="sum(readers)").first().total or 1
        min_support = math.ceil(Fraction(str(min_share)) * num_readers)
        # Safe to collect: there are at most (max traits per reader / min_share) frequent traits.
        frequent = sorted(
            _count_frequent_traits(profiles, min_support).collect(),
            key=lambda t: (t.readers, t.trait),
        )
        names = f"CAST(array({literals(t.trait for t in frequent)}) AS array<string>)"
        shares = f"array({', '.join(double(t.readers / num_readers) for t in frequent) or '0D'})"

        trait_ids = f"array_remove(transform(traits, t -> int(array_position({names}, t)) - 1), -1)"
        itemsets = _mine_closed_itemsets(
            project(profiles, "readers", traits=trait_ids), min_support, scratch
        )
        expected_share = f"aggregate(closure, 1D, (share, t) -> share * {shares}[t])"
        segments = project(
            itemsets.filter("size(closure) > 1"),
            segment=f"array_join(sort_array(transform(closure, t -> {names}[t])), '|')",
            traits="size(closure)",
            readers="readers",
            share=f"readers / {num_readers}",
            lift=f"readers / {num_readers} / {expected_share}",
        )
        return materialize(segments)


def _count_frequent_traits(
    profiles: DataFrame, min_support: int, *group_cols: str
) -> DataFrame:
    exploded = project(profiles, *group_cols, "readers", trait="explode(traits)")
    return aggregate(exploded, *group_cols, "trait", readers="sum(readers)").filter(
        f"readers >= {min_support}"
    )


def _mine_closed_itemsets(
    profiles: DataFrame, min_support: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each closed itemset of trait IDs as ``closure``, with its support as ``readers``.

    A *seed* is a closed itemset extended by one trait, and each profile is assigned to every seed
    it contains. A closure that adds a trait ID below the seed's last one is pruned, because
    another seed generates it.
    """
    members = project(profiles, "*", seed="explode(transform(traits, t -> array(t)))")
    last_trait, levels = "element_at(seed, -1)", []
    while True:
        seed_counts = aggregate(
            _count_frequent_traits(members, min_support, "seed"),
            "seed",
            support="max(readers)",
            counts="collect_list(struct(trait, readers))",
        )
        itemsets = project(
            seed_counts,
            "seed",
            readers="support",
            closure="sort_array(filter(counts, c -> c.readers = support).trait)",
            extensions=f"filter(counts, c -> c.readers < support AND c.trait > {last_trait}).trait",
        )
        preserves_prefix = f"forall(array_except(closure, seed), t -> t > {last_trait})"
        levels.append(scratch.keep(itemsets.filter(preserves_prefix)))
        frontier = levels[-1].filter("size(extensions) > 0").drop("readers")
        if frontier.isEmpty():
            return union_all(levels)
        seeds = "transform(array_intersect(traits, extensions), t -> array_append(closure, t))"
        joined = lookup_join(members, frontier, "seed", spread_by="traits")
        members = scratch.keep(
            project(joined, "readers", "traits", seed=f"explode({seeds})")
        )
