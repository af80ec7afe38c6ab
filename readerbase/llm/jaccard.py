"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. Documents with identical shingle sets are collapsed into one equivalence *class*.
2. Similar sets share many of their smallest hashes (Wang, Li and Feng, 2012). This prefix filter
   prunes classes that share too few with the rest of the corpus, which is most of them.
3. Similar sets also share one of their rarest shingles. For each such shingle, a class is assigned
   to a *candidate group* keyed by the smallest class id that has it (the ``home`` column), so
   similar classes always have a group in common.
4. A task indexes a group's sets and runs DivideSkip for each. A large group is split into blocks
   and searched in *tiles* (block pairs). A tile returns link counts and a spanning forest, never
   the pairs themselves.
5. The forests are merged into connected components.

The number of tiles is quadratic in the group size, which is unavoidable when counting links. When
only components are needed, each block of a *skewed* group is searched with the same small sample
of pivots. Classes that reach the most common root form the group's connected core, and only the
remaining (``loose``) classes are compared with the whole group.

Aggregates per shingle, group or component are materialized before they are joined back, which lets
adaptive query execution split a hot key. Shingles are compared by 64-bit hashes and whole sets by
128-bit digests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from readerbase.llm.arrays import (
    list_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    repeated,
    run_start_mask,
)
from readerbase.llm.divide_skip import divide_skip, build_inverted_lists
from readerbase.llm.documents import (
    DOC_KEY,
    NULL_ID,
    join_on_doc_key,
    select_keyed_text,
    pick,
    total_text_bytes,
)
from readerbase.llm.exchange import (
    Batches,
    BucketPayloads,
    bucket_count,
    hash_doc_keys,
    partition_by_hash,
    map_reduce,
    get_doc_keys,
    pack_records,
    settle,
    unpack_records,
)
from readerbase.llm.texts import TextBuffer, Words, slice_batches
from readerbase.operators.components import connected_components
from readerbase.operators.frames import aggregate, assign, project
from readerbase.operators.joins import lookup_join
from readerbase.sources.scratch import ScratchSpace

TEXT_BYTES_PER_BUCKET = 32 << 20
# A candidate group's block holds about this many classes or shingles, whichever is reached first.
CLASSES_PER_BLOCK = 1_000
SHINGLES_PER_BLOCK = 500_000
# A group with more blocks than this is skewed. Its pivots enlarge each block by PIVOT_FRACTION.
SKEW_THRESHOLD_BLOCKS = 8
PIVOT_FRACTION = 1 / 8

_PROFILE_DTYPE = np.dtype(
    [
        ("id", "i8"),
        ("text_hash", "i8"),
        ("set_high", "i8"),
        ("set_low", "i8"),
        ("n_shingles", "i8"),
    ]
)
_POSTING_DTYPE = np.dtype([("shingle", "i8"), ("set_high", "i8")])
_OVERLAP_DTYPE = np.dtype([("set_high", "i8"), ("shared", "i8")])
_SET_STATS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*_PROFILE_DTYPE.names, "needed", "shared")]
)
_TILE_KEY = ("home", "first_block", "second_block")


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle ``width`` in words and the minimum Jaccard similarity for linking two sets."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum overlap with a match, which is also a match's minimum size."""
        numerator, denominator = self.ratio
        return -(-sizes * numerator // denominator)

    def screen_margin(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of the smallest shared shingles each set's prefix is sure to contain."""
        return -(-self.least_overlap(sizes) // 8)

    def shingles(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes, and the count per text."""
        words = Words.of(TextBuffer.of(column).lower())
        hashes, is_shingle = words.window_hashes(self.width)
        is_shingle[words.offsets[:-1][words.counts > 0]] = True
        hashes = hashes[is_shingle].view(np.int64)
        doc_indices = words.owners[is_shingle]
        for start, end in pairwise(
            np.searchsorted(doc_indices, np.arange(len(column) + 1)).tolist()
        ):
            hashes[start:end].sort()
        is_distinct = run_start_mask(doc_indices, hashes)
        return hashes[is_distinct], np.bincount(
            doc_indices[is_distinct], minlength=len(column)
        )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
    block_classes: int = CLASSES_PER_BLOCK,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component)
    and, if ``count_links`` is set, ``n_links`` (the number of other rows that meet the threshold).

    Words are split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle
    width is a single shingle, and a text with no words has no links. Duplicate rows are linked to
    each other. The component id is null only if every id in the component is null.
    """
    members = _assign_components(docs, similarity, count_links, block_classes)
    results = project(
        members,
        *DOC_KEY,
        "n_shingles",
        "n_links",
        component_id=f"nullif(leader.id, {NULL_ID})",
    )
    return join_on_doc_key(docs, results if count_links else results.drop("n_links"))


def keep_one_per_component(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping a single row with the smallest ``doc_id`` per component."""
    members = _assign_components(
        docs, similarity, count_links=False, block_classes=CLASSES_PER_BLOCK
    )
    return pick(docs, members.filter("leader = struct(id, text_hash)"))


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool, block_classes: int
) -> DataFrame:
    """Return each document's shingle count, link count and the key of its component ``leader``."""
    texts = select_keyed_text(docs)
    buckets = bucket_count(
        docs.sparkSession, total_text_bytes(docs), TEXT_BYTES_PER_BUCKET
    )
    ddl = ", ".join(f"{name} bigint" for name in _SET_STATS_SCHEMA.names)
    mapper = partial(_map_prefixes, similarity, buckets)
    reducer = partial(_reduce_prefixes, similarity)
    set_stats = settle(map_reduce(texts, mapper, reducer, buckets, ddl))
    profiles = project(
        set_stats.filter("id IS NOT NULL"), "*", set_key="struct(set_high, set_low)"
    )
    classes = settle(_build_set_classes(profiles, set_stats.filter("id IS NULL")))

    candidates = classes.filter("searched").select("first.*", "node", "copies")
    representatives = texts.join(candidates, list(DOC_KEY)).dropDuplicates(
        list(DOC_KEY)
    )
    ddl = "node bigint, copies bigint, n_shingles bigint, shingles array<bigint>"
    with ScratchSpace() as scratch:
        sets = settle(
            representatives.mapInArrow(partial(_build_shingle_sets, similarity), ddl),
            scratch,
        )
        search = partial(_search, sets, similarity, buckets, scratch)
        group_members = _explode_group_members(
            _assign_candidate_groups(sets, similarity, scratch), block_classes
        )
        forest = _build_spanning_forest(group_members, search, count_links, scratch)
        components = _resolve_components(forest, classes)

    class_results = project(
        classes.join(components, "node", "left"),
        "set_key",
        leader="coalesce(leader, first)",
        n_links="if(n_shingles = 0, 0, copies - 1 + coalesce(links, 0))",
    )
    members = profiles.select(*DOC_KEY, "set_key", "n_shingles")
    return lookup_join(
        members, class_results, "set_key", spread_by="id"
    ).dropDuplicates(list(DOC_KEY))


def _map_prefixes(similarity: SimilarityConfig, buckets: int, load: Batches) -> Batches:
    """Emit a chunk's document profiles, local overlap counts and one posting per prefix shingle."""
    profiles, postings = map(
        np.concatenate, zip(*(_profile_documents(similarity, batch) for batch in load))
    )
    yield partition_by_hash("profiles", profiles, hash_doc_keys(profiles), buckets)
    overlaps, duplicate_rows = _count_shared_postings(postings)
    postings = np.delete(postings, duplicate_rows)
    yield partition_by_hash("credits", overlaps, overlaps["set_high"], buckets)
    yield partition_by_hash("postings", postings, postings["shingle"], buckets)


def _reduce_prefixes(similarity: SimilarityConfig, inbox: BucketPayloads) -> Batches:
    """Emit a bucket's profiles, and overlap counts for classes that share a prefix shingle."""

    def to_stats_batch(
        records: np.ndarray, **extra_columns: np.ndarray
    ) -> pa.RecordBatch:
        columns = {
            name: np.ascontiguousarray(records[name]) for name in records.dtype.names
        } | extra_columns
        nulls = pa.nulls(len(records), pa.int64())
        return pa.record_batch(
            [columns.get(name, nulls) for name in _SET_STATS_SCHEMA.names],
            _SET_STATS_SCHEMA,
        )

    profiles = unpack_records(_PROFILE_DTYPE, inbox["profiles"])
    min_match_sizes = similarity.least_overlap(profiles["n_shingles"])
    yield to_stats_batch(profiles, needed=similarity.screen_margin(min_match_sizes))
    yield to_stats_batch(unpack_records(_OVERLAP_DTYPE, inbox["credits"]))
    yield to_stats_batch(
        _count_shared_postings(unpack_records(_POSTING_DTYPE, inbox["postings"]))[0]
    )


def _profile_documents(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    shingles, sizes = similarity.shingles(batch["text"])
    offsets = lengths_to_offsets(sizes)
    doc_keys = get_doc_keys(batch, slice(None))
    # A text with no words forms its own class, so hash its document key instead.
    digest_inputs = (
        shingles[start:end] if end > start else doc_key
        for (start, end), doc_key in zip(
            pairwise(offsets.tolist()), np.column_stack(doc_keys)
        )
    )
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, digest_inputs)), np.int64
    )
    high, low = digests.reshape(-1, 2).T
    prefix_sizes = (
        sizes - similarity.least_overlap(sizes) + similarity.screen_margin(sizes)
    )
    postings = pack_records(
        _POSTING_DTYPE,
        shingles[concat_ranges(offsets[:-1], prefix_sizes)],
        high[lengths_to_segment_ids(prefix_sizes)],
    )
    return pack_records(_PROFILE_DTYPE, *doc_keys, high, low, sizes), postings


def _count_shared_postings(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return shared posting counts per class, and the rows to drop to keep one per shingle."""
    rows = repeated(postings["shingle"])
    set_hashes = postings["set_high"][rows]
    is_first = run_start_mask(postings["shingle"][rows])
    shingle_ids = np.cumsum(is_first) - 1
    is_shared = (
        np.bincount(shingle_ids, set_hashes != set_hashes[is_first][shingle_ids]) > 0
    )
    return (
        pack_records(
            _OVERLAP_DTYPE,
            *np.unique(set_hashes[is_shared[shingle_ids]], return_counts=True),
        ),
        rows[~is_first],
    )


def _build_set_classes(profiles: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Assign a node id to each distinct set. Overlaps may overcount, which only adds candidates."""
    classes = aggregate(
        profiles,
        "set_high",
        "set_key",
        first="min(struct(id, text_hash))",
        copies="count(*)",
        n_shingles="min(n_shingles)",
        needed="min(needed)",
    )
    return project(
        classes.join(
            aggregate(overlaps, "set_high", shared="sum(shared)"), "set_high", "left"
        ),
        "* EXCEPT (set_high, needed, shared)",
        searched="coalesce(shared >= needed, false)",
        node="monotonically_increasing_id()",
    )


def _build_shingle_sets(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        shingles, sizes = similarity.shingles(batch["text"])
        columns = [
            batch["node"],
            batch["copies"],
            sizes,
            list_array(lengths_to_offsets(sizes), shingles),
        ]
        yield pa.record_batch(columns, ["node", "copies", "n_shingles", "shingles"])


def _assign_candidate_groups(
    sets: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the candidate groups of each class that shares one of its rarest shingles."""
    numerator, denominator = similarity.ratio
    postings = project(sets, "node", "n_shingles", shingle="explode(shingles)")
    # A shingle unique to one class cannot produce a link, but still counts among its rarest.
    frequencies = aggregate(postings, "shingle", classes="count(*)")
    shared_shingles = settle(frequencies.filter("classes > 1"), scratch)
    ranked = project(
        postings.join(shared_shingles, "shingle"),
        "*",
        commoner="row_number() OVER (PARTITION BY node ORDER BY classes DESC, shingle)",
    )
    rarest = ranked.filter(f"commoner * {denominator}L >= n_shingles * {numerator}")
    rarest = settle(rarest.select("node", "n_shingles", "shingle"), scratch)
    shingle_groups = aggregate(rarest, "shingle", home="min(node)", classes="count(*)")
    memberships = rarest.join(
        settle(shingle_groups.filter("classes > 1"), scratch), "shingle"
    )
    return settle(
        aggregate(memberships, "node", "n_shingles", homes="collect_set(home)"), scratch
    )


def _explode_group_members(homes: DataFrame, block_classes: int) -> DataFrame:
    """Return one row per class and group. ``weight`` is the fraction of a block the class uses."""
    weight_expr = f"greatest(1D / {block_classes}, n_shingles / {SHINGLES_PER_BLOCK})"
    return project(
        project(homes, "*", home="explode(homes)"),
        "node",
        "home",
        weight=f"CAST({weight_expr} AS decimal(18,9))",
        earlier_homes="filter(homes, other -> other < home)",
        loose="true",
    )


def _build_spanning_forest(
    members: DataFrame,
    search: Callable[[DataFrame], DataFrame],
    count_links: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Search all candidate groups, using two passes for skewed groups unless counting links."""
    block_counts = settle(_blocks(members), scratch)
    skewed_groups = project(block_counts, "home", blocks="loose_blocks").filter(
        f"blocks > {SKEW_THRESHOLD_BLOCKS}"
    )
    if count_links or skewed_groups.isEmpty():
        return search(_assign_tiles(members, block_counts))

    # A skewed group must connect its own members, even those that share an earlier group.
    skewed_members = assign(
        members.join(skewed_groups, "home"), earlier_homes="slice(earlier_homes, 1, 0)"
    )
    regular_tiles = _assign_tiles(
        members, block_counts.filter(f"loose_blocks <= {SKEW_THRESHOLD_BLOCKS}")
    )
    forest = search(regular_tiles.unionByName(_assign_pivot_tiles(skewed_members)))
    tree_sizes = aggregate(
        forest.join(skewed_groups, "home", "left_semi"), "home", "root", size="count(*)"
    )
    largest_trees = settle(
        aggregate(tree_sizes, "home", root="max(struct(size, root)).root"), scratch
    )
    core = (
        forest.join(largest_trees, ["home", "root"])
        .select("home", "node", "root")
        .distinct()
    )
    flagged_members = assign(
        skewed_members.join(core, ["home", "node"], "left"), loose="root IS NULL"
    )
    return forest.unionByName(
        search(
            _assign_tiles(flagged_members, settle(_blocks(flagged_members), scratch))
        )
    )


def _blocks(members: DataFrame) -> DataFrame:
    """Count the loose and core blocks of each group that has ``loose`` members."""
    return aggregate(
        members,
        "home",
        loose_blocks="bigint(ceil(sum(if(loose, weight, 0))))",
        core_blocks="bigint(ceil(sum(if(loose, 0, weight))))",
    ).filter("loose_blocks > 0")


def _assign_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Assign blocks and tiles so that each ``loose`` member is compared with its whole group."""
    block_expr = "pmod(xxhash64(node), if(loose, loose_blocks, core_blocks)) + if(loose, 0, loose_blocks)"
    paired_blocks_expr = "sequence(0L, loose_blocks + if(loose, core_blocks, 0) - 1)"
    tiles_expr = f"transform({paired_blocks_expr}, other -> array(least(block, other), greatest(block, other)))"
    with_block = assign(members.join(block_counts, "home"), block=block_expr)
    return project(
        with_block, "node", "home", "earlier_homes", "block", tiles=tiles_expr
    )


def _assign_pivot_tiles(crowded: DataFrame) -> DataFrame:
    """Assign one tile per block of a skewed group. Pivots are copied to all and sort first."""
    is_pivot_expr = f"pmod(xxhash64(node, home), bigint(blocks / {PIVOT_FRACTION})) = 0"
    with_block = assign(
        crowded, block=f"if({is_pivot_expr}, -1, pmod(xxhash64(node), blocks))"
    )
    tiles_expr = "transform(if(block < 0, sequence(0L, blocks - 1), array(block)), b -> array(b, b))"
    return project(
        with_block, "node", "home", "earlier_homes", "block", tiles=tiles_expr
    )


def _search(
    sets: DataFrame,
    similarity: SimilarityConfig,
    tasks: int,
    scratch: ScratchSpace,
    seats: DataFrame,
) -> DataFrame:
    """Join shingle sets to their tile assignments, partition by tile and search each tile."""
    tile_rows = project(
        project(seats.join(sets, "node"), "*", tile="explode(tiles)"),
        "* EXCEPT (tiles, tile, n_shingles)",
        first_block="tile[0]",
        second_block="tile[1]",
    )
    partitioned = tile_rows.repartition(tasks, *_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "block", "node"
    )
    ddl = "home bigint, node bigint, root bigint, links bigint"
    return settle(
        partitioned.mapInArrow(partial(_search_tiles, similarity), ddl), scratch
    )


def _search_tiles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    def split_by_tile() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            keys = np.column_stack([batch[name] for name in _TILE_KEY])
            bounds = [*np.flatnonzero(run_start_mask(*keys.T)).tolist(), len(keys)]
            yield from (
                (keys[start].tolist(), batch[start:end])
                for start, end in pairwise(bounds)
            )

    results = [np.empty((4, 0), np.int64)]
    for (_, first_block, second_block), parts in groupby(
        split_by_tile(), lambda pair: pair[0]
    ):
        tile = pa.concat_batches([part for _, part in parts])
        results.append(_search_tile(similarity, tile, first_block == second_block))
    yield pa.record_batch(
        [*np.hstack(results).copy()], ["home", "node", "root", "links"]
    )


def _search_tile(
    similarity: SimilarityConfig, tile: pa.RecordBatch, is_diagonal: bool
) -> np.ndarray:
    """Return the group, node id, tile-local root and linked document count of each linked class.

    A pair is evaluated only in the first group it shares, so no link is counted twice.
    """
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    sizes = list_lengths(tile["shingles"]).astype(np.int64)
    inverted_lists, indexed_sizes = build_inverted_lists(
        tile["shingles"].flatten().to_numpy(), sizes
    )
    # Two sets are linked when ``scale`` times their overlap in the index is at least the sum of
    # their ``threshold_terms``.
    numerator, denominator = similarity.ratio
    scale = 2 * (numerator + denominator)
    threshold_terms = 2 * numerator * sizes - (numerator + denominator) * (
        sizes - indexed_sizes
    )
    earlier_groups = tile["earlier_homes"].flatten().to_numpy()
    row_indices = lengths_to_segment_ids(list_lengths(tile["earlier_homes"]))

    roots = np.arange(len(nodes))
    links = np.zeros(len(nodes), np.int64)
    for query in range(1, len(nodes)):
        eligible = (blocks != blocks[query]) | is_diagonal
        if len(earlier_groups):
            eligible[
                row_indices[
                    np.isin(earlier_groups, earlier_groups[row_indices == query])
                ]
            ] = False
        min_overlap = -(-(threshold_terms[:query] + threshold_terms[query]) // scale)
        linked = eligible[:query] & (min_overlap <= 0)
        if len(candidates := np.flatnonzero(eligible[:query] & ~linked)):
            search_range = range(candidates[0], candidates[-1] + 1)
            for other, overlap in divide_skip(
                inverted_lists[query], int(min_overlap[candidates].min()), search_range
            ):
                linked[other] = eligible[other] and overlap >= min_overlap[other]
        if len(neighbors := np.flatnonzero(linked)):
            links[query] += copies[neighbors].sum()
            links[neighbors] += copies[query]
            merge_mask = np.zeros(len(nodes), bool)
            merge_mask[roots[neighbors]] = merge_mask[query] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return np.stack([tile["home"].to_numpy(), nodes, nodes[roots], links])[:, links > 0]


def _resolve_components(forest: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each linked class's ``leader`` and its ``links`` to documents in other classes."""
    trees = aggregate(forest, "node", links="sum(links)", roots="collect_set(root)")
    trees = settle(
        assign(trees.join(classes.select("node", "first"), "node"), tree="roots[0]")
    )
    # Most components lie within one tile, so only trees that share a class need to be merged.
    tree_edges = project(trees, a="tree", b="explode(roots)").filter("a <> b")
    labels = project(
        connected_components(settle(tree_edges.distinct())), "label", tree="node"
    )
    labeled = assign(trees.join(labels, "tree", "left"), label="coalesce(label, tree)")
    leaders = settle(aggregate(labeled, "label", leader="min(first)"))
    return labeled.join(leaders, "label").select("node", "links", "leader")
