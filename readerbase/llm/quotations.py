"""Reconstruct conversation threads from quoted replies, such as emails and forum posts.

Each message is parsed into passages with quote levels. Quoted passages are joined by hash to their
source messages, using nested quotes to disambiguate multiple candidates, and a weighted vote over
the sources selects the parent. Pointer jumping then finds each message's root and depth in a
logarithmic number of joins, and a range-partitioned sort numbers the turns, so no conversation has
to fit in a single task.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from readerbase.llm.exchange import settle
from readerbase.llm.texts import add_computed_columns
from readerbase.operators.frames import aggregate, project, union_all
from readerbase.operators.joins import flag_members, lookup_join
from readerbase.operators.ranking import rank_rows

TURNS_PER_PART = 64

_QUOTE_MARKERS = re.compile(r"(?:[ \t]*+>)*+")
_ESCAPE = re.compile(r"^\\(?=\\*+[ \t]*+>)")
_ATTRIBUTION = re.compile(
    r"(?:wrote|writes|said|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
)
_SENTENCE_END = re.compile(r"(?<=[.!?]) ")
_PASSAGE_TYPE = pa.struct(
    {"digest": pa.binary(), "level": pa.int32(), "length": pa.int32()}
)
_CONTEXT_TYPE = pa.struct({"level": pa.int32(), "digests": pa.list_(pa.int64())})
_PARSED_DDL = (
    "text string, passages array<struct<digest: binary, level: int, length: int>>,"
    " contexts array<struct<level: int, digests: array<bigint>>>"
)


def link_replies(messages: DataFrame, thread: str | None = None) -> DataFrame:
    """Link each message to its parent and assign it to a conversation.

    Returns one row per distinct (message_id, sent, role, text); other input columns are dropped.
    Quotes and their "... wrote:" attribution lines are stripped from ``text``, and null text becomes
    an empty string. A leading backslash escapes a ">" quote marker. Paragraphs and sentences are
    matched ignoring case and line wrapping, and are weighted by length.

    ``parent_id`` is the most-quoted earlier message at the shallowest ``quote_level`` with a known
    source, with ties going to the later message. Messages are ordered by ``sent``, then by id, nulls
    first. A passage with several candidate sources is attributed to the one whose full text and
    quotes the reply repeats, and which has the same ``thread`` (a column such as the subject). If
    candidates match equally well, the earliest is chosen with a reduced weight, and a link with no
    stronger evidence is flagged ``ambiguous``.

    A message without a parent is the root of a conversation and supplies its id. ``position`` is
    0-based and ordered by ``depth``, then by time, so it always exceeds ``parent_position``.
    ``conversation_no`` distinguishes conversations with duplicate or null ids.
    """
    node_expr = "struct(sent, message_id, role, xxhash64(text) AS hash)"
    keyed = project(
        messages, "text", node=node_expr, thread=f"xxhash64({thread or 'NULL'})"
    )
    parsed = settle(add_computed_columns(keyed, _parse_messages, _PARSED_DDL, "text"))
    parents = settle(
        parsed.select("node").distinct().join(_resolve_parents(parsed), "node", "left")
    )
    ranked = rank_rows(_find_roots(parents), ["root", "depth", "node"]).rows
    root_ranks = project(ranked.filter("depth = 0"), "root", conversation_no="rank")
    linked = lookup_join(ranked, root_ranks, "root", spread_by="rank").join(
        parents, "node"
    )
    parent_ranks = project(ranked, parent="node", parent_rank="rank")
    linked = lookup_join(settle(linked), parent_ranks, "parent", spread_by="rank")
    return project(
        linked.join(parsed.select("node", "text").distinct(), "node"),
        "node.message_id",
        "conversation_no",
        conversation_id="root.message_id",
        position="rank - conversation_no",
        parent_id="parent.message_id",
        parent_position="parent_rank - conversation_no",
        quote_level="level",
        ambiguous="coalesce(authors > 1, false)",
        depth="depth",
        role="node.role",
        text="text",
    )


def build_transcripts(
    linked: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format the output of ``link_replies`` as chat transcripts where each turn follows its parent.

    The first reply to a message continues its ``chain``; every other reply starts a new chain,
    identified by that reply's position. Chains are split into parts of at most ``turns_per_part``
    turns, and ``follows_id`` is the parent of a part's first turn.
    """
    id_exprs = {
        "node": "conversation_no + position",
        "parent": "conversation_no + parent_position",
    }
    turns = settle(project(linked.drop("depth"), "*", **id_exprs))
    first_replies = aggregate(
        turns.filter("parent IS NOT NULL"), "parent", node="min(node)"
    )
    chains = _find_roots(
        settle(turns.select("node").join(first_replies, "node", "left"))
    )
    turn_expr = r"concat('<|', coalesce(role, 'unknown'), '|>\n', text, '\n<|end|>\n')"
    return aggregate(
        turns.join(chains, "node"),
        "conversation_no",
        "conversation_id",
        "root - conversation_no AS chain",
        f"depth DIV {turns_per_part} AS part",
        follows_id="min_by(parent_id, depth)",
        n_turns="count(*)",
        text=f"array_join(sort_array(collect_list(struct(depth, {turn_expr} AS turn))).turn, '')",
    )


def split_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """Return a message's unquoted text and its (quote level, normalised paragraph) pairs."""
    lines, next_level = [], 0
    for line in reversed(text.split("\n")):
        markers = _QUOTE_MARKERS.match(line)[0]
        level, body = markers.count(">"), line[len(markers) :]
        if not (next_level > level and _ATTRIBUTION.search(body)):
            lines.append((level, body))
        if body.strip():
            next_level = level
    lines.reverse()

    paragraphs = [
        (level, " ".join(word for _, body in group for word in body.casefold().split()))
        for (level, has_text), group in groupby(
            lines, lambda line: (line[0], bool(line[1].strip()))
        )
        if has_text
    ]
    unquoted_lines = (_ESCAPE.sub("", body) for level, body in lines if level == 0)
    return "\n".join(unquoted_lines).strip(), paragraphs


def _parse_messages(column: pa.Array) -> dict[str, list | pa.Array]:
    parsed = [split_quotes(text or "") for text in column.to_pylist()]
    passages = [
        [*dict.fromkeys(_hash_passages(paragraphs))] for _, paragraphs in parsed
    ]
    contexts = [[*_hash_contexts(paragraphs)] for _, paragraphs in parsed]
    return {
        "text": [unquoted_text for unquoted_text, _ in parsed],
        "passages": pa.array(passages, pa.list_(_PASSAGE_TYPE)),
        "contexts": pa.array(contexts, pa.list_(_CONTEXT_TYPE)),
    }


def _hash_passages(
    paragraphs: list[tuple[int, str]],
) -> Iterator[tuple[bytes, int, int]]:
    for level, paragraph in paragraphs:
        for passage in (paragraph, *_SENTENCE_END.split(paragraph)):
            yield xxhash.xxh3_128_digest(passage.encode()), level, len(passage)


def _hash_contexts(
    paragraphs: list[tuple[int, str]],
) -> Iterator[tuple[int, list[int]]]:
    """Yield each quote level's context hashes: 0 for no context, then hashes of the level's full
    text alone, with the level it quotes, and with all deeper levels."""
    by_level, quoted_hash, chain_hash = defaultdict(list), 0, 0
    for level, paragraph in paragraphs:
        by_level[level].append(paragraph)
    for level in sorted(by_level, reverse=True):
        text = " ".join(by_level[level]).encode()
        level_hash, pair_hash, chain_hash = (
            xxhash.xxh3_64_intdigest(text, seed) >> 1
            for seed in (0, quoted_hash, chain_hash)
        )
        yield level, sorted({0, level_hash, pair_hash, chain_hash})
        quoted_hash = level_hash


def _resolve_parents(parsed: DataFrame) -> DataFrame:
    passages = project(parsed, "node", "inline(passages)")
    unquoted = passages.filter("level = 0")
    # Group passages by their set of source messages (`circle`) so a long duplicated text is resolved once.
    source_set_expr = (
        "if(count(*) > 1, xxhash64(sum(CAST(xxhash64(node) AS decimal(20)))), NULL)"
    )
    origins = aggregate(unquoted, "digest", origin="min(node)", circle=source_set_expr)
    quotes = lookup_join(
        passages.filter("level > 0"), origins, "digest", spread_by="node"
    )
    matched_quotes = quotes.filter("origin < node")
    quoted_lengths = settle(
        aggregate(
            matched_quotes, "node", "level", "origin", "circle", length="sum(length)"
        )
    )

    source_sets = origins.filter("circle IS NOT NULL").select("digest", "circle")
    unquoted_with_sets = lookup_join(
        unquoted, settle(source_sets), "digest", spread_by="node"
    )
    unquoted_lengths = aggregate(
        unquoted_with_sets, "node", "level", "circle", length="sum(length)"
    )
    multi_source = unquoted_lengths.unionByName(quoted_lengths.drop("origin")).filter(
        "circle IS NOT NULL"
    )
    single_source = project(
        quoted_lengths.filter("circle IS NULL"),
        "node",
        "level",
        "length",
        "origin",
        authors="1L",
    )
    votes = aggregate(
        single_source.unionByName(_resolve_origins_by_context(multi_source, parsed)),
        "node",
        "level",
        "origin",
        weight="sum(1000L * length DIV authors)",
        authors="min(authors)",
    )
    best = aggregate(
        votes, "node", best="max(struct(-level AS nearness, weight, origin, authors))"
    )
    return project(
        best, "node", "best.authors", parent="best.origin", level="-best.nearness"
    )


def _resolve_origins_by_context(shared: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the ``origin`` of each multi-source quote and its number of tied candidates (``authors``).

    The join key (``clue``) combines the source set hash (``circle``) with a context hash, optionally
    including the thread. The quoted message matches all of a reply's keys, so it cannot precede the
    earliest source of any key; the latest of those sources is chosen. Each occurrence of a source
    set produces at most eight keys.
    """
    contexts = project(parsed, "node", "thread", "inline(contexts)").distinct()
    digests_expr = (
        "concat(digests, transform(digests, digest -> xxhash64(digest, thread)))"
    )
    join_key_expr = (
        f"explode(transform({digests_expr}, digest -> struct(circle, digest)))"
    )
    with_contexts = shared.join(contexts, ["node", "level"])
    keyed = settle(
        project(with_contexts, "node", "level", "length", clue=join_key_expr)
    )
    sources = aggregate(
        keyed.filter("level = 0"), "clue", origin="min(node)", authors="count(*)"
    )
    matched = lookup_join(keyed.filter("level > 0"), sources, "clue", spread_by="node")
    group_cols = ("node", "level", "length")
    latest_origin_expr = "max(struct(origin, -authors AS rarity))"
    best = aggregate(
        matched.filter("origin < node"),
        *group_cols,
        "clue.circle",
        best=latest_origin_expr,
    )
    return project(best, *group_cols, "best.origin", authors="-best.rarity")


def _find_roots(parents: DataFrame) -> DataFrame:
    """Compute the ``root`` and ``depth`` of each node by pointer jumping.

    Each iteration doubles ``depth_limit``; all nodes at a smaller depth are resolved. Conversations
    that end before the limit are pruned, so a few deep ones do not force a rescan of all the others.
    """
    state = project(
        parents,
        "node",
        root="coalesce(parent, node)",
        depth="bigint(parent IS NOT NULL)",
        done="parent IS NULL",
    )
    resolved, depth_limit = [state.filter("done")], 1
    while not (unresolved := state.filter("NOT done")).isEmpty():
        ancestors = project(
            state, root="node", further="root", extra="depth", top="done"
        )
        joined = lookup_join(unresolved, ancestors, "root", spread_by="node")
        advanced = project(
            joined, "node", root="further", depth="depth + extra", done="top"
        )
        active_roots = (
            state.filter(f"done AND depth = {depth_limit - 1}")
            .select("root")
            .distinct()
        )
        flagged = flag_members(
            state.filter("done"), active_roots, "root", "needed", spread_by="node"
        )
        state = settle(advanced.unionByName(flagged.filter("needed").drop("needed")))
        resolved.append(state.filter(f"done AND depth >= {depth_limit}"))
        depth_limit *= 2
    return union_all(resolved).drop("done")
