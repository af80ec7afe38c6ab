"""Front-coded runs of sorted suffixes, and a k-way merge using an LCP-aware loser tree.

LCP stands for longest common prefix. The tree follows Ng and Kakehi (2008), as extended by
Bingmann, Eberle and Sanders (2017).
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import zstandard

# Record header: LCP length, remainder length, left context length, id, text hash and position.
_HEADER_FORMAT = "<IIIqqq"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_EXHAUSTED = -1


class Suffix(NamedTuple):
    """A suffix's leading bytes, its left context (nearest byte first) and its location."""

    text: bytes
    before: bytes
    id: int
    text_hash: int
    position: int


# Sorted suffixes, each paired with the length of its LCP with the previous suffix.
Run = Iterator[tuple[int, Suffix]]


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the LCP length of ``a`` and ``b``, assuming the first ``known`` bytes match."""
    end = min(len(a), len(b))
    a, b = a[known:end], b[known:end]
    if a == b:
        return end
    return end - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


def write_run(suffixes: Iterable[Suffix]) -> bytes:
    """Sort the suffixes and serialise them as a front-coded, compressed run."""
    parts, previous = [], b""
    for text, before, *location in sorted(suffixes):
        lcp = common_prefix(previous, text)
        header = struct.pack(
            _HEADER_FORMAT, lcp, len(text) - lcp, len(before), *location
        )
        parts += header, text[lcp:], before
        previous = text
    return zstandard.compress(b"".join(parts), 1)


def read_run(payload: bytes) -> Run:
    data = zstandard.decompress(payload)
    offset = 0
    text = b""
    while offset < len(data):
        lcp, tail_len, before_len, *location = struct.unpack_from(
            _HEADER_FORMAT, data, offset
        )
        tail_end = offset + _HEADER_BYTES + tail_len
        text = text[:lcp] + data[tail_end - tail_len : tail_end]
        offset = tail_end + before_len
        yield lcp, Suffix(text, data[tail_end:offset], *location)


def merge_runs(runs: Sequence[Run]) -> Run:
    """Merge sorted runs into a single sorted run.

    Each tree node stores the loser of its comparison and the loser's LCP with the winner. All LCPs
    on the previous winner's path are relative to that winner, so the longer LCP wins without a
    byte comparison, and ties only need to compare the bytes after the common prefix.
    """
    n_runs = len(runs)
    heads: list[Suffix | None] = [None] * n_runs
    losers: list[tuple[int, int] | None] = [None] * n_runs

    def advance(run: int) -> tuple[int, int] | None:
        """Sift a run's next suffix up the tree, stopping at an empty node during initialisation."""
        lcp, heads[run] = next(runs[run], (_EXHAUSTED, None))
        node = (n_runs + run) // 2
        while node:
            if losers[node] is None:
                losers[node] = run, lcp
                return None
            other_run, other_lcp = losers[node]
            if other_lcp > lcp:
                losers[node], run, lcp = (run, lcp), other_run, other_lcp
            elif other_lcp == lcp != _EXHAUSTED:
                text = heads[run].text
                other_text = heads[other_run].text
                pair_lcp = common_prefix(text, other_text, lcp)
                if other_text[pair_lcp : pair_lcp + 1] < text[pair_lcp : pair_lcp + 1]:
                    run, other_run = other_run, run
                losers[node] = other_run, pair_lcp
            node //= 2
        return run, lcp

    winner = None
    for run in range(n_runs):
        winner = advance(run)
    while winner and winner[1] != _EXHAUSTED:
        run, lcp = winner
        yield lcp, heads[run]
        winner = advance(run)
