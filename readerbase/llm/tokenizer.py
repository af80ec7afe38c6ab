"""SentencePiece BPE encoding and decoding, using vectorised merge rounds.

The distinct words in a slice of texts are stored in one flat symbol array. Each round finds every
word's best-ranked pair with a segmented minimum, merges the leftmost such pair in all words at once,
and compacts the array. Words with no mergeable pairs left drop out. No shuffle is required.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
from collections import defaultdict
from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from readerbase.llm.arrays import (
    list_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
)
from readerbase.llm.texts import TextBuffer, add_computed_columns, iter_slices

DEFAULT_MODEL = "piece_bpe_32k.model"
# Each round merges one pair per word, so longer runs of mergeable characters use a heap instead.
MAX_VECTORIZED_LENGTH = 256
# Larger slices have a higher share of duplicate words, which do not need to be merged again.
SLICE_BYTES = 2 << 20
# Distinct words are merged in chunks of this size to keep the working arrays in the CPU cache.
MERGE_BYTES = 64 << 10

_SPACE_MARK = "▁"
_NO_PAIR = 2**30
# Piece types in a SentencePiece model file.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of the full text without BOS or EOS. Null text gives an empty list."""
    return add_computed_columns(
        docs,
        lambda texts: {"ids": model.encode(texts)},
        "ids array<int>",
        text_col,
        limit=SLICE_BYTES,
    )


def decode(docs: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text decoded from the token ids.

    A null list decodes to an empty string, null and control ids are skipped, and each byte token
    that is not part of a valid character becomes U+FFFD. Out-of-vocabulary ids raise an error.
    """
    tokens = col(ids_col).cast("array<int>")
    return add_computed_columns(
        docs,
        lambda id_lists: {"decoded": model.decode(id_lists)},
        "decoded string",
        tokens,
    )


def round_trip(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Apply the equivalent of ``encode`` then ``decode`` in one Python worker instead of two."""

    def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = model.encode(texts)
        return {"ids": ids, "decoded": model.decode(ids)}

    return add_computed_columns(
        docs,
        encode_and_decode,
        "ids array<int>, decoded string",
        text_col,
        limit=SLICE_BYTES,
    )


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback and no text normalisation.

    A symbol is a piece id or, for an out-of-vocabulary character, its code point plus the
    vocabulary size. Symbol pairs are packed into one integer and looked up in a hash index.
    """

    surfaces: pa.Array
    kinds: np.ndarray
    byte_ids: np.ndarray
    characters: pd.Index
    character_ids: np.ndarray
    neighbours: pd.Index
    pairs: pd.Index
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    prefix: str

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a local model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        model_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        pieces, scores, kinds, prefix, unk_surface = _parse_model(
            model_path.read_bytes()
        )
        piece_to_id = {
            piece: i for i, piece in enumerate(pieces) if kinds[i] == _NORMAL
        }
        if any(" " in piece.lstrip(" ") for piece in piece_to_id):
            raise ValueError("pieces that span words are not supported")

        def to_symbol(part: str) -> int | None:
            return piece_to_id.get(
                part, len(pieces) + ord(part) if len(part) == 1 else None
            )

        # Equal scores share a rank so that ties are broken by position.
        ranks = np.unique(-np.array(scores), return_inverse=True)[1]
        merges = {}
        for piece, piece_id in piece_to_id.items():
            for split in range(1, len(piece)):
                left, right = to_symbol(piece[:split]), to_symbol(piece[split:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = piece_id
        pairs, pair_ids = np.array(sorted(merges.items())).T.copy()
        code_point_to_id = {
            ord(piece): i for piece, i in piece_to_id.items() if len(piece) == 1
        }
        bigrams = {pair for piece in piece_to_id for pair in pairwise(piece)}

        surfaces, byte_ids = [], np.zeros(256, np.int32)
        for i, (piece, kind) in enumerate(zip(pieces, kinds)):
            if kind == _BYTE:
                byte_ids[int(piece[1:-1], 16)] = i
                surfaces.append(bytes.fromhex(piece[3:-1]))
            else:
                surfaces.append(
                    {_NORMAL: piece.encode(), _UNKNOWN: unk_surface, _CONTROL: b""}[
                        kind
                    ]
                )
        return cls(
            pa.array(surfaces, pa.large_binary()),
            np.array(kinds, np.uint8),
            byte_ids,
            pd.Index([*code_point_to_id]),
            np.array([*code_point_to_id.values()]),
            pd.Index(
                [to_symbol(left) << 32 | to_symbol(right) for left, right in bigrams]
            ),
            pd.Index(pairs),
            ranks[pair_ids],
            pair_ids,
            prefix,
        )

    def encode(self, column: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Words are deduplicated before merging."""
        unescaped = pc.replace_substring(column.fill_null(""), _SPACE_MARK, " ")
        prefixed = pc.binary_replace_slice(unescaped, 0, 0, self.prefix)
        texts = TextBuffer.of(pc.if_else(pc.equal(unescaped, ""), unescaped, prefixed))
        # A word consists of its leading spaces and everything up to the next space.
        is_space = texts.among(b" ")
        is_boundary = np.zeros(len(is_space) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = TextBuffer(texts.data, bounds).to_arrow().dictionary_encode()
        chunks = (
            words.dictionary[rows]
            for rows in iter_slices(words.dictionary, MERGE_BYTES)
        )
        tokens = pa.concat_arrays([*map(self._encode_words, chunks)]).take(
            words.indices
        )
        offsets = lengths_to_offsets(list_lengths(tokens))[
            np.searchsorted(bounds, texts.offsets)
        ]
        return list_array(offsets, tokens.flatten())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = id_lists.flatten()
        ids = flat_ids.fill_null(0).to_numpy()
        offsets = lengths_to_offsets(list_lengths(id_lists))
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= len(self.kinds):
            raise ValueError(f"token ids must lie between 0 and {len(self.kinds) - 1}")
        skip_mask = (self.kinds.take(ids) == _CONTROL) | flat_ids.is_null().to_numpy(
            zero_copy_only=False
        )
        ids = ids[~skip_mask]
        offsets = offsets - np.searchsorted(np.flatnonzero(skip_mask), offsets)
        kinds = self.kinds.take(ids)

        # Strip the dummy prefix space added during encoding from the first piece of each text.
        stripped = pc.replace_substring_regex(
            self.surfaces, f"^{self.prefix}", "", max_replacements=1
        )
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        ids[text_starts[kinds[text_starts] == _NORMAL]] += len(self.kinds)
        ids[self._stray_bytes(ids, np.flatnonzero(kinds == _BYTE), offsets)] = 2 * len(
            self.kinds
        )
        replacement = pa.array(["�"], pa.large_binary())
        pieces = TextBuffer.of(
            pa.concat_arrays([self.surfaces, stripped, replacement]).take(ids)
        )
        return (
            TextBuffer(pieces.data, pieces.offsets[offsets])
            .to_arrow()
            .cast(pa.large_string())
        )

    def _stray_bytes(
        self, ids: np.ndarray, positions: np.ndarray, offsets: np.ndarray
    ) -> list[int]:
        """Return the ``positions`` whose byte tokens are not part of a valid UTF-8 sequence."""
        values = TextBuffer.of(self.surfaces.take(ids[positions])).codes
        positions = positions[values >= 0x80]
        values = values[values >= 0x80]
        run_ids = (
            positions
            - np.arange(len(positions))
            + np.searchsorted(offsets, positions, "right")
        )
        invalid_positions = []
        for _, run in groupby(
            zip(run_ids.tolist(), positions.tolist(), values), lambda token: token[0]
        ):
            _, (position, *_), run_values = zip(*run)
            for character in bytes(run_values).decode(errors="surrogateescape"):
                if re.match("[\udc80-\udcff]", character):
                    invalid_positions.append(position)
                position += len(character.encode(errors="surrogateescape"))
        return invalid_positions

    def _encode_words(self, words: pa.Array) -> pa.Array:
        code_points = np.frombuffer(
            TextBuffer.of(words).data.decode().encode("utf-32-le"), np.uint32
        )
        char_idx = self.characters.get_indexer(code_points.astype(np.int64))
        symbols = np.where(
            char_idx >= 0, self.character_ids[char_idx], code_points + len(self.kinds)
        )
        offsets = lengths_to_offsets(
            pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        )

        # Also split words between any two characters that are never adjacent within a piece.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self.neighbours.get_indexer(symbols[:-1] << 32 | symbols[1:]) < 0
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        lengths = np.diff(bounds)
        segment_ids = lengths_to_segment_ids(lengths)
        is_long = lengths > MAX_VECTORIZED_LENGTH

        # Each output symbol is stored at the position of its first character.
        output = np.full(len(symbols), -1)
        positions = np.flatnonzero(~is_long[segment_ids])
        self._merge_in_rounds(
            symbols[positions], segment_ids[positions], positions, output
        )
        for start, end in zip(bounds[:-1][is_long], bounds[1:][is_long]):
            output[start:end] = self._merge_by_heap(symbols[start:end].tolist())
        positions = np.flatnonzero(output >= 0)
        return self._with_byte_fallback(
            output[positions], np.searchsorted(positions, offsets)
        )

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        word_ids: np.ndarray,
        positions: np.ndarray,
        output: np.ndarray,
    ) -> None:
        ranks, merged = self._pairs_at(np.arange(len(symbols)), symbols, word_ids)
        while len(symbols):
            starts = np.flatnonzero(run_start_mask(word_ids))
            # With the position in the low bits, the minimum is the leftmost best-ranked pair.
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            active = best >> 32 < _NO_PAIR
            keep = np.repeat(active, np.diff(starts, append=len(symbols)))
            output[positions[~keep]] = symbols[~keep]

            merge_idx = best[active] & 0xFFFFFFFF
            symbols[merge_idx] = merged[merge_idx]
            keep[merge_idx + 1] = False
            keep = np.flatnonzero(keep)
            symbols = symbols[keep]
            word_ids = word_ids[keep]
            positions = positions[keep]
            ranks = ranks[keep]
            merged = merged[keep]
            merge_idx = np.searchsorted(keep, merge_idx)
            changed = np.concatenate([merge_idx, np.maximum(merge_idx - 1, 0)])
            ranks[changed], merged[changed] = self._pairs_at(changed, symbols, word_ids)

    def _pairs_at(
        self, left: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the rank and merged symbol of the pair starting at each position in ``left``."""
        right = np.minimum(left + 1, len(symbols) - 1)
        pair_idx = self.pairs.get_indexer(symbols[left] << 32 | symbols[right])
        found = (pair_idx >= 0) & (word_ids[left] == word_ids[right]) & (left < right)
        return (
            np.where(found, self.pair_ranks[pair_idx], _NO_PAIR),
            self.pair_ids[pair_idx],
        )

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one long word in O(n log n). Merged-away symbols are set to -1."""
        size, heap = len(symbols), []
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))

        def push_pair(left: int) -> None:
            if left >= 0 and next_idx[left] < size:
                pair = symbols[left] << 32 | symbols[next_idx[left]]
                if pair in self.pairs:
                    pair_idx = self.pairs.get_loc(pair)
                    heapq.heappush(
                        heap, (int(self.pair_ranks[pair_idx]), left, pair, pair_idx)
                    )

        for left in range(size):
            push_pair(left)
        while heap:
            _, left, pair, pair_idx = heapq.heappop(heap)
            right = next_idx[left]
            if right < size and symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = int(self.pair_ids[pair_idx]), -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_pair(prev_idx[left])
                push_pair(left)
        return symbols

    def _with_byte_fallback(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Build token id lists, expanding out-of-vocabulary characters into UTF-8 byte tokens."""
        is_oov = symbols >= len(self.kinds)
        code_points = (symbols[is_oov] - len(self.kinds)).astype(np.uint32)
        widths = np.ones(len(symbols), np.int64)
        widths[is_oov] += np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        ids = np.repeat(symbols, widths).astype(np.int32)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[np.repeat(is_oov, widths)] = self.byte_ids[utf8_bytes]
        return list_array(lengths_to_offsets(widths)[offsets], ids)


def _parse_model(data: bytes) -> tuple[list[str], list[float], list[int], str, bytes]:
    """Parse a model file into its pieces, scores, types, dummy prefix and unknown-token text."""
    model = _parse_protobuf_fields(data)
    entries = [_settings(entry) for entry in model[1]]
    trainer = _settings(b"".join(model[2]))
    normalizer = _settings(b"".join(model[3]))
    kinds = [entry.get(3, _NORMAL) for entry in entries]
    requirements = {
        "be a BPE model": trainer.get(3) == 2,
        "have byte fallback": trainer.get(35),
        "put spaces before words": not trainer.get(24) and normalizer.get(5, 1),
        "leave text unnormalised": not normalizer.get(2) and not normalizer.get(4, 1),
        "have no user-defined or unused pieces": {*kinds}
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if unmet := [requirement for requirement, met in requirements.items() if not met]:
        raise ValueError(f"the model must {' and '.join(unmet)}")
    pieces = [entry[1].decode().replace(_SPACE_MARK, " ") for entry in entries]
    scores = [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
    prefix = " " if normalizer.get(3, 1) else ""
    return pieces, scores, kinds, prefix, trainer.get(44, " ⁇ ".encode())


def _settings(message: bytes) -> dict:
    return {
        number: values[-1] for number, values in _parse_protobuf_fields(message).items()
    }


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, position = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[number].append(message[position : position + size])
            position += size
    return fields
