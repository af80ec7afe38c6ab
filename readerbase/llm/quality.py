"""Document quality rules, evaluated into per-document metrics and a failure bitmask.

``compute_quality_metrics`` scans the texts once. Policies are versioned masks over the failure
bits, so stored metrics are enough to apply any policy or measure each rule's impact without
rereading the texts. The rules follow the heuristics of Rae et al. (2021) and Raffel et al. (2020).
"""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from readerbase.functions.literals import literal
from readerbase.llm.arrays import merge_spans, repeated, run_start_mask
from readerbase.llm.texts import (
    WHITESPACE,
    TextBuffer,
    Words,
    add_computed_columns,
    mix_hashes,
)
from readerbase.operators.frames import aggregate, assign, project

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
# Common English insults. ``lexicon.learn_insults`` learns those of other languages from labels.
INSULTS = frozenset(
    "asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag slut stupid trash whore worthless".split()
)
MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_dup_line_words",
    "n_letter_words",
    "n_upper_words",
    "n_insults",
    "n_broken_words",
)
# Failure condition per rule. Append only: a rule's position is its bit in stored ``failure_bits``.
RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_line_words > 30 * n_words",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "abusive": "n_insults >= 2 AND 1000 * n_insults > 5 * n_words",
    "broken_encoding": "100 * n_broken_words > 5 * n_words",
}

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    @property
    def bits(self) -> dict[str, int]:
        return {rule: 1 << bit for bit, rule in enumerate(RULES) if rule in self.rules}

    @property
    def mask(self) -> int:
        return sum(self.bits.values())

    @property
    def passes(self) -> str:
        """The SQL predicate that is true for metrics rows that pass this policy."""
        return f"(failure_bits & {self.mask}) = 0"


BASE_POLICY = Policy("v1", ("too_short", "repeated_phrases"))
SHAPE_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "many_symbols",
        "repeated_lines",
        "few_letters",
    ),
)
CURRENT_POLICY = Policy(
    "v3", (*SHAPE_POLICY.rules, "shouting", "abusive", "broken_encoding")
)
POLICIES = (BASE_POLICY, SHAPE_POLICY, CURRENT_POLICY)


def compute_quality_metrics(
    docs: DataFrame, insults: Collection[str] = INSULTS
) -> DataFrame:
    """Add the ``MEASUREMENTS`` and ``failure_bits`` for each full ``text``, without a shuffle.

    Words are split on ASCII whitespace, and lines without words are ignored. A word is repeated if
    it is part of a five-word window that occurs more than once in the text. A null or empty text
    has all-zero metrics and fails only ``too_short``.
    """
    ddl = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    metrics_df = add_computed_columns(
        docs, partial(_measure_texts, insults=sorted(insults)), ddl, "text"
    )
    bit_exprs = (
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    return assign(metrics_df, failure_bits=" | ".join(bit_exprs))


def apply_policy(metrics_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add a ``kept`` flag and the ``policy`` version used to compute it."""
    return assign(metrics_df, kept=policy.passes, policy=literal(policy.version))


def compute_ablations(
    metrics_df: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count the documents that fail it and those that fail only it.

    The input is pre-aggregated to one row per ``failure_bits`` value. Empty input gives no rows.
    """
    bitmask_counts_df = aggregate(
        metrics_df, "failure_bits", docs="count(*)", words="sum(n_words)"
    )
    policy_rules_sql = ", ".join(
        f"({literal(policy.version)}, {policy.mask}L, {literal(rule)}, {bit}L)"
        for policy in policies
        for rule, bit in policy.bits.items()
    )
    return aggregate(
        project(
            bitmask_counts_df,
            "*",
            f"inline(array({policy_rules_sql})) AS (policy, mask, rule, bit)",
        ),
        "policy",
        "rule",
        n_docs="sum(docs)",
        n_kept="sum(if((failure_bits & mask) = 0, docs, 0))",
        n_failed="sum(if((failure_bits & bit) <> 0, docs, 0))",
        n_regained="sum(if((failure_bits & mask) = bit, docs, 0))",
        words_regained="sum(if((failure_bits & mask) = bit, words, 0))",
    )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding punctuation for lookup in the insult lexicon."""
    return pc.utf8_lower(
        pc.ascii_trim(words.cast(pa.large_string()), string.punctuation)
    )


def _measure_texts(column: pa.Array, insults: list[str]) -> dict[str, np.ndarray]:
    texts = TextBuffer.of(column)
    words = Words.of(texts)
    vocabulary = words.vocabulary.cast(pa.large_string())
    normalized = normalize_words(vocabulary)

    def count_matching_words(vocab_mask: pa.Array) -> np.ndarray:
        positions = np.flatnonzero(
            vocab_mask.to_numpy(zero_copy_only=False).take(words.ids)
        )
        return np.diff(np.searchsorted(positions, words.offsets))

    has_no_letters = pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
    excluded_byte_counts = texts.tally(texts.among(WHITESPACE + _CONTINUATION_BYTES))
    return {
        "n_words": words.counts,
        "word_chars": np.diff(texts.offsets) - excluded_byte_counts,
        "n_symbols": texts.tally(texts.among(SYMBOLS)),
        "n_repeat_words": _count_repeated_words(words),
        "n_letter_words": words.counts - count_matching_words(has_no_letters),
        "n_upper_words": count_matching_words(pc.utf8_is_upper(vocabulary)),
        "n_insults": count_matching_words(
            pc.is_in(normalized, pa.array(insults, pa.large_string()))
        ),
        "n_broken_words": count_matching_words(pc.match_substring(vocabulary, "�")),
        **_compute_line_stats(texts, words),
    }


def _compute_line_stats(texts: TextBuffer, words: Words) -> dict[str, np.ndarray]:
    lines = Words.of(texts, b"\n")
    lengths = np.searchsorted(words.starts, lines.ends) - np.searchsorted(
        words.starts, lines.starts
    )
    doc_indices = lines.owners[lengths > 0]
    line_ids = lines.ids[lengths > 0]
    lengths = lengths[lengths > 0]
    order = np.argsort(doc_indices << 32 | line_ids)
    duplicates = order[~run_start_mask(doc_indices[order], line_ids[order])]
    return {
        "n_lines": np.bincount(doc_indices, minlength=texts.size),
        "n_dup_lines": np.bincount(doc_indices[duplicates], minlength=texts.size),
        "n_dup_line_words": np.bincount(
            doc_indices[duplicates], lengths[duplicates], texts.size
        ),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, is_full_window = words.window_hashes(REPEAT_WINDOW)
    doc_indices = words.owners
    positions = np.flatnonzero(is_full_window)
    keys = (hashes + mix_hashes(doc_indices.astype(np.uint64)))[positions]
    dup_starts = positions[repeated(keys)]
    span_doc_indices, starts, ends = merge_spans(
        doc_indices[dup_starts], dup_starts, dup_starts + REPEAT_WINDOW
    )
    return np.bincount(span_doc_indices, ends - starts, len(words.counts))
