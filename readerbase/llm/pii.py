"""PII detection and redaction using exact patterns plus a character-level tagger.

The tagger is fitted once on a bounded sample. Inference then runs on the executors over every
character of every document, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readerbase.llm.pii_examples import generate_synthetic_examples
from readerbase.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from readerbase.llm.tagger import Tagger, train
from readerbase.llm.texts import TextBuffer, add_computed_columns
from readerbase.operators.frames import project

EXCERPT_LENGTH = 300
# Each character's tag is stored in one byte, with zero reserved for non-PII.
MAX_KINDS = 255

_SPANS_DDL = (
    "spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Tagger training settings. ``examples`` caps the rows sampled, regardless of table size."""

    examples: int = 2_000
    hidden: int = 16
    steps: int = 1_000
    seed: int = 42


class PiiModel(NamedTuple):
    """A fitted ``tagger`` and the PII ``kinds`` that its tags map to, starting from tag 1."""

    kinds: tuple[str, ...]
    tagger: Tagger


def fit_tagger(
    labelled_df: DataFrame, training: TrainingConfig = TrainingConfig()
) -> PiiModel:
    """Fit a tagger on rows with a ``text`` and its labelled ``spans`` of (kind, start, end).

    Kinds are taken from the labels, so custom ones such as names or addresses are supported. Null
    texts and spans with a null field are skipped. Raises ValueError if there is no text or there
    are more than ``MAX_KINDS`` kinds.
    """
    examples = []
    for row in _sample_rows(labelled_df.select("text", "spans"), training):
        spans = (
            Span(span.kind, span.start, span.end) for span in row.spans or [] if span
        )
        examples.append((row.text, [span for span in spans if None not in span]))
    return _fit_model(examples, training)


def fit_tagger_without_labels(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> PiiModel:
    """Fit a tagger on pattern-labelled excerpts of ``docs`` with synthetic values injected."""
    start = f"CAST(pmod(xxhash64(text), greatest(length(text) - {EXCERPT_LENGTH}, 1)) AS int) + 1"
    excerpts_df = project(docs, text=f"substring(text, {start}, {EXCERPT_LENGTH})")
    sample = [row.text for row in _sample_rows(excerpts_df, training)]
    return _fit_model(
        [*generate_synthetic_examples(sample, training.examples, training.seed)],
        training,
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``spans`` of (kind, start, end, by_pattern) in code points, ordered by kind and start.

    All pattern matches are kept, even where kinds overlap, and tagger spans that do not overlap
    them are added. Pattern kinds sort first. A null or empty text has no spans.
    """
    return add_computed_columns(docs, partial(_detect_spans, model), _SPANS_DDL, "text")


def redact(found: DataFrame) -> DataFrame:
    """Replace the ``spans`` in ``text`` with placeholders like ``[EMAIL]``. Null text stays null."""
    return add_computed_columns(found, _redact_batch, "text string", "text", "spans")


def find_and_redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Equivalent to ``find_pii`` followed by ``redact``, using one Python worker instead of two."""

    def detect_and_redact(texts: pa.Array) -> dict[str, pa.Array | list]:
        detected = _detect_spans(model, texts)
        return detected | _redact_batch(texts, detected["spans"])

    return add_computed_columns(
        docs, detect_and_redact, f"text string, {_SPANS_DDL}", "text"
    )


def _sample_rows(df: DataFrame, training: TrainingConfig) -> list:
    """Collect the distinct rows with the smallest hashes, prefiltered to about 2x the sample size."""
    non_null_df = df.filter("text IS NOT NULL")
    hash_expr = f"pmod(xxhash64({training.seed}, text), {2**53})"
    threshold = 2**53 * 2 * training.examples // max(df.count(), 2 * training.examples)
    candidates_df = non_null_df.filter(f"{hash_expr} < {threshold}").distinct()
    return candidates_df.orderBy(expr(hash_expr)).limit(training.examples).collect()


def _fit_model(
    examples: Sequence[tuple[str, Sequence[Span]]], training: TrainingConfig
) -> PiiModel:
    labelled_kinds = {span.kind for _, spans in examples for span in spans}
    kinds = (*PATTERN_KINDS, *sorted(labelled_kinds - {*PATTERN_KINDS}))
    if len(kinds) > MAX_KINDS:
        raise ValueError(
            f"a tagger tells at most {MAX_KINDS} kinds apart, not {len(kinds)}"
        )
    texts, tags = [], [np.zeros(0, np.uint8)]
    for text, spans in examples:
        texts.append(text)
        tags.append(np.zeros(len(text), np.uint8))
        for kind, start, end in spans:
            tags[-1][start:end] = kinds.index(kind) + 1
    hyperparams = len(kinds) + 1, training.hidden, training.steps
    return PiiModel(
        kinds, train(texts, np.concatenate(tags), *hyperparams, training.seed)
    )


def _detect_spans(model: PiiModel, column: pa.Array) -> dict[str, pa.Array]:
    (kinds, tagger), texts = model, column.fill_null("").to_pylist()
    # Every pattern requires a digit or an at sign, so skip matching on texts with neither.
    encoded = TextBuffer.of(column)
    trigger_counts = encoded.tally(encoded.among(b"0123456789@"))
    spans_by_row = [
        [(*span, True) for span in find_pattern_spans(text)] if trigger_count else []
        for text, trigger_count in zip(texts, trigger_counts)
    ]
    span_masks = [bytearray(len(text)) for text in texts]
    for mask, spans in zip(span_masks, spans_by_row):
        for _, start, end, _ in spans:
            mask[start:end] = b"\1" * (end - start)
    for row, tag, start, end in tagger.spans(
        texts, np.frombuffer(b"".join(span_masks), bool)
    ):
        if any(span_masks[row][start:end]):
            continue
        start, end = _align_to_tokens(texts[row], span_masks[row], start, end)
        span_masks[row][start:end] = b"\1" * (end - start)
        if start < end:
            spans_by_row[row].append((kinds[tag - 1], start, end, False))
    for spans in spans_by_row:
        spans.sort(key=lambda span: (kinds.index(span[0]), span[1]))
    return {"spans": pa.array(spans_by_row, pa.list_(_SPAN_TYPE))}


def _align_to_tokens(
    text: str, span_mask: bytearray, start: int, end: int
) -> tuple[int, int]:
    """Trim a span's surrounding punctuation, then extend it to token boundaries."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    while (
        0 < start < end
        and text[start - 1 : start + 1].isalnum()
        and not span_mask[start - 1]
    ):
        start -= 1
    while start < end < len(text) and text[end].isalnum() and not span_mask[end]:
        end += 1
    return start, end


def _redact_batch(texts: pa.Array, spans: pa.Array) -> dict[str, list[str | None]]:
    return {"text": [*map(_redact_text, texts.to_pylist(), spans.to_pylist())]}


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
