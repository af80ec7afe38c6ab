"""Learn the lexicon for the ``abusive`` quality rule from labelled documents.

A fixed list covers only one language. Treating words that are frequent in toxic documents and rare
elsewhere as insults extends the rule to any language that the labels cover.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from readerbase.llm.arrays import run_start_mask
from readerbase.llm.exchange import Batches
from readerbase.llm.quality import normalize_words
from readerbase.llm.texts import TextBuffer, Words, slice_batches
from readerbase.operators.frames import aggregate, project
from readerbase.sources.scratch import ScratchSpace

# Five-word shingle hashes and their bottom-k sketch (k = 8). Texts that share most of their
# shingles almost certainly share at least one hash in the sketch.
_SHINGLE_HASHES_SQL = "transform(sequence(1, greatest(size(words) - 4, 1)), i -> xxhash64(slice(words, i, 5)))"
_SKETCH_SQL = f"slice(sort_array(array_distinct({_SHINGLE_HASHES_SQL})), 1, 8)"


@dataclass(frozen=True)
class LexiconConfig:
    """Thresholds and size limits for learning the lexicon.

    A word is an insult if it occurs in at least ``min_docs`` toxic documents and at least
    ``min_share`` of the documents containing it are toxic. At most ``max_labels`` ids are sampled
    by hash, which bounds the broadcast size. Finding more than ``max_words`` insults raises an
    error instead of truncating the result.
    """

    min_docs: int = 4
    min_share: float = 0.85
    max_labels: int = 20_000
    max_words: int = 10_000


def learn_insults(
    docs: DataFrame, labels_df: DataFrame, config: LexiconConfig = LexiconConfig()
) -> frozenset[str]:
    """Return the lowercase words that indicate toxic ``docs``, per ``labels_df`` (doc_id, toxic 0/1).

    Exact and near duplicates of a toxic text count once; otherwise all its rare words would be
    classified as insults. An id with conflicting labels is treated as toxic. Null ids, labels and
    texts are ignored, and the result is empty if no examples remain.
    """
    valid_labels_df = labels_df.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels_df = aggregate(valid_labels_df, "doc_id", toxic="max(boolean(toxic))")
    sampled_labels_df = doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_labels
    )
    with ScratchSpace() as scratch:
        sample_df = scratch.keep(
            docs.select("doc_id", "text").join(broadcast(sampled_labels_df), "doc_id")
        )
        examples_df = _deduplicate_examples(sample_df.filter("toxic")).unionByName(
            sample_df.filter("NOT toxic")
        )
        counts_df = examples_df.mapInArrow(
            _count_document_frequencies, "word string, n_docs bigint, n_toxic bigint"
        )
        insults_df = aggregate(
            counts_df, "word", n_docs="sum(n_docs)", n_toxic="sum(n_toxic)"
        ).filter(f"n_toxic >= greatest({config.min_docs}, {config.min_share} * n_docs)")
        word_rows = insults_df.filter("word <> ''").take(config.max_words + 1)
    if len(word_rows) > config.max_words:
        raise ValueError(
            f"the labels mark over {config.max_words} words; raise max_words"
        )
    return frozenset(row.word for row in word_rows)


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Keep one example per id, dropping those that share a sketch hash with a smaller id."""
    unique_df = aggregate(examples_df, "doc_id", "toxic", text="max(text)")
    words_df = project(examples_df, "doc_id", words=r"split(text, r'\s+')")
    shingles_df = project(
        words_df, "doc_id", passage=f"explode({_SKETCH_SQL})"
    ).distinct()
    first_ids_df = project(
        shingles_df, "doc_id", first_id="min(doc_id) OVER (PARTITION BY passage)"
    )
    return unique_df.join(
        first_ids_df.filter("first_id < doc_id"), "doc_id", "left_anti"
    )


def _count_document_frequencies(batches: Batches) -> Batches:
    """Yield each word's total and toxic document frequency for every batch slice."""
    for batch in slice_batches(batches):
        words = Words.of(TextBuffer.of(batch["text"]))
        normalized = (
            normalize_words(words.vocabulary).cast(pa.string()).dictionary_encode()
        )
        doc_word_keys = np.sort(
            words.owners << 32 | normalized.indices.to_numpy()[words.ids]
        )
        doc_indices, word_ids = np.divmod(
            doc_word_keys[run_start_mask(doc_word_keys)], 1 << 32
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
        counts = [
            np.bincount(ids, minlength=len(normalized.dictionary))
            for ids in (word_ids, word_ids[is_toxic])
        ]
        yield pa.record_batch(
            [normalized.dictionary, *counts], ["word", "n_docs", "n_toxic"]
        )
