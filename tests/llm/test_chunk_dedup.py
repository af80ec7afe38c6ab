"""Tests for content-defined chunking and chunk-level deduplication."""

import re
from itertools import pairwise

import pyarrow as pa
import pytest
import xxhash

from readerbase.llm import queries
from readerbase.llm.chunk_dedup import MIN_RUN_BYTES, Chunker, remove_repeated_chunks
from readerbase.llm.texts import TextBuffer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_rows,
    sha256,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key


def split_into_chunks(*texts):
    buffer = TextBuffer.of(pa.array(texts, pa.string()))
    return [buffer.data[start:end] for start, end in pairwise(Chunker().bounds(buffer))]


def reference_chunk_dedup(rows):
    """Compute expected rows by scanning distinct documents in id order, tracking seen chunks."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        duplicate_mask = bytearray()
        deduped = bytearray((text or "").encode())
        for chunk in split_into_chunks(text):
            duplicate_mask += bytes([chunk in seen]) * len(chunk)
            seen.add(chunk)
        runs = [*re.finditer(b"\1{%d,}" % MIN_RUN_BYTES, duplicate_mask)]
        for run in reversed(runs):
            del deduped[run.start() : run.end()]
        results[doc_id, text] = (
            doc_id,
            len(duplicate_mask),
            len(duplicate_mask) - len(deduped),
            len(runs),
            sha256(deduped),
        )
    return [results[row] for row in rows]


def find_texts_with_repeated_ngram(texts, ngram_size=51):
    """Return the indices of the texts that contain a previously seen word n-gram."""
    seen, indices = set(), set()
    for index, words in enumerate(map(str.split, texts)):
        for ngram in zip(*(words[start:] for start in range(ngram_size))):
            if ngram in seen:
                indices.add(index)
            seen.add(ngram)
    return indices


def test_chunk_boundaries_are_local_minima_of_rolling_hash():
    text = prose(1, 600).encode("ascii", "ignore")
    rolling_hash = 0
    hashes = []
    for byte in text:
        rolling_hash = (
            (rolling_hash << 2) + xxhash.xxh32_intdigest(bytes([byte]))
        ) % 2**32
        hashes.append(rolling_hash)
    candidates = range(35, len(text) - 20)
    boundaries = [
        i + 1
        for i in candidates
        if hashes[i] < min(hashes[i - 20 : i] + hashes[i + 1 : i + 21])
    ]
    assert split_into_chunks(text.decode()) == [
        text[a:b] for a, b in pairwise([0, *boundaries, len(text)])
    ]


def test_insertion_changes_only_nearby_chunks():
    text = prose(1, 2000)
    for shifted in (f"!{text}", f"{text[:9000]} some more words {text[9000:]}"):
        assert len(set(split_into_chunks(text)) - set(split_into_chunks(shifted))) <= 3


def test_chunks_are_size_bounded_valid_utf8_and_independent_of_adjacent_texts():
    texts = [
        *EDGE_CASE_TEXTS,
        "😀" * 500,
        f"a{'語' * 500}",
        prose(1, 300),
        prose(2, 300),
    ]
    chunks = split_into_chunks(*texts)
    assert chunks == [chunk for text in texts for chunk in split_into_chunks(text)]
    assert "".join(chunk.decode() for chunk in chunks) == "".join(filter(None, texts))
    assert max(map(len, chunks)) <= Chunker().longest + 3


def test_removes_duplicate_passages_but_keeps_first_occurrences_and_short_phrases(
    spark,
):
    originals = [
        f"{prose(n, 30)} {prose(100 + n, 51)} {prose(200 + n, 30)}" for n in range(40)
    ]
    copies = [
        f"{prose(300 + n, n)} {prose(100 + n, 51)} {prose(400 + n, 9)}"
        for n in range(40)
    ]
    phrases = [
        f"{prose(500 + n, 30)} {prose(0, 8)} {prose(600 + n, 30)}" for n in range(40)
    ]
    result = collect_by_key(
        remove_repeated_chunks(documents(spark, originals + copies + phrases)), "doc_id"
    )
    assert {doc_id for doc_id, row in result.items() if row.kept != row.text} == {
        *range(40, 80)
    }


def test_removes_short_period_repeats_regardless_of_context(spark):
    units = ["und ", "très ", "buy now ", "語語 ", "click here and wait "]
    runs = [
        unit * (52 // len(unit.split()) + 1 + extra)
        for unit in units
        for extra in (0, 0, 1, 5)
    ]
    texts = [
        f"{prose(n, 9 + n)} {run}{prose(100 + n, 9)}"
        for n, run in enumerate([*runs, "", ""])
    ]
    result = collect_by_key(remove_repeated_chunks(documents(spark, texts)), "doc_id")
    shortened_ids = {doc_id for doc_id, row in result.items() if row.n_removed}
    assert shortened_ids == find_texts_with_repeated_ngram(texts) == {*range(len(runs))}
    for n, row in result.items():
        assert row.kept.startswith(prose(n, 9 + n)) and row.kept.endswith(
            prose(100 + n, 9)[8:]
        )


@pytest.mark.parametrize("unit", ["=", "a ", "ab ", "😀"])
def test_periodic_runs_yield_few_chunks_shared_across_run_lengths(unit):
    known_chunks = set(split_into_chunks(f"{prose(1, 9)} {unit * 150} {prose(2, 9)}"))
    for length in range(10_000, 10_025):
        chunks = split_into_chunks(unit * length)
        assert len(chunks) < len(unit.encode()) * length / 20 + 25
        assert set(chunks[1:-1]) <= known_chunks


def test_handles_edge_case_rows_and_skewed_chunks(spark, at_scale):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 40_000),
        *(f"{prose(n, n)} {prose(1, 60)}" for n in range(90)),
    ]
    rows = [
        *enumerate(texts),
        (None, prose(1, 99)),
        (0, prose(-5, 99)),
        *[(99, prose(99, 99))] * 3,
    ]
    docs = add_conflicting_columns(documents(spark, rows), "id", "spans", "kept")
    select_exprs = ("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256)")
    result = remove_repeated_chunks(docs).selectExpr(*select_exprs)
    assert_same_rows(result.collect(), reference_chunk_dedup(rows))
    assert remove_repeated_chunks(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
    assert_same_rows(
        queries.repeated_chunks(spark, data_dir).collect(), reference_chunk_dedup(rows)
    )
