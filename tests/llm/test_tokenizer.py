"""Tests for encoding and decoding, using the sentencepiece library as the reference."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from readerbase.llm import queries, tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_rows,
    sha256,
    add_conflicting_columns,
)
from tests.support import collect_by_key, values

FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    "the",
    "ing",
    "aaa",
    "<s>",
    "<0x41>",
    "é",
    "语",
    "𝔘",
]
texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
    "".join
)
tokens = st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], tokenizer.DEFAULT_MODEL)


@pytest.fixture(scope="module")
def model(model_file):
    return tokenizer.PieceModel.load(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


@given(batch=st.lists(texts, min_size=1, max_size=20))
@settings(deadline=None, database=None, derandomize=True, max_examples=60)
def test_encode_matches_sentencepiece(model, library, batch):
    assert model.encode(pa.array(batch)).to_pylist() == library.encode(batch)


@given(batch=st.lists(st.lists(tokens, max_size=8), min_size=1, max_size=20))
@settings(deadline=None, database=None, derandomize=True, max_examples=60)
def test_decode_matches_sentencepiece(model, library, batch):
    decoded = model.decode(pa.array(batch, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in batch]


@pytest.mark.parametrize("unit", [" ", "a", "the", "=-"])
def test_encodes_words_around_max_vectorized_length(model, library, unit):
    limit = tokenizer.MAX_VECTORIZED_LENGTH
    batch = [
        (unit * 20_000)[:length] for length in (*range(limit - 2, limit + 2), 20_000)
    ]
    assert model.encode(pa.array(batch)).to_pylist() == library.encode(batch)


def test_handles_edge_cases_and_conflicting_columns(spark, model, library):
    rows = [*EDGE_CASE_TEXTS, prose(1, 60_000), prose(1, 60_000)]
    docs = add_conflicting_columns(documents(spark, rows), "ids", "decoded")
    result = collect_by_key(
        tokenizer.decode(tokenizer.encode(docs, model), model), "doc_id"
    )
    for doc_id, text in enumerate(rows):
        ids = library.encode(text or "")
        assert result[doc_id][1:] == (text, "mine", ids, library.decode(ids))
    assert tokenizer.encode(documents(spark, []), model).collect() == []


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(model):
    id_lists = pa.array([None, [None, 264]], pa.list_(pa.int32()))
    assert model.decode(id_lists).to_pylist() == ["", "a"]
    with pytest.raises(ValueError, match="between 0 and 31999"):
        model.decode(pa.array([[32_000]], pa.list_(pa.int32())))


def test_load_rejects_non_bpe_model(model_file, tmp_path):
    # The last value of a protobuf field wins, so the appended bytes set the model type to unigram.
    (tmp_path / "other.model").write_bytes(
        model_file.read_bytes() + bytes([0x12, 2, 0x18, 1])
    )
    with pytest.raises(ValueError, match="be a BPE model"):
        tokenizer.PieceModel.load(tmp_path / "other.model")


def test_query_returns_hashes_of_ids_and_decoded_texts(spark, data_dir, library):
    expected = []
    for row in read_rows(data_dir, "documents"):
        ids = library.encode(row["text"])
        digests = sha256(",".join(map(str, ids))), sha256(library.decode(ids))
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(values(queries.sentencepiece_round_trip(spark, data_dir))) == sorted(
        expected
    )
