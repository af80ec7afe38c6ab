"""End-to-end tests for the five pipeline stages, using synthetic documents with known defects."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from readerbase.llm import pii, tokenizer
from tests.llm.corpus import (
    documents,
    replace_random_words,
    prose,
    add_conflicting_columns,
)
from tests.support import values

CLEAN_TEXTS = [prose(seed, 200) for seed in range(3)]
PII_TEXT = f"{prose(3, 50)} ann@mail.example {prose(4, 50)}"
SAMPLE_TEXTS = [
    *CLEAN_TEXTS,
    PII_TEXT,
    None,
    "too short",
    CLEAN_TEXTS[0],
    replace_random_words(CLEAN_TEXTS[1], 1, 2),
    f"{prose(5, 50)} {prose(99, 12)}",
]


@pytest.fixture(autouse=True)
def brief_training(monkeypatch):
    fit = partial(pii.fit_tagger_without_labels, training=pii.TrainingConfig(steps=30))
    monkeypatch.setattr(pii, "fit_tagger_without_labels", fit)


def tables(spark, input_dir, rows):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs = add_conflicting_columns(docs, "kept", "spans", "original", "contaminated")
    docs.write.parquet(f"{input_dir}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(1, prose(99, 30))], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_removes_expected_defects_and_preserves_schema(spark, tmp_path):
    input_dir = tables(spark, tmp_path, [*SAMPLE_TEXTS, (2, CLEAN_TEXTS[2])])
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    ids_per_stage = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, input_dir).write.parquet(f"{input_dir}/{name}")
        docs = spark.read.parquet(f"{input_dir}/{name}")
        assert docs.dtypes == input_dtypes
        ids_per_stage.append(values(docs, "doc_id"))
    assert ids_per_stage == [
        [0, 1, 2, 2, 3, 6, 7, 8],
        [0, 1, 2, 3, 8],
        [0, 1, 2, 3],
        [0, 1, 2, 3],
    ]
    texts = [*CLEAN_TEXTS, PII_TEXT.replace("ann@mail.example", "[EMAIL]")]
    assert values(docs) == [
        (n, text, len(text), *["mine"] * 5) for n, text in enumerate(texts)
    ]

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    decoded_df = tokenizer.decode(
        corpus_pipeline.run(spark, input_dir), tokenizer.PieceModel.load()
    )
    assert values(decoded_df, "doc_id", "decoded") == [*enumerate(texts)]
    leftover_files = [
        file
        for path in set(checkpoint_dir.iterdir()) - existing_paths
        for file in path.glob("*.parquet")
    ]
    assert leftover_files and not any(
        "text" in pq.read_schema(file).names for file in leftover_files
    )


def test_deduplication_breaks_ties_on_remaining_columns(spark):
    rows = [("a-1", CLEAN_TEXTS[0], source) for source in ("web", "books", "news")]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    assert values(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == [rows[1]]


def test_downstream_stages_preserve_null_empty_long_and_duplicate_rows(spark, tmp_path):
    rows = [
        (0, None),
        (1, ""),
        (2, prose(7, 40_000)),
        *[(3, CLEAN_TEXTS[0])] * 2,
        (None, CLEAN_TEXTS[1]),
    ]
    input_dir = tables(spark, tmp_path, [])
    docs = add_conflicting_columns(documents(spark, rows), "ids", "n_tokens")
    for stage in (
        corpus_pipeline.drop_contaminated,
        corpus_pipeline.mask_personal_data,
    ):
        assert values(stage(spark, docs, input_dir)) == values(docs)
    tokens_df = corpus_pipeline.tokenize(spark, docs, input_dir)
    assert all(len(ids) == count for ids, count in values(tokens_df, "ids", "n_tokens"))
    decoded_df = tokenizer.decode(tokens_df, tokenizer.PieceModel.load())
    assert values(decoded_df, "doc_id", "decoded") == [
        (doc_id, text or "") for doc_id, text in rows
    ]


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [])).collect() == []
