"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random
from itertools import product

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from readerbase.llm.queries import get_reference_sql
from tests.support import assert_same_rows

WORDS = [
    "".join(parts)
    for parts in product(("ka", "lo", "mi", "né", "su", "Tra", "ß"), repeat=4)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r",
    "x",
    "Éé 😀 \0 ▁ \ufffd\xa0z",
    "a" * 1500,
    "ab " * 500,
]


def prose(seed, words):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def replace_random_words(text, seed, num_edits):
    """Return the text with random words substituted at `num_edits` positions."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text) pairs, or from texts, using their index as the id."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids, texts = zip(*pairs) if pairs else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def add_conflicting_columns(docs, *names):
    """Add columns whose names collide with an operator's own columns or need quoting."""
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in ("a.b", *names)))


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def assert_matches_sql(result, query_name, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(get_reference_sql(query_name))
        assert result.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(
            result.select(*expected.columns).collect(), expected.fetchall()
        )
