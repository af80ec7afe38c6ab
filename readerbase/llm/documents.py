"""Document keys, and helpers for joining intermediate results back to documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, to_json

from readerbase.llm.texts import temp_column_name
from readerbase.operators.frames import aggregate, assign, project

NULL_ID = 2**63 - 1
# The text hash distinguishes documents with duplicate or null ids. Rows that match on both fields
# are treated as the same document.
DOC_KEY = {
    "id": f"if(doc_id IS NULL, {NULL_ID}, coalesce(try_cast(doc_id AS bigint), xxhash64(doc_id)))",
    "text_hash": "xxhash64(text)",
}


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the ``DOC_KEY`` columns."""
    return project(docs, "text", **DOC_KEY)


def total_text_bytes(docs: DataFrame) -> int:
    return aggregate(docs, size="sum(octet_length(text))").first().size or 0


def join_on_doc_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join the non-key columns of ``results``, which must be unique on ``DOC_KEY``."""
    temp_names = {name: temp_column_name() for name in results.columns}
    join_keys = {temp_names[name]: expr for name, expr in DOC_KEY.items()}
    joined = assign(docs, **join_keys).join(
        results.withColumnsRenamed(temp_names), list(join_keys), "left"
    )
    new_columns = {
        name: col(temp_names[name]) for name in results.columns if name not in DOC_KEY
    }
    return joined.withColumns(new_columns).drop(*temp_names.values())


def pick(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``DOC_KEY`` in ``selected_keys``.

    Among rows with the same key, keep the one whose other columns sort first as JSON.
    """
    keyed = project(docs, row="struct(*)", **DOC_KEY)
    matching = keyed.join(selected_keys.select(*DOC_KEY), list(DOC_KEY), "left_semi")
    first_row = min_by("row", to_json(col("row").dropFields("text")))
    return matching.groupBy(*DOC_KEY).agg(first_row.alias("row")).select("row.*")
