"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a Spark session, the previous stage's output and the directory of the input tables.
All stages except the last preserve the input schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size, struct

from readerbase.llm import decontamination, jaccard, pii, quality, tokenizer
from readerbase.llm.exchange import settle
from readerbase.llm.queries import load_insults, read_table
from readerbase.sources.scratch import ScratchSpace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the current quality policy. Null and empty texts are dropped."""
    metrics_df = quality.compute_quality_metrics(
        _pack_original_row(docs), load_insults(spark, sf_dir)
    )
    return quality.apply_policy(metrics_df).filter("kept").select("original.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Rows with the same id and text count as one document; the other columns break the tie.
    """
    return jaccard.keep_one_per_component(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, regardless of position or text length.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.find_contamination(
        _pack_original_row(docs), benchmark_df
    )
    return flagged_df.filter("NOT contaminated").select("original.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars`` to match.

    All rows are kept, including duplicates. Texts are scanned in full; null and empty texts are
    unchanged.
    """
    redacted_df = pii.find_and_redact(
        _pack_original_row(docs), pii.fit_tagger_without_labels(docs)
    )
    masked_row = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        text_length = expr("if(text <=> original.text, original.n_chars, length(text))")
        masked_row = masked_row.withField("n_chars", text_length)
    return redacted_df.select(masked_row.alias("masked")).select("masked.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its token ``ids`` and their count, ``n_tokens``.

    Returns one row per input row, with no ids for null or empty text. Existing columns with those
    names are overwritten.
    """
    encoded_df = tokenizer.encode(docs, tokenizer.PieceModel.load())
    return encoded_df.drop("text").withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet to the shared directory.

    Intermediate outputs are deleted, so no unmasked copy of the texts remains after the run.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchSpace() as scratch:
        for _, stage in intermediate_stages:
            docs = settle(stage(spark, docs, sf_dir), scratch)
        return settle(final_stage(spark, docs, sf_dir))


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Select the text plus the full row as a struct, so operators cannot overwrite its columns."""
    return docs.select("text", struct("*").alias("original"))
