"""Read and write landing folder text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readerbase.operators.frames import aggregate, project
from readerbase.sources.schemas import TIMESTAMP_TYPE, DeliveryMode, Field, Table
from readerbase.sources.scratch import materialize

# An archive of export files, one row per line. A row is identified by file name and line number.
EXPORT_LINES = Table(
    "export_lines",
    DeliveryMode.SNAPSHOT,
    (
        Field("file_name", required=True),
        Field("line_no", "bigint", required=True),
        Field("feed", required=True),
        Field("landed_at", TIMESTAMP_TYPE, required=True),
        Field("line_text", required=True),
    ),
)

LINES_PER_CHUNK = 500_000

# A line's source comes from file metadata or, for archived chunks, the `piece` partition value.
_FILE_METADATA_EXPRS = {
    "first_line": "1L",
    "landed_at": f"convert_timezone('UTC', CAST(_metadata.file_modification_time AS {TIMESTAMP_TYPE}))",
    "file_name": "_metadata.file_name",
}
_CHUNK_METADATA_EXPRS = {
    "first_line": "bigint(split(piece, '_', 3)[0])",
    "landed_at": f"CAST(split(piece, '_', 3)[1] AS {TIMESTAMP_TYPE})",
    "file_name": "url_decode(split(piece, '_', 3)[2])",
}


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return ``file_name``, 1-based ``line_no``, ``landed_at`` and ``line_text`` for each line.

    Large files are read by multiple tasks. Each task numbers the lines in its own split, and the
    numbers are then offset by the line counts of the file's preceding splits.
    """
    text_df = spark.read.text(landing_dir)
    lines_df = materialize(
        project(
            text_df,
            line_text="value",
            path="_metadata.file_path",
            split_start="_metadata.file_block_start",
            row_id="monotonically_increasing_id()",
            **(
                _CHUNK_METADATA_EXPRS
                if "piece" in text_df.columns
                else _FILE_METADATA_EXPRS
            ),
        )
    )
    splits_df = aggregate(
        lines_df, "path", "split_start", first_id="min(row_id)", size="count(*)"
    )
    lines_before = "sum(size) OVER (PARTITION BY path ORDER BY split_start) - size"
    offsets_df = project(
        splits_df, "path", "split_start", shift=f"{lines_before} - first_id"
    )
    return lines_df.join(offsets_df, ["path", "split_start"]).selectExpr(
        "file_name", "first_line + row_id + shift AS line_no", "landed_at", "line_text"
    )


def write_archive_to_landing(df: DataFrame, landing_dir: str) -> None:
    """Write archived lines to a new landing folder as text files, to be loaded like any export.

    Each file is split into chunks of consecutive lines so that no single task writes a huge file.
    A chunk's partition folder name encodes its first line number, landing time and file name.
    """
    chunk = f"file_name, landed_at, line_no DIV {LINES_PER_CHUNK}"
    adjacent = (
        f"lag(line_no) OVER (PARTITION BY {chunk} ORDER BY line_no) = line_no - 1"
    )
    first_line = (
        f"max(if(follows, NULL, line_no)) OVER (PARTITION BY {chunk} ORDER BY line_no)"
    )
    name = f"{first_line}, string(landed_at), url_encode(file_name)"
    chunks_df = project(
        project(df, "*", follows=adjacent), "*", piece=f"concat_ws('_', {name})"
    )
    sorted_df = chunks_df.sortWithinPartitions("piece", "line_no").selectExpr(
        "piece", "line_text"
    )
    sorted_df.write.partitionBy("piece").text(landing_dir)
