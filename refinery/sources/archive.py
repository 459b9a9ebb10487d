"""Restore source files for ingestion from the line archive table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from refinery import files
from refinery.model import EXTRACTS, Extract

LINES_PER_CHUNK = 1_000_000


def restore_extracts(
    archive_df: DataFrame,
    output_dir: str,
    extracts: Sequence[Extract] = EXTRACTS,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Write the archived files for `extracts` under `output_dir`, where they must not already exist.

    Each output path includes the file ID. Files with more than `lines_per_piece` lines are split into
    consecutive chunks so that no single task has to write a whole large file.
    """
    spark = archive_df.sparkSession
    paths = [extract.path for extract in extracts]
    partition_columns = ["extract", "file_id", "first_line"]
    staging_dir = f"{files.make_temporary_folder(spark, output_dir, '_restore')}/lines"
    (
        archive_df.filter(col("source_path").isin(paths))
        .withColumn("extract", array_position(lit(paths), col("source_path")))
        .withColumn("first_line", expr(f"line_no - (line_no - 1) % {lines_per_piece}"))
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, "line_text")
        .write.partitionBy(*partition_columns)
        .text(staging_dir, lineSep="\n")
    )
    for extract_index, path in enumerate(paths, start=1):
        if files.exists(spark, f"{staging_dir}/extract={extract_index}"):
            files.move(
                spark, f"{staging_dir}/extract={extract_index}", f"{output_dir}/{path}"
            )
