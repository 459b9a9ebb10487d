"""Validate delivered files before loading, using their lines in the line archive format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    create_map,
    isnotnull,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    try_element_at,
    when,
)

from refinery import files
from refinery.model import EXTRACTS, LINE_ARCHIVE, REJECTS
from refinery.operators.filters import filter_without_pushdown
from refinery.session import create_local_df, union_all
from refinery.sources.extracts import (
    ExtractReader,
    validate_lines,
    with_line_numbers,
    strip_trailing_cr,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_extract_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the lines of the extracts under `source`, with the line archive schema plus `source_file`."""
    reader = ExtractReader(spark)
    dfs = [create_local_df(spark, [], f"{LINE_ARCHIVE.schema}, source_file string")]
    for extract in EXTRACTS:
        if files.has_data_files(spark, f"{source}/{extract.path}"):
            lines = reader.read(f"{source}/{extract.path}")
            dfs.append(
                with_line_numbers(lines, lines).withColumn(
                    "source_path", lit(extract.path)
                )
            )
    return union_all(dfs).select(dfs[0].columns)


def find_rejects(lines: DataFrame) -> DataFrame:
    """Return the lines that a load would reject, with the reject table's schema."""
    if "source_file" not in lines.columns:
        lines = lines.withColumn("source_file", lit(None).cast("string"))
    return filter_without_pushdown(
        validate_lines(lines.filter("line_no > 1")), isnotnull("reason")
    ).select(REJECTS.columns)


def count_parse_results(lines: DataFrame) -> DataFrame:
    """Count each extract's valid lines, and its invalid lines by reject reason and column."""
    validated = validate_lines(lines.filter("line_no > 1"))
    return validated.groupBy("source_path", "reason", "column_name").agg(
        count("*").alias("n_lines")
    )


def check_files(lines: DataFrame) -> DataFrame:
    """Validate each file's header and profile its data lines.

    Fields are mapped by position, so a load would not detect swapped columns.
    """
    headers = [
        value
        for extract in EXTRACTS
        for value in (extract.path, ",".join(extract.table.columns))
    ]
    expected_header = try_element_at(create_map(*map(lit, headers)), col("source_path"))
    field_counts = [
        value
        for extract in EXTRACTS
        for value in (extract.path, len(extract.table.columns))
    ]
    expected_count = try_element_at(
        create_map(*map(lit, field_counts)), col("source_path")
    )

    text = col("line_text")
    header = lower(regexp_replace(strip_trailing_cr(text), f"^{BYTE_ORDER_MARK}| ", ""))
    field_count = octet_length(text) - octet_length(replace(text, lit(","))) + 1
    is_data = col("line_no") > 1
    file_columns = [
        name
        for name in ("source_path", "file_id", "source_file")
        if name in lines.columns
    ]
    return lines.groupBy(file_columns).agg(
        bool_or(when(~is_data, header == expected_header)).alias("header_ok"),
        count_if(is_data).alias("data_lines"),
        count_if(is_data & text.endswith("\r")).alias("cr_lines"),
        when(
            expected_count.isNotNull(),
            count_if(is_data & (field_count != expected_count)),
        ).alias("misshapen_lines"),
        F.max(when(is_data, length(text)).otherwise(0)).alias("longest_line"),
    )
