"""Read delimited text extracts line by line and validate each line against its table's schema.

An extract is a file or a directory that is read recursively. Lines end with LF, and one trailing CR is
stripped. Quoting is not supported, fields map to columns by position, and each file starts with a header.
Two optional path segments carry metadata: `file_id=N` is the file's ID in reports, and
`first_line=N` marks a chunk that starts at line N of a larger file and therefore has no header
unless N is 1.

Spark's CSV reader is unsuitable here: it skips empty lines, validates only the columns that a query
reads, and cannot report the line number of a malformed record.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    length,
    lit,
    regexp_extract,
    split,
    substring,
    when,
)

from refinery import files
from refinery.model import EXTRACTS, MAX_TEXT_WIDTH, Extract, Table
from refinery.operators.joins import lookup
from refinery.operators.ranking import POSITION_MASK
from refinery.session import file_stream_reader, clone_session

# Required formats for non-string fields, ignoring surrounding spaces. The cast then rejects out-of-range values.
_INTEGER = "[+-]?[0-9]+"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
FIELD_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "date": _DATE,
    "timestamp_ntz": _DATE + "( [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}

# Common formats that are always valid. Lines made up entirely of these skip per-field validation.
_FAST_PATH_DATE = "[12][0-9]{3}-(0[1-9]|1[0-2])-(0[1-9]|1[0-9]|2[0-8])"
FAST_PATH_PATTERNS = {
    "string": f"[^,]{{1,{MAX_TEXT_WIDTH}}}",
    "int": "[0-9]{1,9}",
    "bigint": "[0-9]{1,18}",
    "date": _FAST_PATH_DATE,
    "timestamp_ntz": _FAST_PATH_DATE + "( 00:00:00)?",
}


class ExtractReader:
    """Reads text files with exactly one input split per task.

    A line's position in its partition therefore equals its position in the split. This lets `locate_lines`
    detect headers without a shuffle, while large files are still read in parallel.
    """

    def __init__(self, spark: SparkSession):
        split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
        self._spark = clone_session(
            spark, {"spark.sql.files.openCostInBytes": split_size}
        )
        self._spark.conf.unset("spark.sql.files.maxPartitionNum")

    def read(self, path: str) -> DataFrame:
        """Read the lines of a file or directory, with position metadata from `locate_lines`."""
        text_df = self._spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        return locate_lines(self._with_origin(text_df))

    def stream(self, path: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream lines from files as they arrive at `path`. Pass each micro-batch to `locate_lines`."""
        reader = file_stream_reader(self._spark, max_files_per_batch)
        return self._with_origin(
            reader.text(
                files.to_glob_pattern(path), lineSep="\n", recursiveFileLookup=True
            )
        )

    @staticmethod
    def _with_origin(text_df: DataFrame) -> DataFrame:
        return text_df.selectExpr(
            "value AS line_text",
            "_metadata.file_path AS source_file",
            "_metadata.file_block_start AS split_start",
        )


def _extract_path_number(key: str) -> Column:
    return regexp_extract("source_file", f".*/{key}=(-?[0-9]+)/", 1).try_cast("bigint")


def file_id() -> Column:
    """Extract the file ID from the `source_file` path, falling back to a numeric file name, then null."""
    id_from_name = regexp_extract("source_file", r"/([0-9]+)(\.[^/]*)?$", 1).try_cast(
        "bigint"
    )
    return coalesce(_extract_path_number("file_id"), id_from_name)


def _first_line() -> Column:
    return coalesce(_extract_path_number("first_line"), lit(1))


def locate_lines(lines_df: DataFrame) -> DataFrame:
    """Add `split_id`, the zero-based `position` within the split, and an `is_header` flag."""
    positioned_df = lines_df.selectExpr(
        "*",
        "spark_partition_id() AS split_id",
        f"monotonically_increasing_id() & {POSITION_MASK} AS position",
    )
    return positioned_df.withColumn(
        "is_header", expr("position = 0 AND split_start = 0") & (_first_line() == 1)
    )


def count_per_split(lines_df: DataFrame, **conditions: str) -> DataFrame:
    """Count the lines matching each condition per split. Expects the output of `locate_lines`."""
    counts = [
        count_if(expr(condition)).alias(name) for name, condition in conditions.items()
    ]
    return lines_df.groupBy("split_id", "split_start", "source_file").agg(*counts)


def with_line_numbers(
    selected_df: DataFrame, all_lines_df: DataFrame | None
) -> DataFrame:
    """Add `file_id` and `line_no` to a subset of an extract's `locate_lines` output.

    `all_lines_df` is used to count the lines in each file's preceding splits. It may be None if every
    selected line is in the first split of its file.
    """
    line_no = _first_line() + col("position")
    if all_lines_df is not None:
        split_counts_df = count_per_split(all_lines_df, size="true")
        line_offset = F.sum("size").over(
            Window.partitionBy("source_file").orderBy("split_start")
        ) - col("size")
        selected_df = lookup(
            selected_df,
            split_counts_df.select("split_id", line_offset.alias("_earlier")),
            ["split_id"],
        )
        line_no += col("_earlier")
    return selected_df.withColumns({"file_id": file_id(), "line_no": line_no}).drop(
        "_earlier"
    )


def strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), substring(line, 1, length(line) - 1)).otherwise(
        line
    )


def split_fields(separator: str = ",") -> Column:
    """Split `line_text` into an array of string fields."""
    return split(strip_trailing_cr(col("line_text")), re.escape(separator))


def parse_lines(lines: DataFrame, table: Table, separator: str = ",") -> DataFrame:
    """Parse `line_text` into the typed columns of `table` and add a reject reason.

    `reason` is null for a valid line. Otherwise it is 'field_count', 'too_wide' or 'bad_type'. For the
    last two, `column_name` identifies the first invalid field. Empty fields are parsed as null.
    """
    value_exprs, error_cases = [], []
    for index, (name, data_type) in enumerate(table.types.items()):
        field_expr = f"get(_fields, {index})"
        value_exprs.append(f"{_value_sql(field_expr, data_type)} AS {name}")
        error_cases.append(f"WHEN {name} IS NULL AND {field_expr} != '' THEN {index}")
    return (
        lines.withColumn("_fields", split_fields(separator))
        .selectExpr("*", *value_exprs)
        .selectExpr(
            "*",
            f"CASE {' '.join(error_cases)} END AS _fault",
            f"{_layout_sql(table)} AS _layout",
        )
        .transform(_with_reject_reason)
    )


def validate_lines(
    lines: DataFrame, extracts: Sequence[Extract] = EXTRACTS
) -> DataFrame:
    """Validate lines from several extracts in one scan, adding `reason` and `column_name` as in `parse_lines`.

    `source_path` identifies each line's extract. Lines that belong to none of `extracts` are dropped.
    """
    layout_cases = " ".join(
        f"WHEN '{extract.path}' THEN {_layout_sql(extract.table)}"
        for extract in extracts
    )
    invalid_value_cases = " ".join(
        f"WHEN '{data_type}' THEN {_value_sql('field', data_type)} IS NULL"
        for data_type in ("string", *FIELD_PATTERNS)
    )
    error_flags = f"zip_with(_fields, _layout.types, (field, type) -> field != '' AND CASE type {invalid_value_cases} END)"
    fast_path_cases = " ".join(
        f"WHEN '{extract.path}' THEN {_is_fast_path_sql(extract.table)}"
        for extract in extracts
    )
    fields_to_validate = when(
        ~expr(f"CASE source_path {fast_path_cases} END"), split_fields()
    )
    return (
        lines.filter(col("source_path").isin([extract.path for extract in extracts]))
        .withColumns(
            {
                "_fields": fields_to_validate,
                "_layout": expr(f"CASE source_path {layout_cases} END"),
            }
        )
        .withColumn("_fault", expr(f"int(array_position({error_flags}, true)) - 1"))
        .transform(_with_reject_reason)
    )


def _value_sql(field_expr: str, data_type: str) -> str:
    """Build the SQL expression for a field's typed value, which is null if the field is empty or invalid."""
    if data_type == "string":
        return f"CASE WHEN {field_expr} != '' AND length({field_expr}) <= {MAX_TEXT_WIDTH} THEN {field_expr} END"
    is_well_formed = rf"{field_expr} RLIKE r'\A *{FIELD_PATTERNS[data_type]} *\z'"
    return f"CASE WHEN {is_well_formed} THEN try_cast({field_expr} AS {data_type}) END"


def _is_fast_path_sql(table: Table) -> str:
    line_pattern = ",".join(
        f"(?:{FAST_PATH_PATTERNS[data_type]})?" for data_type in table.types.values()
    )
    return rf"line_text RLIKE r'\A{line_pattern}\r?\z'"


def _layout_sql(table: Table) -> str:
    names, types = (
        ", ".join(map(repr, items))
        for items in (table.types.keys(), table.types.values())
    )
    return f"struct(array({names}) AS names, array({types}) AS types)"


def _with_reject_reason(lines: DataFrame) -> DataFrame:
    """Derive the reject reason from `_fields`, `_layout` and `_fault` (first invalid index). Null `_fields` pass."""
    field_count_matches = "array_size(_fields) = array_size(_layout.names)"
    reason = f"""CASE WHEN NOT {field_count_matches} THEN 'field_count'
                      WHEN get(_layout.types, _fault) = 'string' THEN 'too_wide'
                      WHEN _fault >= 0 THEN 'bad_type' END"""
    column_name = f"CASE WHEN {field_count_matches} THEN get(_layout.names, _fault) END"
    validated_df = lines.selectExpr(
        "*", f"{reason} AS reason", f"{column_name} AS column_name"
    )
    return validated_df.drop("_fields", "_layout", "_fault")
