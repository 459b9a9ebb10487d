"""Load text extracts into the bronze layer as typed, uncleaned rows, and quarantine invalid lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from refinery import files
from refinery.model import EXTRACTS, REJECTS, Extract
from refinery.operators.filters import filter_without_pushdown
from refinery.plans.steps import StepResult, RunSettings, Step, StepError, run_steps
from refinery.session import estimated_bytes
from refinery.sources.extracts import (
    ExtractReader,
    count_per_split,
    file_id,
    validate_lines,
    parse_lines,
    with_line_numbers,
)
from refinery.sources.warehouse import Warehouse

BYTES_PER_TASK = 2**29
MAX_TASKS = 2**30


class MissingExtractError(StepError):
    def __init__(self, path: str):
        super().__init__(
            f"No file was delivered at {path}", "EXTRACT_NOT_FOUND", "42K03"
        )


class ParsedExtract:
    """An extract's lines with their file positions, split into valid rows and rejects.

    Nothing is cached. Valid rows are parsed, counted and written in a single pass. The files are read a second
    time only if they contain invalid lines, and that pass skips parsing lines that are clearly valid.
    """

    SOUND = "reason IS NULL AND NOT is_header"
    BAD = "reason IS NOT NULL AND NOT is_header"

    def __init__(self, lines: DataFrame, extract: Extract):
        self._lines = lines
        self._extract = extract
        # Coalesce the splits of small input files to avoid writing many small output files.
        tasks_by_size = min(estimated_bytes(lines) // BYTES_PER_TASK, MAX_TASKS)
        self._n_tasks = max(
            lines.sparkSession.sparkContext.defaultParallelism, tasks_by_size
        )
        self._beyond_first_split = True

    def store_rows(self, write: Callable[[DataFrame], object]) -> dict[str, int]:
        """Pass the valid rows to `write`, and return their `row_count` and the number of `rejected` lines."""
        observation = Observation()
        parsed = parse_lines(self._lines, self._extract.table).observe(
            observation,
            expr(f"count_if({self.SOUND}) AS row_count"),
            expr(f"count_if({self.BAD}) AS rejected"),
            expr(f"count_if({self.BAD} AND split_start > 0) AS beyond_first_split"),
        )
        write(
            parsed.filter(self.SOUND)
            .select(self._extract.table.columns)
            .coalesce(self._n_tasks)
        )
        counts = dict(observation.get)
        self._beyond_first_split = counts.pop("beyond_first_split") > 0
        return counts

    def rejects(self) -> DataFrame:
        invalid_lines = filter_without_pushdown(self._judged(), expr(self.BAD))
        numbered = with_line_numbers(
            invalid_lines, self._lines if self._beyond_first_split else None
        )
        return numbered.select(REJECTS.columns).coalesce(self._n_tasks)

    def file_counts(self) -> DataFrame:
        split_counts = count_per_split(
            self._judged(), row_count=self.SOUND, rejected=self.BAD
        )
        counts = split_counts.groupBy("source_file").agg(
            *(F.sum(name).alias(name) for name in ("row_count", "rejected"))
        )
        return counts.withColumns(
            {"table_name": lit(self._extract.table.name), "file_id": file_id()}
        )

    def _judged(self) -> DataFrame:
        return validate_lines(
            self._lines.withColumn("source_path", lit(self._extract.path)),
            [self._extract],
        )


def ingest(
    warehouse: Warehouse,
    reader: ExtractReader,
    source: str,
    extract: Extract,
    max_rejects: int | None = None,
) -> dict[str, int]:
    """Overwrite one bronze table and its rejects from the extract under `source`, and return both counts."""
    path = f"{source}/{extract.path}"
    if not files.has_data_files(warehouse.spark, path):
        raise MissingExtractError(path)

    parsed = ParsedExtract(reader.read(path), extract)
    partition = extract.table.name
    counts = parsed.store_rows(partial(warehouse.replace, extract.table, check=False))
    if counts["rejected"] or warehouse.has_part(REJECTS, partition):
        warehouse.replace_part(
            REJECTS, partition, parsed.rejects().filter(lit(counts["rejected"] > 0))
        )
    if max_rejects is not None and counts["rejected"] > max_rejects:
        rejects = warehouse.read(REJECTS).filter(col("source_path") == extract.path)
        raise _build_reject_limit_error(rejects, counts["rejected"], max_rejects)
    return counts


def build_bronze_steps(
    warehouse: Warehouse,
    source: str,
    extracts: Sequence[Extract] = EXTRACTS,
    max_rejects: int | None = None,
) -> list[Step]:
    load = partial(
        ingest,
        warehouse,
        ExtractReader(warehouse.spark),
        source,
        max_rejects=max_rejects,
    )
    return [Step(extract.table, partial(load, extract)) for extract in extracts]


def load_bronze(
    warehouse: Warehouse,
    source: str,
    *,
    extracts: Sequence[Extract] = EXTRACTS,
    max_rejects: int | None = None,
    raise_on_failure: bool = True,
) -> list[StepResult]:
    """Reload the bronze tables from the extracts under the `source` directory.

    An extract fails if it has no files or more than `max_rejects` invalid lines; None means no limit.
    """
    steps = build_bronze_steps(warehouse, source, extracts, max_rejects)
    settings = RunSettings(source=source, max_rejects=max_rejects)
    return run_steps(warehouse, steps, settings, raise_on_failure=raise_on_failure)


def _build_reject_limit_error(
    rejects: DataFrame, n_rejected: int, max_rejects: int
) -> StepError:
    file_without_id = when(isnull("file_id"), col("source_file"))
    first = (
        rejects.drop("line_text").orderBy("file_id", file_without_id, "line_no").first()
    )
    error_detail = (
        f"{first.reason} in {first.column_name}" if first.column_name else first.reason
    )
    return StepError(
        f"{first.source_path} has {n_rejected} bad lines where {max_rejects} are allowed; "
        f"the first is line {first.line_no} of {first.source_file} ({error_detail})",
        "BAD_EXTRACT_LINE",
        "22000",
        rejected=n_rejected,
        bad_file_id=first.file_id,
        bad_line_no=first.line_no,
    )
