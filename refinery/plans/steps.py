"""Run table loads sequentially, stop at the first failure, and persist the results to a load log."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from itertools import groupby

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame

from refinery import files
from refinery.model import LOAD_LOG, LOAD_PLANS, Table
from refinery.session import create_local_df
from refinery.sources.warehouse import Warehouse

LOADED = "loaded"
KEPT = "kept"
FAILED = "failed"
SKIPPED = "skipped"
TOTAL = "total"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """A single table load. `load` returns row counts keyed by `StepResult` field name."""

    table: Table
    load: Callable[[], Mapping[str, int]]
    count_input: Callable[[], int] | None = None


@dataclass(frozen=True)
class RunSettings:
    """Settings saved alongside a run's table list so it can resume with its original configuration."""

    as_of: datetime | None = None
    source: str | None = None
    max_rejects: int | None = None
    reads_elsewhere: bool = False


@dataclass(frozen=True)
class StepResult:
    """A load log record. `row_count` is the table's row count after the step, regardless of status.

    Each layer's steps are followed by a `TOTAL` record with no step number, their summed counts and the layer duration.
    """

    run: int
    attempt: int
    step: int | None
    layer: str
    table_name: str
    status: str = SKIPPED
    row_count: int = 0
    rejected: int = 0
    seconds: float = 0.0
    as_of: datetime | None = None
    bad_file_id: int | None = None
    bad_line_no: int | None = None
    error_message: str | None = None
    error_code: str | None = None
    error_state: str | None = None
    input_rows: int | None = None
    unlinked: int = 0


class StepError(Exception):
    """Raised when a step detects invalid input. `details` holds fields for its `StepResult`."""

    def __init__(self, message: str, code: str, state: str, **details):
        super().__init__(message)
        self.details = {
            "error_message": message,
            "error_code": code,
            "error_state": state,
            **details,
        }


class LoadFailedError(Exception):
    """Raised when a load fails. `outcomes` holds each table's result, and the original error is chained."""

    def __init__(self, results: Sequence[StepResult]):
        failure = next(result for result in results if result.status == FAILED)
        super().__init__(
            f"{failure.layer}.{failure.table_name} failed: {failure.error_message}"
        )
        self.outcomes = list(results)


def get_last_attempt(warehouse: Warehouse) -> tuple[int, int]:
    """Return the latest (run, attempt), even if no step has finished, or (0, 0) if there are no runs."""
    latest_entry = files.last_name(
        warehouse.spark, warehouse.path(LOAD_LOG), "[0-9]*.json"
    )
    latest_plan = files.last_name(
        warehouse.spark, warehouse.path(LOAD_PLANS), "[0-9]*.json"
    )
    run, attempt, _ = (latest_entry or "0-0-0").split("-")
    return max(
        (int(run), int(attempt)),
        (int(latest_plan.removesuffix(".json")), 1) if latest_plan else (0, 0),
    )


def run_steps(
    warehouse: Warehouse,
    steps: Sequence[Step],
    settings: RunSettings = RunSettings(),
    *,
    finished: Collection[Table] | None = None,
    raise_on_failure: bool = True,
) -> list[StepResult]:
    """Run `steps` in order and log each result as soon as it is available.

    A table that fails to load is truncated so stale data is not mistaken for a fresh load; later tables
    keep their existing rows. Passing `finished` resumes the last run as a new attempt and leaves those
    tables unchanged.
    """
    run, attempt = get_last_attempt(warehouse)
    run, attempt = (run + 1, 1) if finished is None else (run, attempt + 1)
    if finished is None:
        plan = {
            "run": run,
            "tables": [str(step.table) for step in steps],
            **asdict(settings),
        }
        warehouse.log(LOAD_PLANS, f"{run:08d}", [plan])
    # Write an empty start marker so the attempt is recorded even if it crashes before any step finishes.
    warehouse.log(LOAD_LOG, _entry_name(run, attempt, 0), [])

    results, failure = [], None
    for layer, layer_steps in groupby(steps, key=lambda step: step.table.layer):
        start_index = len(results)
        start_time = time.monotonic()
        for step_number, step in enumerate(layer_steps, start=start_index + 1):
            input_rows = step.count_input and step.count_input()
            result = StepResult(
                run,
                attempt,
                step_number,
                layer,
                step.table.name,
                as_of=settings.as_of,
                input_rows=input_rows,
            )
            if failure or step.table in (finished or ()):
                result = replace(
                    result,
                    status=SKIPPED if failure else KEPT,
                    row_count=warehouse.count(step.table),
                )
            else:
                result, failure = _try_step(step, result)
            warehouse.log(
                LOAD_LOG, _entry_name(run, attempt, step_number), [asdict(result)]
            )
            log.info(
                "%s %s: %d rows, %.1f s",
                step.table,
                result.status,
                result.row_count,
                result.seconds,
            )
            if result.status == FAILED:
                warehouse.truncate(step.table)
            results.append(result)
        total = _aggregate_results(results[start_index:], time.monotonic() - start_time)
        warehouse.log(LOAD_LOG, _entry_name(run, attempt, layer), [asdict(total)])
        log.info(
            "%s layer %s: %d rows, %.1f s",
            layer,
            total.status,
            total.row_count,
            total.seconds,
        )

    if failure:
        warehouse.ensure_tables(step.table for step in steps)
        if raise_on_failure:
            raise LoadFailedError(results) from failure
    return results


def all_succeeded(results: Sequence[StepResult]) -> bool:
    return all(result.status in (LOADED, KEPT) for result in results)


def results_to_df(warehouse: Warehouse, results: Sequence[StepResult]) -> DataFrame:
    rows = [[getattr(result, name) for name in LOAD_LOG.columns] for result in results]
    return create_local_df(warehouse.spark, rows, LOAD_LOG.schema)


def get_layer_total(warehouse: Warehouse, result: StepResult) -> StepResult:
    """Return the logged total for the layer and attempt that `result` belongs to."""
    [record] = warehouse.logged(
        LOAD_LOG, _entry_name(result.run, result.attempt, result.layer)
    )
    return StepResult(**record | {"as_of": result.as_of})


def read_run_plan(warehouse: Warehouse, run: int) -> tuple[list[str], RunSettings]:
    """Return a run's tables, as `layer.name`, and its original settings."""
    records = warehouse.logged(LOAD_PLANS, f"{run:08d}")
    if not records:
        raise ValueError(f"{warehouse.root} has no record of a run to go on with")
    [plan] = records
    as_of = plan["as_of"] and datetime.fromisoformat(plan["as_of"])
    return plan["tables"], RunSettings(
        as_of, plan["source"], plan["max_rejects"], plan["reads_elsewhere"]
    )


def _entry_name(run: int, attempt: int, suffix: int | str) -> str:
    return f"{run:08d}-{attempt:04d}-{suffix:0>2}"


def _aggregate_results(results: Sequence[StepResult], seconds: float) -> StepResult:
    first = results[0]
    status = (
        LOADED
        if all_succeeded(results)
        else SKIPPED if first.status == SKIPPED else FAILED
    )
    count_fields = [
        name
        for name in ("row_count", "rejected", "input_rows", "unlinked")
        if getattr(first, name) is not None
    ]
    totals = {
        name: sum(getattr(result, name) for result in results) for name in count_fields
    }
    return StepResult(
        first.run,
        first.attempt,
        None,
        first.layer,
        TOTAL,
        status,
        seconds=seconds,
        as_of=first.as_of,
        **totals,
    )


def _try_step(step: Step, result: StepResult) -> tuple[StepResult, Exception | None]:
    start_time = time.monotonic()
    try:
        counts = step.load()
    except Exception as error:
        return (
            replace(
                result,
                status=FAILED,
                seconds=time.monotonic() - start_time,
                **_get_error_details(error),
            ),
            error,
        )
    return (
        replace(result, status=LOADED, seconds=time.monotonic() - start_time, **counts),
        None,
    )


def _get_error_details(error: Exception) -> dict:
    """Extract the message, error condition and SQLSTATE from a step, PySpark or JVM error."""
    if isinstance(error, StepError):
        return error.details
    cause = getattr(error, "java_exception", error)
    try:
        code, state = cause.getCondition(), cause.getSqlState()
    except (AttributeError, Py4JError):
        code = state = None
    return {
        "error_message": str(cause).strip().partition("\n")[0] or repr(error),
        "error_code": code or type(error).__name__,
        "error_state": state or "XX000",
    }
