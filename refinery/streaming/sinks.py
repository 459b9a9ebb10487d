"""Streaming sinks that write each micro-batch to a warehouse table exactly once.

Spark replays an uncommitted micro-batch with the same batch ID. All writers here use that ID as
the name of a table part or as a table version, so replays are idempotent. No watermarks are set,
so late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from refinery import files
from refinery.model import Table
from refinery.session import settings
from refinery.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, int], None]

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
SMALL_STATE_PARTITIONS = 4


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    write_batch: BatchWriter,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` on each micro-batch.

    `every` is a trigger interval such as "1 minute". Without it, the query processes all available input and stops.
    The checkpoint is stored in the table's directory, so resetting the table also clears it.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with files.temporary_scope():
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", _checkpoint_dir(warehouse, table))
        .trigger(**trigger)
        .foreachBatch(write_batch_with_cleanup)
        .start()
    )


def start_aggregation(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into `table`. A table without a key is assumed small and overwritten in full."""
    target = warehouse.versioned(table)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not target.needs(batch_id):
            # This batch is already in the table, but Spark only updates its state store if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        elif table.key and batch_id > 0:
            target.upsert(batch_df, batch_id)
        else:
            target.overwrite(batch_df, batch_id)

    spark = aggregated_df.sparkSession
    if table.key:
        # State grows with the data, so keep it on disk in RocksDB unless the session configures a provider.
        output_mode = "update"
        overrides = {STATE_STORE: spark.conf.get(STATE_STORE, DISK_STATE_STORE)}
    else:
        # Use few state partitions: each writes a file per batch, regardless of its row count.
        output_mode = "complete"
        overrides = {"spark.sql.shuffle.partitions": str(SMALL_STATE_PARTITIONS)}
    with settings(spark, overrides):
        return start_stream(
            aggregated_df, warehouse, table, write_batch, every, output_mode
        )


def require_empty_or_checkpointed(
    warehouse: Warehouse, tables: Iterable[Table]
) -> None:
    """Raise if a table has rows but no checkpoint, since a new stream would reprocess all input and add duplicates."""
    for table in tables:
        has_checkpoint = files.has_data_files(
            warehouse.spark, f"{_checkpoint_dir(warehouse, table)}/offsets"
        )
        if (
            not has_checkpoint
            and warehouse.exists(table)
            and not warehouse.read(table).isEmpty()
        ):
            raise ValueError(
                f"{table} holds rows that no stream has written; empty it before streaming into it"
            )


def _checkpoint_dir(warehouse: Warehouse, table: Table) -> str:
    return f"{warehouse.path(table)}/_checkpoint"


def batch_part_name(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
