"""Run a streaming query into the warehouse until all available input is processed."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareweather.errors import TableInUseError
from fareweather.session import is_local_session, settings_changed
from fareweather.sources.warehouse import Batch, Table, Warehouse

log = logging.getLogger(__name__)

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def run_available_now(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Batch], None],
    output_mode: str = "update",
) -> None:
    """Pass each new micro-batch of ``stream_df`` to ``write_batch`` and wait for termination.

    The last micro-batch is replayed after a failure, so ``write_batch`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, Batch(name, batch_id))
        log.info("%s: batch %d stored", name, batch_id)

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.folder.path(f"_streams/{name}"))
        .trigger(availableNow=True)
    )
    spark = warehouse.spark
    with settings_changed(spark, {_SHUFFLE_PARTITIONS: _state_partitions(spark)}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def checkpoint_name(warehouse: Warehouse, table: Table, stream_name: str) -> str:
    """Return the checkpoint name for a stream whose target table other jobs may also write.

    If the stream was the last writer, it resumes from its existing checkpoint. Otherwise that
    checkpoint is stale, so the stream gets a new one and restarts from the oldest file.
    """
    last_checkpoint = warehouse.last_stream(table)
    if last_checkpoint and last_checkpoint.partition("@")[0] == stream_name:
        return last_checkpoint
    return f"{stream_name}@{warehouse.version(table)}"


def has_rows_from_other_writer(
    warehouse: Warehouse, table: Table, stream_name: str
) -> bool:
    """Return whether the table is non-empty and was last written by a different job."""
    is_last_writer = checkpoint_name(
        warehouse, table, stream_name
    ) == warehouse.last_stream(table)
    return not is_last_writer and not warehouse.is_empty(table)


def claim_table(
    warehouse: Warehouse, table: Table, stream_name: str, rebuild: bool
) -> str:
    """Return the :func:`checkpoint_name` for a stream that must be its table's only writer.

    If another job has written rows, raise ``TableInUseError``, or clear the table when
    ``rebuild`` is set.
    """
    if has_rows_from_other_writer(warehouse, table, stream_name):
        if not rebuild:
            raise TableInUseError(
                f"another job has written {table.name}, so {stream_name} would lose or double rows; "
                "with the option rebuild it fills the table anew"
            )
        warehouse.clear(table)
    return checkpoint_name(warehouse, table, stream_name)


def _state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions to use.

    The count is fixed when a stream first starts, and each partition writes files every
    micro-batch. Local sessions gain nothing from more partitions than cores, so they are capped;
    clusters keep their configured value.
    """
    configured_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    if is_local_session(spark):
        return min(configured_partitions, spark.sparkContext.defaultParallelism)
    return configured_partitions
