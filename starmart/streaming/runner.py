"""Helpers for streaming Parquet files from a directory and writing streams to the warehouse."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.scratch import materialize, scratch_scope
from starmart.session import temporary_setting
from starmart.sources.files import Folder
from starmart.sources.retention import expire_stale_paths
from starmart.sources.warehouse import Load, Table, Warehouse

Setting = TypeVar("Setting", int, float)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Process a backlog in micro-batches of about this size to limit reprocessing after a failure.
_BATCH_BYTES = 32 * 2**30
_BATCHES_PER_EXPIRY = 100


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: str, batch_bytes: int = _BATCH_BYTES
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``input_dir`` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(input_dir)
    )


def start_append_stream(
    df: DataFrame, warehouse: Warehouse, table: Table, every: str | None = None
) -> StreamingQuery:
    """Start appending a stream to a table. Spark's file sink commits each row exactly once.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as '5 minutes'. Its checkpoint is stored in the warehouse, and a restart resumes from it.
    """
    writer = df.writeStream.format("parquet").option(
        "path", warehouse.attach(table, df.schema)
    )
    return _start_query(writer, warehouse, table, every)


def start_foreach_batch_stream(
    changes: DataFrame,
    warehouse: Warehouse,
    table: Table,
    apply_batch: Callable[[Load, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``apply_batch`` on each micro-batch of new or updated rows and publish its writes.

    ``table`` is the main output and identifies the stream; see ``start_append_stream`` for
    ``every``. The batch ID is committed with that table, which makes replays after a crash
    idempotent. The stream periodically expires superseded directories.
    """

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch also commits the stream's state, so a replay must do it too.
        materialized_df = materialize(batch_df, warehouse.spark)
        load = warehouse.load()
        if table not in load or load.entry(table.name).batch != batch_id:
            apply_batch(load, materialized_df)
            load.mark_batch(table, batch_id)
            load.publish()
        if (batch_id + 1) % _BATCHES_PER_EXPIRY == 0:
            expire_stale_paths(warehouse)

    writer = changes.writeStream.outputMode("update").foreachBatch(process_batch)
    # Default to RocksDB: without a watermark, state outgrows Spark's default on-heap state store.
    provider = (
        changes.sparkSession.conf.get(_STATE_STORE_PROVIDER_KEY, None)
        or _ROCKSDB_PROVIDER
    )
    with temporary_setting(changes.sparkSession, _STATE_STORE_PROVIDER_KEY, provider):
        return _start_query(writer, warehouse, table, every)


def get_or_init_stream_setting(
    warehouse: Warehouse,
    table: Table,
    name: str,
    requested: Setting | None,
    default: Setting,
) -> Setting:
    """Return a setting that the stream's output depends on, persisting it on the first start.

    Raises ``ValueError`` if a restart requests a different value.
    """
    progress_dir = Folder(warehouse.spark, warehouse.progress_folder(table.name))
    filename = f"{name}.json"
    if not progress_dir.exists(filename):
        progress_dir.create_json(filename, default if requested is None else requested)
    persisted = progress_dir.read_json(filename)
    if requested not in (None, persisted):
        raise ValueError(
            f"{table.name} was built with {name}={persisted}, not {requested}"
        )
    return persisted


def _start_query(
    writer: DataStreamWriter, warehouse: Warehouse, table: Table, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    checkpoint = f"{warehouse.progress_folder(run_id=table.name)}/checkpoint"
    return writer.option("checkpointLocation", checkpoint).start()
