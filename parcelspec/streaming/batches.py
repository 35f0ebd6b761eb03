"""Write a stream to a table with exactly-once semantics.

On restart, Spark replays the unfinished micro-batch with the same batch ID and rows. Both write modes
are idempotent: appends are keyed by batch ID, and upserting the same rows again has no effect.
The checkpoint is stored inside the table's folder so that the two are retained or dropped together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from parcelspec.session import configured

# Invoices arrive months late, so state cannot be evicted by a watermark. Use RocksDB, as it would outgrow the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = Lock()


def batch_part_name(batch_id: int, feed: str = "batch") -> str:
    return f"{feed}-{batch_id:09d}"


@contextmanager
def _temporary_stream_config(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Override the session config only while a query starts, since the query copies it at startup."""
    with _stream_start_lock:
        overrides = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_CONFIG.items()
        }
        if state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
        with configured(spark, overrides):
            yield


def process_available_batches(
    stream_df: DataFrame,
    table_path: str,
    write_batch: Callable[[DataFrame, int], None],
    state_partitions: int | None = None,
    feed: str = "batch",
) -> None:
    """Call `write_batch` on each micro-batch, blocking until all available data is processed.

    Streaming aggregations emit only the groups updated by each batch. The number of state partitions
    is fixed on the first run to `state_partitions`, which defaults to the session's shuffle partitions.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    with _temporary_stream_config(stream_df.sparkSession, state_partitions):
        query = writer.start(checkpointLocation=f"{table_path}/_checkpoints/{feed}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
