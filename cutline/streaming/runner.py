"""Run a streaming query until all available input is processed."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cutline.storage import join_uri, scratch_folder, write_table

# Without a watermark, state is retained all season, so keep it on disk rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset state store configs to queries started within the context."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def process_available_batches(
    stream: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its id until no input is left.

    The checkpoint is stored under ``output_dir``. After a restart the last batch may be replayed
    with the same id; the tables in ``cutline.sinks.tables`` ignore such replays.
    """
    spark = stream.sparkSession

    def stage_and_process_batch(batch: DataFrame, batch_id: int) -> None:
        # Staging runs the stateful operators exactly once, however often the batch is read.
        # It also gives ``process_batch`` a plain table, for which AQE is not disabled.
        with scratch_folder(spark) as staging_dir:
            write_table(batch, staging_dir)
            process_batch(
                spark.read.schema(batch.schema).parquet(staging_dir), batch_id
            )

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        stage_and_process_batch
    )
    writer = writer.trigger(availableNow=True)
    with _QUERY_START_LOCK, _use_state_store_defaults(spark):
        query = writer.start(checkpointLocation=join_uri(output_dir, "progress"))
    try:
        query.awaitTermination()
    finally:
        query.stop()
