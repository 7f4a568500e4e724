"""Streaming upserts of window results from other deployments into the key/value store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickpane.sinks.store import MetricStore, TableStore
from tickpane.sources.tables import METRIC_STORE, STORE_WRITES
from tickpane.storage import scratch_folder
from tickpane.streaming.job import StreamJob


class StoreUpsertJob(StreamJob):
    """Upserts a stream of writes into a store, tolerating out-of-order and duplicate delivery."""

    name = "store-writes"

    def __init__(self, spark: SparkSession, folder: str, store: MetricStore):
        super().__init__(spark, folder)
        self.store = store

    def outputs(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the store writer. The store itself ignores stale and duplicate values."""
        return {
            "store": stream.writeStream.foreachBatch(
                lambda batch, _: self.store.upsert(batch)
            )
        }


def metric_store_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream recorded writes into the store. Late writes never overwrite newer values."""
    folder = folder or scratch_folder(spark)
    store = TableStore(spark, f"{folder}/store")
    store.upsert(METRIC_STORE.read(spark, data_dir))
    StoreUpsertJob(spark, folder, store).finish(STORE_WRITES.replay(spark, data_dir))
    return store.read()
