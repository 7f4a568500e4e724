"""A heartbeat stream of timestamps that advances time when no messages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, unix_micros


def heartbeat(spark: SparkSession) -> DataFrame:
    """Emit one row per micro-batch, with the batch timestamp in epoch microseconds as ``clock``."""
    reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return reader.load().select(unix_micros(current_timestamp()).alias("clock"))
