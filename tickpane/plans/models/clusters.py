"""Clustering of instruments by behaviour, so that settings can be tuned per cluster."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, log

from tickpane.functions.times import is_valid_epoch
from tickpane.functions.trades import INSTRUMENT_COLUMNS, side_from_flags
from tickpane.operators.screening import filter_instrument_trades
from tickpane.sources.tables import TRADE_HISTORY
from tickpane.storage import materialize

FEATURES = ["log_trades", "burst_size", "slow_share", "unknown_share"]
_SEEDS = range(5)


def instrument_profiles(
    history: DataFrame, min_trades: int = 10, lag_threshold_s: int = 2
) -> DataFrame:
    """Compute the clustering features for each instrument.

    These are the log trade count, the mean trades per active second, and the shares of delayed
    and unknown-side trades.
    """
    ts, rts = col("ts"), col("rts")
    trade_count = F.sum("trades")
    return (
        filter_instrument_trades(history)
        .filter(is_valid_epoch(ts) & is_valid_epoch(rts))
        .groupBy(*INSTRUMENT_COLUMNS, "ts")
        .agg(
            count("*").alias("trades"),
            count_if(rts - ts > lag_threshold_s).alias("slow"),
            count_if(side_from_flags() == "UNKNOWN").alias("unknown"),
        )
        .groupBy(*INSTRUMENT_COLUMNS)
        .agg(
            trade_count.alias("trades"),
            log(trade_count).alias("log_trades"),
            avg("trades").alias("burst_size"),
            (F.sum("slow") / trade_count).alias("slow_share"),
            (F.sum("unknown") / trade_count).alias("unknown_share"),
        )
        .filter(col("trades") >= min_trades)
        .drop("trades")
    )


def cluster_profiles(profiles: DataFrame, max_clusters: int = 5) -> DataFrame:
    """Add ``cluster_no`` by running k-means on the standardized ``FEATURES``.

    A fit with an empty cluster is retried with the next seed. Raises ``ValueError`` if every seed
    leaves a cluster empty.
    """
    profiles = materialize(profiles)
    num_clusters = len(profiles.select(*FEATURES).distinct().head(max_clusters))
    if num_clusters < 2:
        return profiles.withColumn("cluster_no", lit(0))
    scaling_pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        ]
    )
    scaled_profiles = scaling_pipeline.fit(profiles).transform(profiles)
    for seed in _SEEDS:
        k_means = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_no"
        )
        model = k_means.fit(scaled_profiles)
        if all(model.summary.clusterSizes):
            return model.transform(scaled_profiles).select(
                *profiles.columns, "cluster_no"
            )
    raise ValueError(
        f"the instruments do not fill {num_clusters} clusters; ask for fewer"
    )


def instrument_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the instruments into up to five groups by traffic and feed behaviour."""
    return cluster_profiles(instrument_profiles(TRADE_HISTORY.read(spark, data_dir)))
