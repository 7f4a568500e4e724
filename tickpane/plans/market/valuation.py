"""USD valuation of trades and assets, so that values can be aggregated across pairs."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, min_by, struct

from tickpane.functions.times import HOUR
from tickpane.functions.trades import PAIR_COLUMNS
from tickpane.operators.joins import as_of_join
from tickpane.operators.ranking import aggregate_ranked
from tickpane.operators.screening import TRADE_ORDER, filter_priced_trades
from tickpane.sources.tables import TRADE_HISTORY
from tickpane.storage import scratch_folder, write_and_read_back

USD = "USD"


def value_trades_in_usd(history: DataFrame, max_rate_age_s: int = HOUR) -> DataFrame:
    """Value each trade at its quote asset's as-of USD rate, or null if that is missing or stale.

    Trades quoted in USD need no rate and are not shuffled.
    """
    trades = filter_priced_trades(history).withColumn(
        "amount", col("qty") * col("price")
    )
    usd_trades = trades.filter(col("tsym") == USD)
    rates = aggregate_ranked(
        usd_trades, ["fsym", "ts"], F.max(struct(*TRADE_ORDER, "price")).alias("last")
    ).select(
        col("fsym").alias("tsym"),
        "ts",
        col("last.row_id").alias("rate_row_id"),
        col("last.price").alias("usd_rate"),
    )
    non_usd_trades = trades.filter(col("tsym") != USD).select(
        "row_id", "tsym", "ts", "amount"
    )
    with_rates = as_of_join(
        non_usd_trades, rates, ["tsym"], "ts", max_rate_age_s
    ).unionByName(
        usd_trades.select("row_id", "amount", lit(1.0).alias("usd_rate")),
        allowMissingColumns=True,
    )
    usd_value = col("amount") * col("usd_rate")
    return with_rates.select(
        "row_id", "rate_row_id", "usd_rate", usd_value.alias("usd_value")
    )


def build_asset_edges(history: DataFrame) -> DataFrame:
    """Build bidirectional edges per pair, with trade count and latest rate in ``next_asset``."""
    pairs = aggregate_ranked(
        filter_priced_trades(history).filter(col("fsym") != col("tsym")),
        PAIR_COLUMNS,
        F.count("*").alias("trades"),
        F.max(struct(*TRADE_ORDER, "price")).alias("last"),
    )
    price = col("last.price")
    directed_edges = [
        struct(
            col(src).alias("asset"), col(dst).alias("next_asset"), rate.alias("rate")
        )
        for src, dst, rate in [("fsym", "tsym", price), ("tsym", "fsym", 1 / price)]
    ]
    return (
        pairs.select("trades", "last", inline(array(*directed_edges)))
        .groupBy("asset", "next_asset")
        .agg(F.sum("trades").alias("trades"), max_by("rate", "last").alias("rate"))
    )


def _expand_frontier(
    edges: DataFrame, frontier: DataFrame, prev_frontier: DataFrame
) -> DataFrame:
    """Return the frontier's unvisited neighbours, each routed via its most traded edge to it.

    Edges are bidirectional, so any visited neighbour is in ``frontier`` or ``prev_frontier``.
    """
    route = struct("next_asset", (col("rate") * col("usd_price")).alias("usd_price"))
    return (
        edges.join(
            frontier.select(col("asset").alias("next_asset"), "usd_price"), "next_asset"
        )
        .join(frontier.union(prev_frontier).select("asset"), "asset", "left_anti")
        .groupBy("asset")
        .agg(min_by(route, struct(-col("trades"), "next_asset")).alias("route"))
        .select("asset", "route.*")
    )


def find_routes_to_usd(history: DataFrame) -> DataFrame:
    """Find each traded asset's shortest path to USD: hop count, next hop and implied price.

    Runs a breadth-first search until no new asset is reached. Each level is written to shared
    storage to truncate lineage, so query plans stay small regardless of path length.
    """
    spark = history.sparkSession
    folder = scratch_folder(spark)
    edges = write_and_read_back(build_asset_edges(history), f"{folder}/links")
    assets = edges.select("asset").distinct()
    usd_root = spark.range(1, numPartitions=1).select(
        lit(USD).alias("asset"),
        lit(None).cast("string").alias("next_asset"),
        lit(1.0).alias("usd_price"),
    )
    frontier = prev_frontier = write_and_read_back(usd_root, f"{folder}/routes/hops=0")
    for hops in count(1):
        next_frontier = _expand_frontier(edges, frontier, prev_frontier)
        prev_frontier = frontier
        frontier = write_and_read_back(next_frontier, f"{folder}/routes/hops={hops}")
        if frontier.isEmpty():
            break
    routes = spark.read.schema(usd_root.schema).parquet(f"{folder}/routes")
    return assets.join(routes, "asset", "left").select(
        "asset", "hops", "next_asset", "usd_price"
    )


def trade_usd_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value every archived trade in USD."""
    return value_trades_in_usd(TRADE_HISTORY.read(spark, data_dir))


def usd_conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every asset in USD along its shortest path of traded pairs."""
    return find_routes_to_usd(TRADE_HISTORY.read(spark, data_dir))
