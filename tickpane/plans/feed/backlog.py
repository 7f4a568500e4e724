"""Consumer group lag (backlog) at each offset commit.

A commit's backlog is the records at or above its offset that had arrived by commit time. Offsets
have gaps and need not be in arrival order, so this is a two-dimensional range count, and a range
join would pair every commit with most of its partition. Instead:

1. Records are pre-aggregated into buckets by offset and time. Only buckets that a commit's offset
   or time may split are expanded back into individual records.
2. Offsets and times are replaced by their ranks among the partition's commits (coordinate
   compression). Records with the same ranks are aggregated into one weighted cell.
3. The offsets at or above a commit's are covered by a few aligned blocks of ranks, at most seven
   per octal digit. Each cell is assigned to one block per digit.
4. Within a block, a running sum in time order gives the block's contribution to each backlog.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from tickpane.functions.numbers import floor_to
from tickpane.functions.times import to_micros
from tickpane.operators.running import running_min, running_sum, with_running_aggregates
from tickpane.sources.tables import GROUP_COMMITS, TOPIC_RECORDS
from tickpane.storage import materialize

_COMMIT_COLUMNS = ("group_name", "partition_no", "committed_at", "next_offset")
_BUCKET_OFFSETS = 256
_BUCKET_MICROS = 100_000
_DIGIT_BITS = 3
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1


def backlog_at_commits(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return each commit with its unread record count and oldest unread arrival time."""
    committed_offsets = (
        commits.filter(col("next_offset").isNotNull())
        .groupBy("group_name", "partition_no", "committed_at")
        .agg(F.max("next_offset").alias("next_offset"))
    )
    max_commits = (
        committed_offsets.groupBy("partition_no").count().agg(F.max("count")).first()[0]
        or 1
    )
    buckets = materialize(bucket_records(committed_offsets, records))
    blocks = _explode_into_blocks(
        _rank_cells_and_commits(committed_offsets, buckets), max_commits
    )
    running_totals = with_running_aggregates(
        blocks,
        ["partition_no", "shift", "block"],
        ["time_rank", "is_commit"],
        unread=running_sum(col("records")),
        oldest=running_min(col("arrived_at")),
    )
    return (
        running_totals.filter("is_commit")
        .groupBy(*_COMMIT_COLUMNS)
        .agg(
            F.sum("unread").alias("backlog"), F.min("oldest").alias("oldest_unread_at")
        )
    )


def bucket_records(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Count records per offset and time bucket, keeping individual rows if a commit may split it."""

    def assign_buckets(
        df: DataFrame, offset_column: str, time_column: str
    ) -> DataFrame:
        offset_bucket = floor_to(col(offset_column), _BUCKET_OFFSETS)
        time_bucket = floor_to(to_micros(col(time_column)), _BUCKET_MICROS)
        return df.select("partition_no", offset_column, time_column).withColumns(
            {"stretch": offset_bucket, "moment": time_bucket}
        )

    bucket_keys = ["partition_no", "stretch", "moment"]
    keyed_records = assign_buckets(records, "offset_no", "arrived_at").withColumn(
        "records", lit(1)
    )
    buckets = keyed_records.groupBy(*bucket_keys).agg(
        count("*").alias("records"),
        *(F.min(name).alias(name) for name in ("offset_no", "arrived_at")),
    )
    commit_buckets = assign_buckets(commits, "next_offset", "committed_at")
    for axis in ("stretch", "moment"):
        split_flags = commit_buckets.select(
            "partition_no", axis, lit(True).alias(f"cut_{axis}")
        ).distinct()
        buckets = buckets.join(split_flags, ["partition_no", axis], "left")
    needs_split = coalesce("cut_stretch", "cut_moment", lit(False)) & (
        col("records") > 1
    )
    columns = ["partition_no", "offset_no", "arrived_at", "records"]
    split_records = keyed_records.join(
        buckets.filter(needs_split), bucket_keys, "left_semi"
    )
    return (
        buckets.filter(~needs_split)
        .select(*columns)
        .union(split_records.select(*columns))
    )


def _rank_cells_and_commits(commits: DataFrame, buckets: DataFrame) -> DataFrame:
    """Rank commits and buckets by offset and time, and merge equally ranked buckets into cells.

    A rank is the number of preceding commits, by descending offset or by ascending time. A cell
    is unread at a commit if neither of its ranks exceeds the commit's.
    """
    events = (
        commits.withColumn("is_commit", lit(True))
        .unionByName(
            buckets.withColumn("is_commit", lit(False)), allowMissingColumns=True
        )
        .withColumn("offset_no", coalesce("offset_no", "next_offset"))
        .withColumn("at", coalesce("arrived_at", "committed_at"))
    )
    prior_commit_count = running_sum(col("is_commit").cast("int"))
    offset_ranked = with_running_aggregates(
        events,
        ["partition_no"],
        [desc("offset_no"), "is_commit"],
        offset_rank=prior_commit_count,
    ).drop("offset_no")
    ranked = with_running_aggregates(
        offset_ranked,
        ["partition_no"],
        ["at", "is_commit"],
        time_rank=prior_commit_count,
    )
    return ranked.groupBy(
        *_COMMIT_COLUMNS, "is_commit", "offset_rank", "time_rank"
    ).agg(F.sum("records").alias("records"), F.min("arrived_at").alias("arrived_at"))


def _explode_into_blocks(ranked: DataFrame, max_commits: int) -> DataFrame:
    """Explode cells into their containing blocks, and commits into the blocks covering 0..rank."""

    def block_index(rank: Column) -> Column:
        return call_function("shiftright", rank, col("shift"))

    shifts = list(range(0, max_commits.bit_length(), _DIGIT_BITS))
    end = block_index(col("offset_rank") + 1)
    start = end - end.bitwiseAND(_DIGIT_MASK)
    blocks = when(~col("is_commit"), array(block_index(col("offset_rank")))).when(
        start < end, sequence(start, end - 1)
    )
    per_digit = ranked.withColumn("shift", explode(lit(shifts)))
    return per_digit.withColumn("block", explode(blocks))


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog of every consumer group at each of its offset commits."""
    commits = GROUP_COMMITS.read(spark, data_dir)
    return backlog_at_commits(commits, TOPIC_RECORDS.read(spark, data_dir))
