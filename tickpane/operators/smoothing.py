"""Exponential moving averages (EMAs) over each key's full history, computed in parallel.

Each range partition is first smoothed independently. For a key that starts in an earlier
partition, the local EMA after n rows is off by ``(1 - weight)^n`` times the difference between
the carried-over EMA and the key's first value in the partition. Adding this correction makes
the result exact.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, zeroifnull
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tickpane.operators.running import PARTITION_COLUMN, range_partition, join_carryover
from tickpane.session import pickle_module_by_value
from tickpane.storage import materialize

pickle_module_by_value(__name__)

_POSITION_COLUMN = "_nth"


def _solve_recurrence(
    factors: np.ndarray, terms: np.ndarray, initial: float
) -> np.ndarray:
    """Solve ``y[i] = factors[i] * y[i - 1] + terms[i]``, ``y[-1] = initial``, by prefix scan."""
    factors, terms = factors.copy(), terms.copy()
    terms[0] += factors[0] * initial
    stride = 1
    while stride < len(terms):
        terms[stride:] += factors[stride:] * terms[:-stride]
        factors[stride:] = factors[stride:] * factors[:-stride]
        stride *= 2
    return terms


def _smooth_partition(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    value_column: str,
    weights: Mapping[str, float],
) -> Iterator[pa.RecordBatch]:
    """Append per-key row numbers and partition-local EMAs to sorted batches."""
    last_row = {}
    for batch in filter(len, batches):
        same_key = np.full(len(batch), True)
        same_key[0] = all(batch[key][0].as_py() == last_row.get(key) for key in keys)
        for key in keys:
            same_key[1:] &= np.asarray(pc.equal(batch[key][1:], batch[key][:-1]))
        values = batch[value_column].to_numpy()
        ones = np.ones(len(batch), np.int64)
        row_numbers = _solve_recurrence(
            same_key * ones, ones, last_row.get(_POSITION_COLUMN, 0)
        )
        batch = batch.append_column(_POSITION_COLUMN, pa.array(row_numbers))
        for name, weight in weights.items():
            terms = np.where(same_key, weight * values, values)
            averages = _solve_recurrence(
                same_key * (1.0 - weight), terms, last_row.get(name, 0.0)
            )
            batch = batch.append_column(name, pa.array(averages))
        last_row = batch[-1:].to_pylist()[0]
        yield batch


def _carryover_offsets(
    summaries: pd.DataFrame, weights: Mapping[str, float]
) -> pd.DataFrame:
    """Return the carried-over EMA minus the first value for a key's partitions after the first."""
    summaries = summaries.sort_values(PARTITION_COLUMN)
    first_values = summaries["_first"].to_numpy()
    for name, weight in weights.items():
        decay = (1.0 - weight) ** summaries[_POSITION_COLUMN].to_numpy()
        final_emas = _solve_recurrence(
            decay, summaries[name].to_numpy() - decay * first_values, first_values[0]
        )
        summaries[name] = np.roll(final_emas, 1) - first_values
    return summaries.iloc[1:]


def with_exponential_averages(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    **weights: float,
) -> DataFrame:
    """Add one EMA column per weight: ``weight * value + (1 - weight) * previous_ema``.

    Each EMA is seeded with its key's first value. ``value_column`` must be a double column,
    neither it nor the keys may be null, and ``order_by`` must be unique within a key.
    """
    added_fields = [
        StructField(_POSITION_COLUMN, LongType()),
        *(StructField(name, DoubleType()) for name in weights),
    ]
    partitioned = range_partition(df, keys, order_by)
    local_emas = materialize(
        partitioned.mapInArrow(
            lambda batches: _smooth_partition(batches, keys, value_column, weights),
            StructType([*partitioned.schema, *added_fields]),
        )
    )
    summaries = local_emas.groupBy(PARTITION_COLUMN, *keys).agg(
        F.max(_POSITION_COLUMN).alias(_POSITION_COLUMN),
        min_by(value_column, _POSITION_COLUMN).alias("_first"),
        *(max_by(name, _POSITION_COLUMN).alias(name) for name in weights),
    )
    offsets = (
        summaries.withColumn("_parts", count("*").over(Window.partitionBy(*keys)))
        .where(col("_parts") > 1)
        .drop("_parts")
        .groupBy(*keys)
        .applyInPandas(lambda pdf: _carryover_offsets(pdf, weights), summaries.schema)
        .select(
            PARTITION_COLUMN,
            *keys,
            *(col(name).alias(f"_offset_{name}") for name in weights),
        )
    )
    corrected_emas = {
        name: col(name)
        + zeroifnull(col(f"_offset_{name}") * F.pow(1.0 - weight, _POSITION_COLUMN))
        for name, weight in weights.items()
    }
    return (
        join_carryover(local_emas, offsets, keys)
        .withColumns(corrected_emas)
        .select(*df.columns, *weights)
    )
