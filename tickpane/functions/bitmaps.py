"""Statistics on runs of set bits in bitmaps built by Spark's ``bitmap_construct_agg``."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from tickpane.session import pickle_module_by_value

pickle_module_by_value(__name__)

BITMAP_BITS = 32_768

_STATS_FIELDS = ("numbers", "runs", "low", "high", "first_run_end")


def bitmap_stats(bitmap: Column) -> Column:
    """Return a struct describing a non-empty bitmap: the counts of set bits (``numbers``) and
    contiguous ``runs``, and the bit positions ``low``, ``high`` and ``first_run_end``.
    """
    return pandas_udf(
        _compute_stats_batch, ", ".join(f"{name} bigint" for name in _STATS_FIELDS)
    )(bitmap)


def _compute_stats_batch(bitmaps: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        [_compute_stats(int.from_bytes(bitmap, "little")) for bitmap in bitmaps],
        None,
        _STATS_FIELDS,
    )


def _compute_stats(bits: int) -> tuple[int, ...]:
    run_ends = bits & ~(bits >> 1)
    low, first_run_end = ((mask & -mask).bit_length() - 1 for mask in (bits, run_ends))
    return (
        bits.bit_count(),
        run_ends.bit_count(),
        low,
        bits.bit_length() - 1,
        first_run_end,
    )
