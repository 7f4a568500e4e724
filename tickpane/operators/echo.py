"""Pretty-printing of message payloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, size, split, when

from tickpane.functions.json_indent import indent_json, indent_flat_json
from tickpane.functions.payloads import payload_is_json, payload_is_regular


def with_echo(df: DataFrame) -> DataFrame:
    """Add ``is_json``, ``echo`` and its ``line_count`` to a batch or streaming DataFrame.

    Valid JSON is pretty-printed, and other text passes through unchanged. Only valid JSON that
    does not match the feed's standard layout is sent to Python.
    """
    payload = col("payload")
    is_regular = col("_is_regular")
    formatted_payload = coalesce(
        when(is_regular, indent_flat_json(payload)),
        indent_json(when(col("is_json") & ~is_regular, payload)),
        payload,
    )
    return (
        df.withColumn("_is_regular", payload_is_regular())
        .withColumn("is_json", is_regular | payload_is_json())
        .withColumn("echo", formatted_payload)
        .withColumn("line_count", size(split("echo", "\n")).cast("bigint"))
        .drop("_is_regular")
    )
