"""Small synthetic corpora for the tests."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc variant score size count guess spans trimmed part start end scan counts words stratum "
    "is_first n_words kept_text origin owner draw rank path turns"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def random_text(
    n_words: int, seed: int, letters: str = string.ascii_lowercase + "éß"
) -> str:
    """Generate a text of random words, nearly all distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), n_replacements):
        tokens[position] = f"other{rng.randrange(10**6)}"
    return " ".join(tokens)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blank or very long texts, duplicates, and reused or extreme IDs."""
    shared_text = random_text(80, seed=1)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "12 34 !?"),
        (5, "Word"),
        (6, "word\n"),
        (
            7,
            "Ünïcode\u00a0TEXT 日本語 🙂 e\u0301 \x00 ΟΔΟΣ İ \u2028 it's <|endoftext|>",
        ),
        (8, shared_text),
        (8, shared_text),
        (9, shared_text),
        (9, random_text(70, seed=2)),
        (None, shared_text),
        (None, None),
        (-(2**63), random_text(60, seed=3)),
        (2**63 - 1, random_text(60, seed=3)),
        (10, random_text(40_000, seed=4)),
        (11, "again " * 3000),
        (12, "again " * 2000 + "x" * 50_000),
    ]


def create_df(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame of up to three partitions. Columns default to ``doc_id`` and ``text``."""
    schema = pa.schema(column_types or {"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def sorted_tuples(rows: DataFrame | list[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
