"""Stage intermediate tables in shared storage to truncate lineage and survive executor loss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickpane.session import session_settings
from tickpane.storage import Folder, scratch_folder

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Small row groups bound a writer's memory and let several tasks read one file.
_SMALL_ROW_GROUPS = {"parquet.block.size": 8 * 2**20}


class Staging:
    """Writes temporary tables, deleted when its ``with`` block ends or else at process exit."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, scratch_folder(spark))
        self._tables: dict[str, DataFrame | None] = {}

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *_) -> None:
        for name in self._tables:
            self._folder.remove(name)

    def table(self, df: DataFrame) -> DataFrame:
        """Eagerly write ``df`` to Parquet and return a DataFrame that reads it back."""
        name = f"table-{len(self._tables)}"
        path = f"{self._folder.path}/{name}"
        self._tables[name] = None
        with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            df.write.options(**_SMALL_ROW_GROUPS).parquet(path)
        self._tables[name] = df.sparkSession.read.schema(df.schema).parquet(path)
        return self._tables[name]

    def discard(self, *dfs: DataFrame) -> None:
        """Delete the given staged tables early, once they are no longer needed."""
        for name, table in self._tables.items():
            if any(table is df for df in dfs):
                self._folder.remove(name)


def persist_to_scratch(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and keep it until the process exits."""
    return Staging(df.sparkSession).table(df)


def variant() -> Column:
    """Return a hash of ``text`` that distinguishes rows with the same ``doc_id``."""
    return F.hash("text").alias("variant")


def document_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Build a null-safe condition joining documents to results on id and :func:`variant`."""
    same_id = docs["doc_id"].eqNullSafe(results["doc_id"])
    return same_id & (F.hash(docs["text"]) == results["variant"])


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark ``df`` as the build side of a shuffle hash join with the corpus.

    Use this for tables that cover a large share of the documents. It avoids both broadcasting
    the table and sorting the corpus text.
    """
    return df.hint("shuffle_hash")
