"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickpane.llm.decontamination import drop_contaminated
from tickpane.llm.jaccard import drop_near_duplicates
from tickpane.llm.language import fit_identifier, filter_by_language
from tickpane.llm.packing import pack_pieces
from tickpane.llm.queries import END_OF_DOCUMENT, WORD_VOCABULARY
from tickpane.llm.substrings import drop_repeats
from tickpane.llm.support.staging import Staging, persist_to_scratch
from tickpane.llm.support.vocabularies import vocabulary_path
from tickpane.llm.tables import BENCHMARK, DOCUMENTS


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or are not mostly in one known language."""
    return filter_by_language(docs, fit_identifier(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, then drop empty documents."""
    return drop_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences of 4096, returning one row per piece with its token IDs."""
    return pack_pieces(docs, vocabulary_path(WORD_VOCABULARY), END_OF_DOCUMENT)


STAGES = [
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output for the next."""
    *filter_stages, (_, final_stage) = STAGES
    docs = DOCUMENTS.read(spark, sf_dir)
    with Staging(spark) as staging:
        for _, stage in filter_stages:
            previous_docs, docs = docs, staging.table(stage(spark, docs, sf_dir))
            staging.discard(previous_docs)
        return persist_to_scratch(final_stage(spark, docs, sf_dir))
