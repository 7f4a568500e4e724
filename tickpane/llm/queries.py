"""Queries that run each corpus operator with production settings on a directory of tables."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from tickpane.llm.chat import build_prefix_trees
from tickpane.llm.chat_audit import digest_conversations
from tickpane.llm.chat_template import ChatTemplate
from tickpane.llm.decontamination import find_leaks
from tickpane.llm.jaccard import Similarity, jaccard_join
from tickpane.llm.language import fit_identifier, identify_languages
from tickpane.llm.language_model import train_model
from tickpane.llm.licenses import scan_licenses
from tickpane.llm.packing import pack_pieces
from tickpane.llm.perplexity import score_documents
from tickpane.llm.quality import (
    apply_cutoffs,
    calibrate_cutoffs,
    compute_quality_metrics,
)
from tickpane.llm.substrings import trim_repeats
from tickpane.llm.support.staging import persist_to_scratch
from tickpane.llm.support.vocabularies import vocabulary_path
from tickpane.llm.support.words import split_words
from tickpane.llm.tables import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS
from tickpane.llm.token_counts import count_tokens, split_sections

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 2

# Notices whose exact matches are listed separately in the license report.
_BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
_MIN_WORDS = 50


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, with the item, passage and edit distance."""
    return find_leaks(DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus for evaluation."""
    docs = DOCUMENTS.read(spark, data_dir)
    predictions_df = identify_languages(
        docs, fit_identifier(docs.filter(~_is_held_out(3)))
    )
    return predictions_df.select(
        "doc_id", _is_held_out(3).alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group under links of 85% similarity in shingles of four words."""
    return jaccard_join(
        DOCUMENTS.read(spark, data_dir), Similarity(4, Fraction(85, 100))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    tokenizer_path = vocabulary_path(WORD_VOCABULARY, tokenizers)
    pieces_df = pack_pieces(
        DOCUMENTS.read(spark, data_dir), tokenizer_path, END_OF_DOCUMENT
    )
    return pieces_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses. ``base`` columns cover exact matches of three notices."""

    def format_labels(matches_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{matches_col}.label")), ",")

    def is_base_match(match: Column) -> Column:
        return (match["edits"] == 0) & match["phrase"].isin(*_BASE_PHRASES)

    scanned_df = scan_licenses(DOCUMENTS.read(spark, data_dir))
    return scanned_df.withColumn("base", F.filter("matches", is_base_match)).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
        "matches",
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count tokens per document and per sentence, including each sentence's trailing space."""
    text = col("text")
    sentences = split_sections(text, r"(?<=[.!?] |\n)", "sentence")
    tokenizer_path = vocabulary_path(BYTE_VOCABULARY, tokenizers)
    return count_tokens(
        DOCUMENTS.read(spark, data_dir), tokenizer_path, text, sentences
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents to keep using two fixed rules, then cutoffs calibrated per language."""
    metrics_df = persist_to_scratch(
        compute_quality_metrics(DOCUMENTS.read(spark, data_dir), col("lang"))
    )
    n_words = col("n_words")
    base_failed = (n_words < _MIN_WORDS) | (2 * col("n_repeat_words") > n_words)
    cutoffs_df = calibrate_cutoffs(
        metrics_df.filter(~base_failed), LABELS.read(spark, data_dir)
    )
    return apply_cutoffs(metrics_df, cutoffs_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (size("failed_rules") == 0)).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 80% of the corpus."""
    docs = DOCUMENTS.read(spark, data_dir)
    model = train_model(docs.filter(~_is_held_out(5)))
    return score_documents(docs, model).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that each document loses in repeated passages of 50, and a digest of the rest."""
    kept_sha256 = sha2(array_join(split_words(col("kept_text")), " "), 256)
    trimmed_df = trim_repeats(DOCUMENTS.read(spark, data_dir))
    return trimmed_df.select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256")
    )


def conversation_trees(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Build prefix-tree training examples from all conversations, deduplicating shared turns."""
    template = ChatTemplate(vocabulary_path(BYTE_VOCABULARY, tokenizers))
    return build_prefix_trees(CONVERSATIONS.read(spark, data_dir), template)


def chat_digests(turns: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Format conversations, then reconstruct and hash each one to audit the formatting."""
    template = ChatTemplate(vocabulary_path(BYTE_VOCABULARY, tokenizers))
    return digest_conversations(build_prefix_trees(turns, template), template)


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document belongs to the fold held out from training."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)
