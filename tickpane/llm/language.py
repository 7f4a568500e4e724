"""Language identification with a small byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. At inference, each full document
is split into fixed-length windows, whose predictions are averaged, weighted by unpadded length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from tickpane.llm.kernels.byte_cnn import (
    PAD,
    WINDOW_BYTES,
    ByteCnn,
    split_into_windows,
    train,
)
from tickpane.llm.support.batches import make_text_udf

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its class labels. Both are unset if there was no training data."""

    languages: tuple[str, ...] = ()
    network: ByteCnn | None = None

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text, and its mean probability over the text."""
        votes = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            windows, text_ids = split_into_windows(pc.utf8_lower(texts))
            byte_counts = (windows[:, :WINDOW_BYTES] != PAD).sum(axis=1, keepdims=True)
            np.add.at(
                votes[:, 1:],
                text_ids,
                byte_counts * self.network.probabilities(windows),
            )
        predicted_langs = pa.array([UNDETERMINED, *self.languages]).take(
            votes.argmax(axis=1)
        )
        scores = votes.max(axis=1) / votes.sum(axis=1).clip(min=1)
        return pa.StructArray.from_arrays(
            [predicted_langs, scores], fields=list(_PREDICTION_TYPE)
        )


def fit_identifier(
    labelled_docs: DataFrame,
    sample_rows: int = 4000,
    excerpt_chars: int = 1024,
    steps: int = 800,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    The stratified sample has at most ``sample_rows`` distinct texts, roughly balanced across
    languages, and takes ``excerpt_chars`` characters from a pseudorandom offset in each. Both the
    sampling and the offsets use text hashes, so the model does not depend on ids, row order or
    partitioning.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    valid_docs = valid_docs.select(
        "lang", "text", pmod(xxhash64("text"), 2**53).alias("draw")
    )
    lang_counts = valid_docs.groupBy("lang").agg(
        approx_count_distinct("draw").alias("texts")
    )
    rows_per_lang = sample_rows / max(
        labelled_docs.select("lang").dropna().distinct().count(), 1
    )
    num_offsets = greatest(length("text") - excerpt_chars, lit(0)) + 1
    excerpts = valid_docs.select(
        "lang",
        "draw",
        substring("text", col("draw") % num_offsets + 1, excerpt_chars).alias("text"),
    )
    # Safe to broadcast: one row per class, and every task already holds the whole network.
    ranked = excerpts.join(broadcast(lang_counts), "lang").select(
        (col("draw") / 2**53 * col("texts")).alias("rank"), "lang", "text"
    )
    candidates = ranked.filter(col("rank") <= rows_per_lang).distinct()
    sample = candidates.orderBy(*candidates.columns).limit(sample_rows).collect()
    if not sample:
        return LanguageIdentifier()
    languages = sorted({row.lang for row in sample})
    labels = np.array([languages.index(row.lang) for row in sample])
    windows, text_ids = split_into_windows(
        pc.utf8_lower(pa.array([row.text for row in sample]))
    )
    return LanguageIdentifier(tuple(languages), train(windows, labels[text_ids], steps))


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] per row, using only ``text``.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    is untrained. Ties are broken by language name. Texts of any length are processed in full, rows
    are independent of each other and of their ids, and other columns are ignored.
    """
    return _predict_languages(docs.select("doc_id", "text"), identifier).select(
        "doc.doc_id", "guess.*"
    )


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    allowed_languages: tuple[str, ...] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is allowed and scores at least ``min_score``.

    Rows are returned unchanged. ``allowed_languages`` defaults to all languages seen in training.
    """
    languages = identifier.languages if allowed_languages is None else allowed_languages
    is_accepted = col("guess.lang_pred").isin(*languages) & (
        col("guess.score") >= min_score
    )
    return _predict_languages(docs, identifier).filter(is_accepted).select("doc.*")


def _predict_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    valid_text = when(col("text").rlike(_LETTER), col("text"))
    prediction = make_text_udf(identifier, _PREDICTION_TYPE)(valid_text)
    return docs.select(struct("*").alias("doc"), prediction.alias("guess"))
