"""Detect short license notices in documents using fuzzy matching.

Texts and notices are normalized to ASCII-lowercased words, where a word is a run of ASCII letters,
digits and non-ASCII characters. A notice that allows k edits is split into k + 1 seeds, so every
match contains at least one exact seed. An Aho-Corasick automaton finds all seeds in a single pass,
and the ``regex`` library's bounded-error matching verifies the few candidate windows around them.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tickpane.llm.support.batches import make_text_udf
from tickpane.llm.support.plain_text import NormalizedTextBatch, Reduction


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license, with the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Common license notices. Keep max_edits below the edit distance to any phrase with another label.
NOTICES = (
    LicenseNotice("mit", "under the MIT license", 2),
    LicenseNotice("mit", "permission is hereby granted, free of charge", 4),
    LicenseNotice("mit", "SPDX-License-Identifier: MIT", 1),
    LicenseNotice("apache-2", "Apache License, version 2", 2),
    LicenseNotice("apache-2", "SPDX-License-Identifier: Apache-2.0", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("gpl", "GNU General Public License", 2),
    LicenseNotice("lgpl", "GNU Lesser General Public License", 2),
    LicenseNotice("agpl", "GNU Affero General Public License", 2),
    LicenseNotice("mpl", "Mozilla Public License", 2),
    LicenseNotice("cc-by", "CC BY 4.0"),
    LicenseNotice("cc-by-sa", "CC BY-SA"),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike", 3),
    LicenseNotice("cc-by-nc", "CC BY-NC"),
    LicenseNotice("cc-by-nc", "Creative Commons Attribution-NonCommercial", 3),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("proprietary", "all rights reserved", 2),
)

_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "word": pa.int64(),
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int64(),
        "score": pa.float64(),
    }
)
_SCAN_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


class NoticeScanner:
    """Scans batches of texts for a fixed list of license notices."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self._notices = notices
        self._reduce = Reduction.ascii()
        self._phrases = self._reduce(
            pa.array([notice.phrase for notice in notices])
        ).texts()
        self._patterns = []
        seeds = defaultdict(list)
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self._phrases)):
            if len(phrase) <= notice.max_edits:
                raise ValueError(f"{notice} would match any text")
            seed_bounds = (
                np.linspace(0, len(phrase), notice.max_edits + 2).astype(int).tolist()
            )
            for start, end in zip(seed_bounds, seed_bounds[1:]):
                seeds[phrase[start:end]].append((notice_idx, end))
            # Pad with spaces so that starting or ending mid-word costs an edit.
            fuzzy_pattern = f"(?: {regex.escape(phrase)} ){{e<={notice.max_edits}}}"
            self._patterns.append(regex.compile(fuzzy_pattern, regex.BESTMATCH))
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in seeds.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count and notice matches for each text."""
        normalized = self._reduce(texts)
        word_starts = np.flatnonzero(normalized.begins_word())
        matches = [[] for _ in range(len(texts))]
        for start, end, notice_idx, edits in sorted(self._matches(normalized)):
            text_idx = normalized.text_at(start)
            phrase = self._phrases[notice_idx]
            first_word_idx, word_idx = np.searchsorted(
                word_starts, [normalized.bounds[text_idx], start], "right"
            )
            location = *normalized.source_span(start, end), word_idx - first_word_idx
            label = self._notices[notice_idx].label
            score = 1 - edits / len(phrase)
            matches[text_idx].append((*location, label, phrase, edits, score))
        n_words = np.diff(np.searchsorted(word_starts, normalized.bounds))
        columns = [n_words, pa.array(matches, pa.list_(_MATCH_TYPE))]
        return pa.StructArray.from_arrays(columns, fields=list(_SCAN_TYPE))

    def _matches(
        self, normalized: NormalizedTextBatch
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, end, notice_idx, edits)`` for each match.

        A fuzzy match is dropped if it overlaps a better match of the same notice.
        """
        candidates = {
            (notice_idx, last_pos + 1 - seed_end, int(normalized.text_at(last_pos)))
            for last_pos, occurrences in self._seeds.iter(normalized.string)
            for notice_idx, seed_end in occurrences
        }
        verified = {
            self._verify(normalized, *candidate) for candidate in candidates
        } - {None}
        covered_positions = defaultdict(set)
        for edits, start, end, notice_idx in sorted(verified):
            if edits == 0 or covered_positions[notice_idx].isdisjoint(
                range(start, end)
            ):
                covered_positions[notice_idx].update(range(start, end))
                yield start, end, notice_idx, edits

    def _verify(
        self,
        normalized: NormalizedTextBatch,
        notice_idx: int,
        start: int,
        text_idx: int,
    ) -> tuple[int, int, int, int] | None:
        """Return ``(edits, start, end, notice_idx)`` for a match near ``start``, or ``None``."""
        phrase = self._phrases[notice_idx]
        max_edits = self._notices[notice_idx].max_edits
        batch_text, (text_start, text_end) = (
            normalized.string,
            normalized.bounds[text_idx : text_idx + 2].tolist(),
        )
        # The leading space lies outside the text's bounds, and the first text has none.
        window_start = max(start - max_edits - 1, text_start - 1)
        window_end = min(start + len(phrase) + max_edits + 1, text_end)
        window = (
            " " * (window_start < text_start)
            + batch_text[max(window_start, text_start) : window_end]
        )
        if start >= text_start and window.startswith(
            f" {phrase} ", start - 1 - window_start
        ):
            return 0, start, start + len(phrase), notice_idx
        match = self._patterns[notice_idx].search(window)
        if not match or not (matched_text := match[0].strip(" ")):
            return None
        start = window_start + window.index(matched_text, match.start())
        return sum(match.fuzzy_counts), start, start + len(matched_text), notice_idx


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches`` in text order for every row.

    Each match has ``start`` and ``end`` character offsets into the original text and the index of
    its first ``word`` (all zero-based), the notice's ``label`` and normalized ``phrase``, the
    number of ``edits``, and a ``score`` that is 1 for an exact match. Every occurrence of a phrase
    as consecutive words is an exact match.

    Null or empty text has no words and no matches, and long texts are not truncated. Rows are
    processed independently of each other and of their ids. Empty input returns no rows, and other
    columns are ignored.
    """
    scan_udf = make_text_udf(NoticeScanner(notices), _SCAN_TYPE, portion_bytes=2**18)
    return docs.select("doc_id", scan_udf("text").alias("scan")).select(
        "doc_id", "scan.*"
    )
