"""Brute-force reference implementations of the corpus operators."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

from tests.llm.corpora import ascii_lower, words


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    return min(_last_dp_row(pattern, text, [0] * (len(text) + 1)))


def edit_distance(source: str, target: str) -> int:
    return _last_dp_row(source, target, list(range(len(target) + 1)))[-1]


def _last_dp_row(pattern: str, text: str, row: list[int]) -> list[int]:
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def jaccard_components(
    rows: list[tuple], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    """Return each row's ID, shingle count, connected component and neighbor count."""
    shingle_sets = []
    for _, text in rows:
        tokens = words(ascii_lower(text))
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)

    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and is_similar(left, right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    results = []
    for start, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in neighbors[node]
            } - visited
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        results.append(
            (
                doc_id,
                len(shingle_sets[start]),
                min(ids, default=None),
                len(neighbors[start]),
            )
        )
    return results


def remove_repeated_words(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return each row's ID, word count, removed word count and remaining words."""

    def sliding_windows(doc_id: int | None, tokens: list[str]) -> list[tuple[int, str]]:
        starts = range(0 if doc_id is None else len(tokens) - window_size + 1)
        return [
            (start, " ".join(tokens[start : start + window_size])) for start in starts
        ]

    first_doc_ids = {}
    for doc_id, text in rows:
        for _, passage in sliding_windows(doc_id, words(text)):
            first_doc_ids[passage] = min(doc_id, first_doc_ids.get(passage, doc_id))
    results = []
    for doc_id, text in rows:
        tokens, removed_positions = words(text), set()
        for start, passage in sliding_windows(doc_id, tokens):
            if first_doc_ids[passage] < doc_id:
                removed_positions.update(range(start, start + window_size))
        remaining_words = [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
        results.append((doc_id, len(tokens), len(removed_positions), remaining_words))
    return results


class KneserNey:
    """Textbook recursive implementation of the interpolated modified Kneser-Ney model."""

    BEGIN, END = " begin", " end"

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {
            length: self._discounts(counts) for length, counts in self.counts.items()
        }
        self.total = Counter()
        self.freed = defaultdict(float)
        for length, counts in self.counts.items():
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [self.BEGIN] * (self.order - 1) + words(ascii_lower(text)) + [self.END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    @staticmethod
    def _discounts(counts: Counter) -> list[float]:
        n = Counter(counts.values())
        if n[1] and n[2] and n[3]:
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        if not self.total[context]:
            return lower_order_prob
        count = self.counts[len(ngram)][ngram]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted_count + self.freed[context] * lower_order_prob) / self.total[
            context
        ]

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
