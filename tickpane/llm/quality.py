"""Document quality filters with cutoffs calibrated to bound the false rejection rate.

Each rule computes a ratio, such as the fraction of words in repeated phrases, and rejects documents
above a cutoff. The rules and the cutoff grid are fixed in advance, so the labeled documents are a
true holdout set. For each stratum, rule and cutoff, an exact binomial test checks whether too many
good documents would be rejected (Learn then Test; Angelopoulos et al., 2021). The significance
level is Bonferroni-corrected across strata and rules. A rule's cutoffs are nested, so they form a
fixed sequence of tests that needs no further correction. Only built-in Spark expressions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exp,
    explode,
    expr,
    factorial,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    map_from_arrays,
    map_from_entries,
    max_by,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tickpane.llm.support.staging import persist_to_scratch, variant
from tickpane.llm.support.words import WORD_PATTERN, split_words

# Maps each rule to the (numerator, denominator) metric columns of its ratio.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
_SYMBOL = r"[#*$%&|<>]"
_CAPITAL = r"\p{Lu}"
_WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class RiskLimit:
    """Upper bound on each stratum's ``false_rejection`` rate at the given ``confidence`` level.

    The bound assumes that the labeled documents are a random sample. Cutoffs are multiples of
    ``1 / grid_steps``.
    """

    false_rejection: float = 0.1
    confidence: float = 0.95
    grid_steps: int = 100


def compute_quality_metrics(docs: DataFrame, stratum: Column) -> DataFrame:
    """Return ``doc_id``, ``variant``, ``stratum`` and the quality metrics for every row.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_lines`` (lines
    containing a word), ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words``
    (words in a trigram that occurs more than once). All are 0 for null or empty text. Long texts
    are not truncated, rows are processed independently of each other and of their ids, and other
    columns are ignored.
    """
    text = coalesce("text", lit(""))
    words = col("words")
    lines = col("lines")
    non_whitespace = text
    for character in _WHITE_SPACE:
        non_whitespace = replace(non_whitespace, lit(character))
    tokenized_df = docs.select(
        "doc_id",
        variant(),
        stratum.alias("stratum"),
        length(non_whitespace).cast("long").alias("word_chars"),
        regexp_count(text, lit(_SYMBOL)).cast("long").alias("n_symbols"),
        regexp_count(text, lit(_CAPITAL)).cast("long").alias("n_capitals"),
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(col("triples")),
    }
    return (
        tokenized_df.withColumn("triples", _sorted_trigrams(words))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop("words", "lines", "triples")
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Select a ``cutoff`` per ``stratum`` and ``rule``, with its ``p_value`` and rejection counts.

    Among the cutoffs that pass the test, the one with the fewest errors on the labeled data is
    chosen, with ties going to the most permissive. A rule has no row for a stratum if no cutoff
    both passes and rejects more bad documents than good ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null labels and ids are
    ignored, a document with conflicting labels is treated as good, and duplicate texts count once.
    A null stratum is treated like any other.
    """
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    labeled_df = metrics.join(
        labels_by_doc.agg(F.max("quality").alias("good")), "doc_id"
    )
    metric_columns = sorted({name for pair in RULES.values() for name in pair})
    deduplicated_df = labeled_df.groupBy("stratum", "variant", *metric_columns).agg(
        F.max("good").alias("good")
    )
    first_passing_steps = (
        _first_passing_step(rule, limit.grid_steps) for rule in RULES
    )
    step_by_rule = map_from_arrays(lit(list(RULES)), array(*first_passing_steps))
    histogram_df = (
        deduplicated_df.select(
            "stratum", "good", explode(step_by_rule).alias("rule", "level")
        )
        .groupBy("stratum", "rule", "level")
        .agg(F.sum("good").alias("good"), count_if(col("good") == 0).alias("bad"))
    )
    histogram_df = persist_to_scratch(histogram_df)
    n_tests = len(RULES) * max(histogram_df.select("stratum").distinct().count(), 1)

    is_rejected = (col("level") > col("step")).cast("long")
    candidates_df = (
        histogram_df.withColumn(
            "step", explode(sequence(lit(0), lit(limit.grid_steps)))
        )
        .groupBy("stratum", "rule", "step")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(is_rejected * col("good")).alias("good_rejected"),
            F.sum(is_rejected * col("bad")).alias("bad_rejected"),
        )
    )
    risk_per_rule = limit.false_rejection / len(RULES)
    p_value = binomial_cdf(col("good_rejected"), col("n_good"), risk_per_rule)
    gain = col("bad_rejected") - col("good_rejected")
    valid_df = candidates_df.withColumn("p_value", p_value).filter(
        (col("p_value") <= (1 - limit.confidence) / n_tests) & (gain > 0)
    )
    cutoff = (col("step") / limit.grid_steps).alias("cutoff")
    candidate = struct(cutoff, "p_value", "n_good", "good_rejected", "bad_rejected")
    best = max_by(candidate, struct(gain, "step")).alias("best")
    return (
        valid_df.groupBy("stratum", "rule")
        .agg(best)
        .select("stratum", "rule", "best.*")
    )


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add a ``failed_rules`` column to ``metrics``; it is empty for strata without cutoffs."""
    cutoff_by_rule = map_from_entries(collect_list(struct("rule", "cutoff")))
    # Materialize so that Spark knows the size and can broadcast it or split a skewed stratum.
    strata_df = persist_to_scratch(
        cutoffs.groupBy(col("stratum").alias("of")).agg(cutoff_by_rule.alias("cutoffs"))
    )
    failures = [
        when(try_divide(*RULES[rule]) > try_element_at("cutoffs", lit(rule)), rule)
        for rule in RULES
    ]
    joined_df = metrics.join(
        strata_df, metrics["stratum"].eqNullSafe(strata_df["of"]), "left"
    )
    return joined_df.select(
        metrics["*"], array_compact(array(*failures)).alias("failed_rules")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return P(X <= successes), or 1 if ``successes`` is above the mean, where no test passes.

    The sum is truncated ten standard deviations below the largest term. Terms decay so quickly that
    the rest do not affect the result at double precision.
    """
    largest_term = exp(
        _log_factorial(trials)
        - _log_factorial(successes)
        - _log_factorial(trials - successes)
        + successes * math.log(probability)
        + (trials - successes) * math.log1p(-probability)
    )

    def add_term(acc: Column, count: Column) -> Column:
        next_term = (
            acc["term"]
            * count
            / (trials - count + 1)
            * ((1 - probability) / probability)
        )
        return struct(
            (acc["total"] + acc["term"]).alias("total"), next_term.alias("term")
        )

    lower_bound = greatest(successes - ceil(10 * sqrt(successes)), lit(0))
    initial = struct(lit(0.0).alias("total"), largest_term.alias("term"))
    total = aggregate(sequence(successes, lower_bound), initial, add_term)["total"]
    return when(successes <= trials * probability, total).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    stirling = x * log(x) - x + log(2 * math.pi * x) / 2 + series
    return when(n <= 20, log(factorial(n))).otherwise(stirling)


def _first_passing_step(rule: str, steps: int) -> Column:
    """Return the lowest grid step at which a document passes the rule."""
    numerator, denominator = RULES[rule]
    return expr(
        f"({steps} * {numerator} + greatest({denominator}, 1) - 1) div greatest({denominator}, 1)"
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return the hash and position of every word trigram, sorted so duplicates are adjacent."""

    def build_trigram(word: Column, position: Column) -> Column:
        phrase = concat_ws(" ", word, words[position + 1], words[position + 2])
        return struct(xxhash64(phrase).alias("phrase"), position.alias("at"))

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(first_words, build_trigram))


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            get(trigrams, index + offset)["phrase"] for offset in (-1, 1)
        )
        return (trigram["phrase"] == prev_hash) | (trigram["phrase"] == next_hash)

    starts = F.filter(trigrams, is_repeated)["at"]
    covered_positions = flatten(
        transform(starts, lambda pos: array(pos, pos + 1, pos + 2))
    )
    return size(array_distinct(covered_positions))
