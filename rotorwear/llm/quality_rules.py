"""Interpretable rejection rules, learned from labelled documents by sequential covering.

As in RIPPER (Cohen, 1995), a rule is grown on two thirds of the examples by adding the threshold with the best
information gain, then pruned on the remaining third. Covered examples are removed before the next rule is grown.
All counts are Spark aggregations over the labelled documents, so only histograms are collected to the driver. The
resulting decision list is a single ``CASE`` expression. All row-level processing runs in the JVM.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    isnull,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from rotorwear.llm.labels import deduplicate_labels
from rotorwear.llm.rules import Condition, Rule
from rotorwear.llm.stages import Scratch, store
from rotorwear.llm.statistics import COUNTS, FEATURES, text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Candidate thresholds lie between log-scale bins that are about 6% wide.
_BINS_PER_LOG_UNIT = 16


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. The first matching rule rejects the document."""

    rules: tuple[Rule, ...]

    def reason(self) -> Column:
        """Return the description of the first matching rule, or null if the document passes."""
        reason_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            reason_expr = reason_expr.when(rule.column(), str(rule))
        return reason_expr


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality"
) -> DataFrame:
    """Learn a decision list from ``labels``, where 0 marks a bad document, and apply it to every row of ``docs``.

    Returns ``doc_id``, the counts from :func:`text_statistics`, ``base_failed``, ``kept`` and ``rejected_by`` (the
    matching rule). Documents with fewer than 20 words (including null and empty texts) or more than 30% repeated
    words fail the base rules. Only the base rules apply unless both label classes are present. Duplicate rows get
    identical results, and rows with a null ``doc_id`` are evaluated like any other.
    """
    raw_stats = text_statistics(docs).withColumn(
        "doc_id", col("document.doc_id").cast("long")
    )
    stats = store(
        raw_stats.drop("document").withColumn("base_failed", fails_base_rules()),
        "text-statistics",
    )
    with Scratch(docs.sparkSession) as scratch:
        examples = stats.filter("not base_failed").join(
            deduplicate_labels(labels, label_col), "doc_id"
        )
        decision_list = learn_decision_list(
            scratch.store(examples.withColumn("bad", col("label") == 0))
        )

    evaluated = stats.withColumn("rejected_by", decision_list.reason())
    is_kept = ~col("base_failed") & isnull("rejected_by")
    return evaluated.select(
        "doc_id", *COUNTS, "base_failed", is_kept.alias("kept"), "rejected_by"
    )


def fails_base_rules() -> Column:
    """Return whether a document is below the minimum word count or above the repetition limit."""
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str] = tuple(FEATURES),
    max_rules: int = 16,
    max_conditions: int = 4,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules from ``examples`` with a ``doc_id``, a boolean ``bad`` and non-negative ``features``.

    Learning stops when the next rule would reject fewer than ``min_support`` bad examples, or its precision on the
    pruning set is at most 50%. ``max_rules`` and ``max_conditions`` keep the list short enough to read.
    """
    rules = []
    while len(rules) < max_rules:
        in_pruning_set = pmod(xxhash64("doc_id", lit(len(rules))), lit(3)) == 0
        unpruned_rule = _grow_rule(
            examples.filter(~in_pruning_set), features, max_conditions, min_support
        )
        rule = _prune_rule(unpruned_rule, examples.filter(in_pruning_set))
        if not rule.conditions:
            break
        rules.append(rule)
        examples = examples.filter(~rule.column())
    return DecisionList(tuple(rules))


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int, min_support: int
) -> Rule:
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        candidates = list(
            _candidate_conditions(
                _histograms(examples.filter(rule.column()), features), min_support
            )
        )
        if not candidates:
            break
        _, _, n_good, condition = max(candidates)
        rule = rule.extended(condition)
        if not n_good:
            break
    return rule


def _histograms(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    """Collect the bad and good counts and the min and max value per bin, sorted by feature and bin."""
    values = examples.select("bad", *(col(name).cast("double") for name in features))
    bins = (
        values.unpivot("bad", list(features), "feature", "value")
        .groupBy("feature", floor(log("value") * _BINS_PER_LOG_UNIT))
        .agg(
            count_if("bad").alias("n_bad"),
            count_if(~col("bad")).alias("n_good"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )
    return sorted(bins.collect(), key=lambda row: (row.feature, row.least))


def _candidate_conditions(
    histograms: list[Row], min_support: int
) -> Iterator[tuple[float, float, int, Condition]]:
    """Yield (FOIL gain, relative bin gap, good examples covered, condition) for splits that improve precision."""
    for feature, group in groupby(histograms, lambda row: row.feature):
        bins = list(group)
        total_bad = sum(row.n_bad for row in bins)
        total_good = sum(row.n_good for row in bins)
        bad_below = good_below = 0
        for lower, upper in pairwise(bins):
            bad_below = bad_below + lower.n_bad
            good_below = good_below + lower.n_good
            split_counts = {
                False: (bad_below, good_below),
                True: (total_bad - bad_below, total_good - good_below),
            }
            for above, (n_bad, n_good) in split_counts.items():
                if n_bad >= min_support and n_bad * total_good > total_bad * n_good:
                    gain = n_bad * math.log2(
                        n_bad / (n_bad + n_good) * (total_bad + total_good) / total_bad
                    )
                    condition = Condition(
                        feature, above, (lower.greatest + upper.least) / 2
                    )
                    yield gain, 1 - lower.greatest / upper.least, n_good, condition


def _prune_rule(rule: Rule, examples: DataFrame) -> Rule:
    """Return the most precise prefix of ``rule`` on ``examples``, or an empty rule if its precision is at most 50%."""
    if not rule.conditions:
        return rule
    prefixes = [
        Rule(rule.conditions[:length]) for length in range(1, len(rule.conditions) + 1)
    ]
    aggs = [
        struct(count_if(prefix.column() & col("bad")), count_if(prefix.column()))
        for prefix in prefixes
    ]
    counts = dict(zip(prefixes, examples.agg(*aggs).first()))
    best_prefix = max(
        prefixes, key=lambda prefix: (counts[prefix][0] + 1) / (counts[prefix][1] + 2)
    )
    n_bad, n_covered = counts[best_prefix]
    if not n_covered:
        return rule
    return best_prefix if 2 * n_bad > n_covered else Rule()
