"""Corpus resampling to target domain weights, using soft domain assignments.

A classifier gives each document a posterior over the domains, so a document sampled ``rate`` times contributes
``rate * tokens * posterior`` expected tokens to each. Projected gradient descent finds nonnegative rates that
minimise the squared error between domain totals and targets. The rates stay in a distributed table: each step is
one aggregation, which returns a scalar per domain, followed by a column expression.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from rotorwear.llm.labels import MAX_EXAMPLES, sample_labelled_documents
from rotorwear.llm.stages import hint_shuffle_join, store
from rotorwear.llm.text import (
    TEXT_KEY,
    sequence_or_empty,
    select_keyed_texts,
    document_struct,
    text_or_empty,
    extract_words,
)

log = logging.getLogger(__name__)

# Naive Bayes treats words as independent evidence. Cap the effective word count to avoid overconfident posteriors.
_EVIDENCE_WORDS = 8
_WORD_BUCKETS = 1 << 15
_STEPS_PER_TABLE = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes classifier over hashed term frequencies. ``model`` is None with fewer than two ``domains``."""

    domains: tuple[str, ...]
    model: NaiveBayesModel | None

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``variant``, ``n_tokens`` (word count) and ``posterior`` for each row.

        The posterior follows the order of ``domains`` and is uniform for a text with no words.
        """
        features = _word_counts(select_keyed_texts(docs)).withColumn(
            "n_tokens", size("words").cast("long")
        )
        if self.model is None:
            return features.select(
                *TEXT_KEY,
                "n_tokens",
                array_repeat(lit(1.0), len(self.domains)).alias("posterior")
            )

        scored = self.model.transform(features).withColumn(
            "evidence", vector_to_array("rawPrediction")
        )
        damping = least("n_tokens", lit(_EVIDENCE_WORDS)) / greatest("n_tokens", lit(1))
        odds = transform(
            "evidence", lambda logit: exp((logit - array_max("evidence")) * damping)
        )
        total = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
        posterior = transform("odds", lambda x: x / total)
        return scored.withColumn("odds", odds).select(
            *TEXT_KEY, "n_tokens", posterior.alias("posterior")
        )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "domain",
    max_examples: int = MAX_EXAMPLES,
) -> DomainClassifier:
    """Fit a domain classifier on up to ``max_examples`` documents that have a domain in ``labels``."""
    examples = sample_labelled_documents(
        docs, labels, label_col, max_examples
    ).withColumn("label", col("label").cast("string"))
    domains = sorted(row.label for row in examples.select("label").distinct().collect())
    if len(domains) < 2:
        return DomainClassifier(tuple(domains), None)
    indexed_examples = examples.withColumn(
        "label", array_position(lit(domains), col("label")) - 1
    )
    estimator = NaiveBayes(smoothing=0.1, probabilityCol="", predictionCol="")
    return DomainClassifier(
        tuple(domains), estimator.fit(_word_counts(indexed_examples))
    )


def compute_sampling_rates(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    seed: int = 0,
) -> DataFrame:
    """Add a sampling ``rate`` and its stochastic rounding, ``n_copies``, to :meth:`DomainClassifier.classify` output.

    Targets split ``total_tokens`` (default: the corpus size) in proportion to ``weights``. Domains without a weight
    get a target of 0, and weights for domains unknown to the classifier are ignored. If no positive weight remains,
    fitting is skipped and each text is kept once. Rates are uncapped unless ``max_rate`` is set. Infeasible targets
    are approximated as closely as possible, with a warning. Null, empty and blank texts get a rate of 0; duplicate
    rows are counted separately.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights cannot be negative")
    rates = store(
        classifier.classify(docs).withColumn("rate", lit(min(1.0, max_rate))),
        "domain-posteriors",
    )
    domain_weights = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains], float
    )
    if domain_weights.any():
        rates = fit_sampling_rates(
            rates, domain_weights / domain_weights.sum(), total_tokens, max_rate
        )

    rates = rates.withColumn(
        "rate", when(col("n_tokens") > 0, col("rate")).otherwise(0.0)
    )
    uniform_sample = shiftrightunsigned(xxhash64(*TEXT_KEY, lit(seed)), 11) / float(
        1 << 53
    )
    return rates.withColumn("n_copies", floor(col("rate") + uniform_sample))


def resample_documents(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Emit each document ``n_copies`` times (possibly zero), as given by :func:`compute_sampling_rates`."""
    copy_counts = rates.select(struct(*TEXT_KEY).alias("key"), "n_copies").distinct()
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("variant"),
    )
    joined = docs.select(document_struct(), join_key.alias("key")).join(
        hint_shuffle_join(copy_counts), "key"
    )
    return joined.select(
        "document", explode(sequence_or_empty(1, col("n_copies")))
    ).select("document.*")


def fit_sampling_rates(
    rates: DataFrame,
    proportions: np.ndarray,
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Fit ``rate`` so that the expected token counts per domain match ``proportions`` of ``total_tokens``.

    Residuals are preconditioned with the inverse of the domain overlap matrix, which makes 1 the optimal step size
    however soft the assignments are. Iteration stops when no total changes by more than ``tolerance`` times the token
    budget, or after ``max_steps``. If a total misses its target by more than that, a warning logs totals and targets.
    """
    posteriors = [col("posterior")[domain] for domain in range(len(proportions))]
    overlap = _token_sums(
        rates, [a * b for a in posteriors for b in posteriors]
    ).reshape(len(proportions), -1)
    targets = proportions * (overlap.sum() if total_tokens is None else total_tokens)
    preconditioner = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True)

    domain_rates = [col("rate") * prob for prob in posteriors]
    prev_totals, totals = np.full(len(proportions), np.inf), _token_sums(
        rates, domain_rates
    )
    for step in range(1, max_steps + 1):
        if (
            min(np.abs(totals - targets).max(), np.abs(totals - prev_totals).max())
            <= tolerance * targets.sum()
        ):
            break
        gradient = sum(
            prob * coef
            for prob, coef in zip(
                posteriors, (preconditioner @ (totals - targets)).tolist()
            )
        )
        rates = rates.withColumn(
            "rate", least(greatest(col("rate") - gradient, lit(0.0)), lit(max_rate))
        )
        if step % _STEPS_PER_TABLE == 0:
            rates = store(rates, "mixing-rates")
        prev_totals, totals = totals, _token_sums(rates, domain_rates)
    if np.abs(totals - targets).max() > tolerance * targets.sum():
        actual_tokens = totals.round(1).tolist()
        target_tokens = targets.round(1).tolist()
        log.warning(
            "The mix misses its targets: %s tokens by domain instead of %s",
            actual_tokens,
            target_tokens,
        )
    return rates


def _token_sums(df: DataFrame, exprs: Sequence[Column]) -> np.ndarray:
    sums = df.agg(*(F.sum(col("n_tokens") * expr) for expr in exprs)).first()
    return np.array([total or 0.0 for total in sums])


def _word_counts(texts: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=_WORD_BUCKETS, inputCol="words", outputCol="features"
    )
    return hashing_tf.transform(texts.withColumn("words", extract_words("text")))
