"""Document quality scoring with a sparse rule ensemble, based on RuleFit (Friedman and Popescu, 2008).

Each root-to-node path in a shallow tree is a conjunctive rule over the text statistics. A lasso logistic regression
selects a sparse subset of the rules, which is compiled into a single column expression, so scoring needs neither a
shuffle nor a Python UDF.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit, when

from rotorwear.functions.statistics import deterministic_uniform
from rotorwear.llm.labels import MAX_EXAMPLES, sample_labelled_documents
from rotorwear.llm.rules import Condition, Rule
from rotorwear.llm.stages import Scratch
from rotorwear.llm.statistics import FEATURES, SEGMENT_WORDS, text_statistics
from rotorwear.llm.text import pushdown_barrier

THRESHOLD = 0.7


@dataclass(frozen=True)
class RuleEnsemble:
    """Quality model whose log-odds are an intercept plus the weights of all matching rules."""

    intercept: float
    terms: tuple[tuple[Rule, float], ...] = ()

    def probability(self) -> Column:
        """Return the probability of good quality as an expression over the :func:`text_statistics` columns."""
        weights = (
            when(rule.column(), weight).otherwise(0.0) for rule, weight in self.terms
        )
        return 1 / (1 + exp(-sum(weights, lit(self.intercept))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] for every row, including those with null or duplicate ids.

        The score depends only on the text. Null and empty texts are scored with all statistics set to 0.
        """
        doc_id = col("document.doc_id").cast("long").alias("doc_id")
        return text_statistics(docs).select(doc_id, self.probability().alias("score"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the documents whose score is at least ``threshold``."""
        scored = text_statistics(docs).select(
            "document", pushdown_barrier(self.probability()).alias("score")
        )
        return scored.filter(col("score") >= threshold).select("document.*")


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = 16,
    max_depth: int = 4,
    penalty: float = 0.002,
    jitter: float = 0.15,
) -> RuleEnsemble:
    """Fit a rule ensemble on up to ``max_examples`` labelled documents, where label 0 is negative (low quality).

    A larger L1 ``penalty`` selects fewer rules. Features are perturbed by up to a ``jitter`` fraction to favour split
    thresholds with a wide margin. With no negative examples every document scores 1, and with only negatives, 0.
    Otherwise, each long positive example is augmented with a synthetic negative that simulates a repeated passage.
    """

    def add_jitter(feature: str) -> Column:
        return (
            col(feature)
            * (1 + jitter * (2 * deterministic_uniform(*FEATURES, purpose=feature) - 1))
        ).alias(feature)

    stats = text_statistics(
        sample_labelled_documents(docs, labels, label_col, max_examples)
    )
    with Scratch(docs.sparkSession) as scratch:
        labelled = scratch.store(
            stats.select(
                (col("document.label") != 0).cast("double").alias("label"), *FEATURES
            )
        )
        n_examples, n_negatives = labelled.agg(
            count("*"), count_if(col("label") == 0)
        ).first()
        if n_negatives in (0, n_examples):
            return RuleEnsemble(-math.inf if n_negatives else math.inf)

        examples = labelled.unionByName(
            _synthesize_repetitive_negatives(labelled)
        ).select("label", *map(add_jitter, FEATURES))
        # Sort the bounded sample in a single partition so that the trees do not depend on input partitioning.
        examples = scratch.store(
            examples.repartition(1).sortWithinPartitions(*examples.columns)
        )
        forest = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            maxBins=1024,
            featureSubsetStrategy="0.6",
            seed=0,
        ).fit(_with_features(examples, map(col, FEATURES)))
        rules = sorted(
            {
                rule
                for tree in forest.trees
                for rule in _extract_rules(tree._java_obj.rootNode(), Rule())
            }
        )
        if not rules:
            return RuleEnsemble(math.log((n_examples - n_negatives) / n_negatives))

        # Collapse examples with the same label and matching rules into one weighted row for the regression.
        weighted_examples = (
            _with_features(examples, (rule.column() for rule in rules))
            .groupBy("label", "features")
            .count()
        )
        lasso = LogisticRegression(
            elasticNetParam=1.0,
            regParam=penalty,
            weightCol="count",
            maxIter=50,
            tol=1e-4,
        )
        model = lasso.fit(
            scratch.store(
                weighted_examples.coalesce(1).sortWithinPartitions("label", "features")
            )
        )
    terms = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, tuple((rule, weight) for rule, weight in terms if weight)
    )


def _synthesize_repetitive_negatives(examples: DataFrame) -> DataFrame:
    """Create a negative with ``repeat_share`` set to 1 from each positive example at least two segments long.

    A long repeated passage differs from clean prose only in ``repeat_share``. If every repetitive text in the
    training data has few distinct words, the trees would not otherwise learn to split on that feature.
    """
    long_positives = examples.filter(
        (col("label") == 1) & (col("n_words") >= 2 * SEGMENT_WORDS)
    )
    return long_positives.withColumns({"label": lit(0.0), "repeat_share": lit(1.0)})


def _with_features(examples: DataFrame, feature_cols: Iterator[Column]) -> DataFrame:
    vector = array_to_vector(array(*(column.cast("double") for column in feature_cols)))
    return examples.select("label", vector.alias("features"))


def _extract_rules(node, rule: Rule) -> Iterator[Rule]:
    """Yield a rule for each descendant of an MLlib tree ``node``, given the ``rule`` for the path to that node."""
    if node.numDescendants():
        split = node.split()
        feature = FEATURES[split.featureIndex()]
        threshold = split.threshold()
        for is_above, child in ((False, node.leftChild()), (True, node.rightChild())):
            child_rule = Rule(
                tuple(
                    sorted((*rule.conditions, Condition(feature, is_above, threshold)))
                )
            )
            yield child_rule
            yield from _extract_rules(child, child_rule)
