"""Cross-validation and random search. Preprocessing is fitted per fold, and all fits run concurrently."""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, sqrt

from rotorwear.functions.statistics import DEFAULT_SEED
from rotorwear.models.boosting import BoostedModel, TrainingSet, TreeSettings
from rotorwear.models.diagnostics import mean_squared_error, r_squared
from rotorwear.models.preparation import SEVERITY_INPUTS
from rotorwear.operators.frames import union_by_name
from rotorwear.operators.training_rows import assign_folds
from rotorwear.session import materialize, map_concurrently, create_local_relation

# Hyperparameter grids for random search.
DEPTH_GRID = {"max_depth": range(3, 10)}
FULL_GRID = {
    **DEPTH_GRID,
    "learning_rate": [step / 20 for step in range(1, 20)],
    "n_trees": (50, 100, 150),
}

# Sentinel fold ID that matches no rows, so holding it out yields the full training set.
_NO_FOLD = -1


class CurvePoint(NamedTuple):
    """Validation and training MSE for one set of hyperparameters, averaged over the folds."""

    settings: TreeSettings
    cv_mse: float
    train_mse: float


@dataclass(frozen=True)
class SearchResult:
    """The candidates, their scores (negative cross-validated MSE), and the best one refitted on all training rows."""

    candidates: Sequence[TreeSettings]
    scores: Sequence[float]
    best_index: int
    model: BoostedModel

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate, with its hyperparameters and score."""
        rows = [
            (
                index + 1,
                settings.max_depth,
                settings.learning_rate,
                settings.n_trees,
                score,
                index == self.best_index,
            )
            for index, (settings, score) in enumerate(zip(self.candidates, self.scores))
        ]
        schema = "candidate_no int, max_depth int, learning_rate double, n_trees int, cv_score double, is_best boolean"
        return create_local_relation(spark, rows, schema)


class TooFewFoldsError(ValueError):
    """Raised when there are too few non-empty folds to cross-validate."""


def sample_candidates(
    grid: Mapping[str, Sequence],
    n: int = 2,
    seed: int = DEFAULT_SEED,
    defaults: TreeSettings = TreeSettings(),
) -> list[TreeSettings]:
    """Sample grid points without replacement; hyperparameters not in the grid come from ``defaults``."""
    points = random.Random(seed).sample(list(product(*grid.values())), n)
    return [replace(defaults, **dict(zip(grid, point))) for point in points]


def out_of_fold_predictions(
    df: DataFrame,
    train_sets: Mapping[int, TrainingSet],
    candidates: Sequence[TreeSettings],
) -> list[DataFrame]:
    """For each candidate, predict every row with a model trained without that row's ``fold``."""

    def predict_fold(fold_id: int) -> list[DataFrame]:
        models = map_concurrently(df.sparkSession, train_sets[fold_id].fit, candidates)
        return [model.predict(df.filter(col("fold") == fold_id)) for model in models]

    return [
        union_by_name(fold_dfs)
        for fold_dfs in zip(
            *map_concurrently(df.sparkSession, predict_fold, train_sets)
        )
    ]


def fold_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean squared error of each fold."""
    return predictions.groupBy("fold").agg(mean_squared_error().alias("fold_mse"))


def cross_validate(
    df: DataFrame,
    keys: Sequence[str],
    n_folds: int = 3,
    settings: TreeSettings = TreeSettings(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``fold`` based on ``keys`` and an out-of-fold ``prediction`` to cleaned rows, and materialize them."""
    df = materialize(assign_folds(df, keys, n_folds, seed))
    (predictions,) = out_of_fold_predictions(
        df, _training_sets(df, _get_fold_ids(df)), [settings]
    )
    return materialize(predictions)


def cross_validate_by_group(
    df: DataFrame, group_columns: Mapping[str, str], n_folds: int = 3
) -> DataFrame:
    """Run group k-fold cross-validation once per grouping, such as turbine or site.

    ``group_columns`` maps each grouping's name to its key column. All rows of a group are held out together.
    A grouping with fewer than two non-empty folds gets null metrics.
    """

    def evaluate_grouping(grouping: str) -> tuple:
        try:
            scored = cross_validate(df, [group_columns[grouping]], n_folds)
        except TooFewFoldsError:
            return grouping, 0, None, None
        return (
            grouping,
            *scored.agg(count("*"), sqrt(mean_squared_error()), r_squared()).first(),
        )

    metrics = map_concurrently(df.sparkSession, evaluate_grouping, group_columns)
    return create_local_relation(
        df.sparkSession,
        metrics,
        "held_out string, n_rows bigint, rmse double, r_squared double",
    )


def random_search(
    train: DataFrame,
    keys: Sequence[str],
    candidates: Sequence[TreeSettings],
    n_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> SearchResult:
    """Score the candidates on the same folds of ``train``, and refit the best on the full training set.

    Ties are broken by candidate order.
    """
    df = materialize(
        assign_folds(train, keys, n_folds, seed).select(
            "fold", *SEVERITY_INPUTS.columns
        )
    )

    def score(predictions: DataFrame) -> float:
        return -fold_errors(predictions).agg(avg("fold_mse")).first()[0]

    train_sets = _training_sets(df, [*_get_fold_ids(df), _NO_FOLD])
    full_train_set = train_sets.pop(_NO_FOLD)
    scores = map_concurrently(
        df.sparkSession, score, out_of_fold_predictions(df, train_sets, candidates)
    )
    best_index = scores.index(max(scores))
    return SearchResult(
        candidates, scores, best_index, full_train_set.fit(candidates[best_index])
    )


def tune_tree_count(
    train: DataFrame,
    keys: Sequence[str],
    candidates: Sequence[TreeSettings],
    n_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> tuple[list[CurvePoint], BoostedModel]:
    """Cross-validate each candidate at every tree count, and refit the best on all of ``train``.

    Points are sorted by validation MSE; ties prefer fewer trees, then lower depth. No fold may be empty.
    """
    df = materialize(
        assign_folds(train, keys, n_folds, seed).select(
            "fold", *SEVERITY_INPUTS.columns
        )
    )
    train_sets = _training_sets(
        df, [*_get_fold_ids(df, at_least=max(n_folds, 2)), _NO_FOLD]
    )
    full_train_set = train_sets.pop(_NO_FOLD)

    def compute_curve(settings: TreeSettings) -> list[CurvePoint]:
        def evaluate_fold(fold_id: int) -> list[list[float]]:
            model = train_sets[fold_id].fit(settings)
            is_validation = col("fold") == fold_id
            return [
                model.errors_by_tree(df.filter(predicate))
                for predicate in (is_validation, ~is_validation)
            ]

        mean_errors = np.mean(
            map_concurrently(df.sparkSession, evaluate_fold, train_sets), axis=0
        ).T.tolist()
        return [
            CurvePoint(replace(settings, n_trees=n), *errors)
            for n, errors in enumerate(mean_errors, start=1)
        ]

    points = [
        point
        for curve in map_concurrently(df.sparkSession, compute_curve, candidates)
        for point in curve
    ]
    points.sort(
        key=lambda point: (
            point.cv_mse,
            point.settings.n_trees,
            point.settings.max_depth,
        )
    )
    return points, full_train_set.fit(points[0].settings)


def _get_fold_ids(df: DataFrame, at_least: int = 2) -> list[int]:
    fold_ids = sorted(row.fold for row in df.select("fold").distinct().collect())
    if len(fold_ids) < at_least:
        raise TooFewFoldsError(
            f"Cross-validation needs rows in at least {at_least} folds"
        )
    return fold_ids


def _training_sets(df: DataFrame, holdout_ids: Sequence[int]) -> dict[int, TrainingSet]:
    return dict(
        zip(
            holdout_ids,
            TrainingSet.build_each(
                df, [col("fold") != fold_id for fold_id in holdout_ids]
            ),
        )
    )
