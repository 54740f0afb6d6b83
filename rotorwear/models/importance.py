"""Feature importance and partial dependence for fitted models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from rotorwear.functions.statistics import DEFAULT_SEED, deterministic_uniform
from rotorwear.functions.values import constant_array
from rotorwear.models.boosting import BoostedModel, TrainingSet
from rotorwear.models.diagnostics import mean_squared_error
from rotorwear.operators.frames import union_by_name
from rotorwear.operators.ranking import add_row_number
from rotorwear.session import create_local_relation


def rank_importances(scores: dict[str, float]) -> list[tuple[str, int]]:
    """Return ``(feature, rank)`` pairs, ranked from 1 by descending score with ties broken by name."""
    sorted_features = sorted(scores, key=lambda feature: (-scores[feature], feature))
    return [(feature, rank) for rank, feature in enumerate(sorted_features, start=1)]


def feature_importances(spark: SparkSession, model: BoostedModel) -> DataFrame:
    """Rank features by their share of the total error reduction from tree splits."""
    importances = model.importances()
    rows = [
        (feature, importances[feature], rank)
        for feature, rank in rank_importances(importances)
    ]
    return create_local_relation(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def with_shuffled_values(
    df: DataFrame, key: str, columns: tuple[str, ...], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``shuffled``, a struct of ``columns`` taken from another row, using each row as a source exactly once.

    Rows are numbered in random order. Each takes the values of the next row, and the last wraps around to the first.
    """
    random_df = df.withColumn(
        "_draw", deterministic_uniform(key, purpose="shuffle", seed=seed)
    )
    numbered_df = add_row_number(random_df, [], ["_draw", key], "_seat").drop("_draw")
    prev_row_number = when(col("_seat") > 1, col("_seat") - 1).otherwise(
        numbered_df.count()
    )
    shifted_df = numbered_df.select(
        prev_row_number.alias("_seat"), struct(*columns).alias("shuffled")
    )
    return numbered_df.join(shifted_df, "_seat").drop("_seat")


def permutation_importance(
    model: BoostedModel,
    test_df: DataFrame,
    keys: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rank features by the increase in MSE on ``test_df`` when each one is permuted across all rows."""
    features = model.preparation.inputs.features
    keyed_df = test_df.select(struct(*keys).alias("row_key"), "severity", *features)
    paired_df = with_shuffled_values(keyed_df, "row_key", features, seed)
    trials_df = paired_df.withColumn(
        "trial", explode(lit([None, *features]))
    ).withColumns(
        {
            name: when(col("trial") == name, col("shuffled")[name]).otherwise(col(name))
            for name in features
        }
    )
    errors = dict(
        model.predict(trials_df).groupBy("trial").agg(mean_squared_error()).collect()
    )
    if not errors:
        raise ValueError("There are no held-out rows to shuffle")
    base_mse = errors.pop(None)
    return create_local_relation(
        test_df.sparkSession,
        [
            (name, base_mse, errors[name], errors[name] - base_mse, rank)
            for name, rank in rank_importances(errors)
        ],
        "feature string, base_mse double, shuffled_mse double, mse_increase double, importance_rank int",
    )


def partial_dependence(model: BoostedModel, training_set: TrainingSet) -> DataFrame:
    """Compute the mean prediction over all training rows, fixing one numeric feature at a time at each of its levels.

    All rows in a cell have the same prediction, so the weighted cells are scored instead of the rows.
    """
    features = model.preparation.inputs.features

    def build_feature_grid(name: str) -> DataFrame:
        grouped_cells = training_set.cells.groupBy(
            *[other for other in features if other != name]
        )
        grid_df = grouped_cells.agg(F.sum("n_rows").alias("n_rows")).withColumn(
            "value", explode(constant_array(training_set.levels[name]))
        )
        return grid_df.withColumns({"feature": lit(name), name: col("value")})

    all_grids_df = union_by_name(map(build_feature_grid, training_set.levels))
    weighted_mean = F.sum(col("prediction") * col("n_rows")) / F.sum("n_rows")
    return (
        model.predict(all_grids_df)
        .groupBy("feature", "value")
        .agg(weighted_mean.alias("mean_prediction"))
    )
