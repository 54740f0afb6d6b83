"""Tests for the modelling utilities on synthetic turbines with a known severity function."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    size,
    var_pop,
    when,
)

from rotorwear.models import diagnostics, selection
from rotorwear.models.baseline import score_linear_baseline
from rotorwear.models.boosting import (
    BoostedModel,
    TrainingSet,
    TreeSettings,
    fit_severity_model,
)
from rotorwear.models.extended import compare_feature_sets
from rotorwear.models.importance import partial_dependence, rank_importances
from rotorwear.models.power_baseline import PowerBaseline
from rotorwear.models.preparation import Preparation
from rotorwear.operators.preprocessing import learn_categories, one_hot
from rotorwear.operators.training_rows import train_test_split
from rotorwear.session import materialize, create_local_relation
from tests.support import assert_same_rows

SMALL_TREE_SETTINGS = TreeSettings(max_depth=3, n_trees=4)
FEATURE_SCHEMA = "rain_wind_log double, turbine_age int, turbulence_turbine_log double, wtg_model_id bigint"


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic rows where severity is linear in ``rain_wind_log``, plus 0.5 for turbine model 10."""
    rng, records = random.Random(3), []
    for i in range(600):
        rain_wind_log = rng.uniform(10, 14)
        model_id = rng.choice([2, 10, 100])
        age = None if i % 10 == 0 else rng.randrange(3000)
        records.append(
            (
                i,
                rain_wind_log / 2 - 3 + 0.5 * (model_id == 10),
                rain_wind_log,
                age,
                rng.uniform(1, 5),
                model_id,
            )
        )
    return materialize(
        create_local_relation(
            spark, records, f"id bigint, severity double, {FEATURE_SCHEMA}"
        )
    )


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet.build(rows)


@pytest.fixture(scope="module")
def model(training):
    return training.fit(SMALL_TREE_SETTINGS)


def test_model_learns_known_severity_function(rows, model):
    assert model.predict(rows).agg(diagnostics.r_squared()).first()[0] > 0.95
    importances = model.importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert rank_importances(importances)[:2] == [
        ("rain_wind_log", 1),
        ("wtg_model_id", 2),
    ]


@pytest.mark.parametrize("learning_rate", [0.2, 0.9])
def test_error_reductions_sum_to_total_sse_reduction(rows, training, learning_rate):
    fitted = training.fit(
        TreeSettings(max_depth=2, n_trees=3, learning_rate=learning_rate)
    )
    sse_reduction = (var_pop("severity") - diagnostics.mean_squared_error()) * count(
        "*"
    )
    assert sum(fitted.error_reductions().values()) == pytest.approx(
        fitted.predict(rows).agg(sse_reduction).first()[0]
    )


def test_model_learns_offset_for_rare_category(spark):
    records = [
        (2.0 + i % 2 + (i < 20), float(i % 2), 0, 0.0, int(i < 20)) for i in range(2000)
    ]
    fleet = create_local_relation(spark, records, f"severity double, {FEATURE_SCHEMA}")
    scored = fit_severity_model(fleet, TreeSettings(max_depth=2, n_trees=1)).predict(
        fleet
    )
    assert scored.agg(diagnostics.mean_squared_error()).first()[0] == pytest.approx(0)


def test_power_baseline_learns_narrow_wind_sector(spark):
    in_wake = col("wind_dir").between(118, 128)
    conditions = (
        spark.range(3600)
        .select((col("id") / 10).alias("wind_dir"))
        .withColumns(
            {
                name: lit(8.0)
                for name in ("wind_speed", "turbulence", "tem_out", "elevation_m")
            }
        )
        .withColumns({"life_year": lit(1), "wtg_model_id": lit(1)})
        .withColumn("power_kw", when(in_wake, 600.0).otherwise(1000.0))
    )
    baseline = PowerBaseline.fit(conditions, TreeSettings(max_depth=3, n_trees=1))
    predicted_kw = dict(
        baseline.predict(conditions).groupBy(in_wake).avg("expected_kw").collect()
    )
    assert predicted_kw == pytest.approx({True: 600, False: 1000}, abs=50)


def test_one_hot_supports_high_cardinality(spark):
    df = spark.range(12_000)
    one_hot_col = one_hot("id", learn_categories(df, "id"))
    encoded = df.filter("id = 11000").select(
        size(one_hot_col), array_position(one_hot_col, 1)
    )
    assert encoded.collect() == [(12_000, 11_001)]


def test_aggregated_training_set_preserves_totals_and_preprocessing(rows, training):
    totals = training.cells.agg(F.sum("n_rows"), F.sum(col("n_rows") * col("severity")))
    assert_same_rows(totals, rows.agg(count("*"), F.sum("severity")))
    expected = Preparation.learn(rows)
    assert (training.preparation.medians, training.preparation.categories) == (
        expected.medians,
        [2, 10, 100],
    )
    assert_same_rows(training.preparation.scales.values(), expected.scales.values())


def test_tree_fit_on_aggregated_data_predicts_row_mean_per_leaf(rows, training):
    leaves = (
        training.fit(TreeSettings(max_depth=3, n_trees=1))
        .predict(rows)
        .groupBy("prediction")
        .avg("severity")
    )
    predictions, means = zip(*leaves.collect())
    assert len(means) == 8 and predictions == pytest.approx(means)


def test_predict_imputes_medians_and_ignores_unseen_categories(spark, model):
    medians = model.preparation.medians
    cases = [
        (None, 100, float("nan"), None),
        (medians["rain_wind_log"], 100, medians["turbulence_turbine_log"], 555),
        (1e9, None, -1e9, 2),
    ]
    missing, imputed, extreme = (
        row.prediction
        for row in model.predict(
            create_local_relation(spark, cases, FEATURE_SCHEMA)
        ).collect()
    )
    assert missing == imputed and math.isfinite(extreme)


def test_save_and_load_preserves_predictions(spark, rows, model, tmp_path):
    assert not BoostedModel.is_saved(spark, str(tmp_path))
    model.save(str(tmp_path))
    reloaded = BoostedModel.load(spark, str(tmp_path))
    assert (
        BoostedModel.is_saved(spark, str(tmp_path))
        and reloaded.preparation == model.preparation
    )
    assert reloaded.predict(rows).collect() == model.predict(rows).collect()


def test_fit_is_independent_of_partitioning(rows, model):
    assert_same_rows(
        fit_severity_model(rows.repartition(5), SMALL_TREE_SETTINGS).predict(rows),
        model.predict(rows),
    )


def test_constant_labels_give_constant_model_and_empty_input_raises(rows):
    constant_df = rows.withColumns(
        {"severity": lit(3.0), "turbine_age": lit(None).cast("int")}
    )
    constant_model = fit_severity_model(constant_df, TreeSettings(n_trees=2))
    assert set(constant_model.importances().values()) == {0.0}
    assert {row.prediction for row in constant_model.predict(rows).collect()} == {3.0}
    with pytest.raises(ValueError, match="no rows to learn severity from"):
        fit_severity_model(rows.filter("id < 0"))


def test_cross_validation_does_not_leak_held_out_labels(rows):
    original = selection.cross_validate(
        rows, ["id"], n_folds=2, settings=SMALL_TREE_SETTINGS
    )
    corrupted = original.drop("prediction").withColumn(
        "severity", expr("if(fold = 0, 99, severity)")
    )
    rescored = selection.cross_validate(
        corrupted, ["id"], n_folds=2, settings=SMALL_TREE_SETTINGS
    )
    assert_same_rows(
        *(
            scored.filter("fold = 0").select("id", "prediction")
            for scored in (rescored, original)
        )
    )
    assert {row.prediction for row in rescored.filter("fold = 1").collect()} == {99.0}


def test_single_site_cannot_be_held_out(rows):
    report = selection.cross_validate_by_group(
        rows.withColumn("site", lit("AVO")), {"site": "site"}
    )
    assert_same_rows(report, [("site", 0, None, None)])


def test_random_search_refits_only_best_candidate(rows, monkeypatch):
    fit_calls, original_fit = [], TrainingSet.fit
    monkeypatch.setattr(
        TrainingSet,
        "fit",
        lambda self, settings: fit_calls.append(settings)
        or original_fit(self, settings),
    )
    search = selection.random_search(
        rows, ["id"], [TreeSettings(max_depth=1, n_trees=1), SMALL_TREE_SETTINGS]
    )
    assert search.scores[0] < search.scores[1] < 0
    assert (search.best_index, search.model.trees.getNumTrees) == (
        1,
        SMALL_TREE_SETTINGS.n_trees,
    )
    assert len(fit_calls) == 2 * 3 + 1


def test_sampled_candidates_are_distinct_deterministic_grid_points():
    candidates = selection.sample_candidates(selection.FULL_GRID, 40)
    assert len(set(candidates)) == 40 and candidates == selection.sample_candidates(
        selection.FULL_GRID, 40
    )
    for param, allowed in selection.FULL_GRID.items():
        assert {getattr(candidate, param) for candidate in candidates} <= set(allowed)


def test_equal_importances_are_ranked_by_name():
    assert rank_importances({"c": 0.2, "b": 0.4, "a": 0.4}) == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]


def test_partial_dependence_matches_brute_force_scoring(rows, training, model):
    curve = (
        partial_dependence(model, training)
        .filter("feature = 'rain_wind_log'")
        .orderBy("value")
        .collect()
    )
    _, values, predictions = zip(*curve)
    assert np.polyfit(values, predictions, 1)[0] == pytest.approx(0.5, abs=0.06)
    (expected,) = (
        model.predict(rows.withColumn("rain_wind_log", lit(curve[9].value)))
        .agg(avg("prediction"))
        .first()
    )
    assert curve[9].mean_prediction == pytest.approx(expected)


def test_only_informative_features_reduce_mse(rows):
    hail = col("id") % 2
    augmented = rows.withColumns(
        {"hail": hail, "noise": F.hash("id"), "severity": col("severity") + hail}
    )
    report = compare_feature_sets(
        train_test_split(augmented, ["id"]),
        {"hail": ["hail"], "noise": ["noise"]},
        SMALL_TREE_SETTINGS,
    )
    gains = {row.feature_set: row.mse_gain for row in report.collect()}
    assert gains["base"] == 0 and abs(gains["noise"]) < 0.05
    assert min(gains["hail"], gains["all"]) > 0.15


def test_linear_baseline_scores_no_rows_when_feature_is_constant(rows):
    assert score_linear_baseline(
        rows.withColumn("rain_wind_log", lit(12.3)), rows
    ).isEmpty()


def test_regression_metrics_match_hand_computed_values(spark):
    scored = [(2.0, 3.0, False), (4.0, 4.0, False), (3.0, 1.0, True)]
    df = create_local_relation(
        spark, scored, "severity double, prediction double, is_test boolean"
    )
    assert_same_rows(
        diagnostics.regression_metrics(df),
        [
            ("train", 2, 1.0, 0.5, math.sqrt(0.5), 0.5),
            ("test", 1, 4.0, 4.0, 2.0, None),
            ("all", 3, 5.0, 5 / 3, math.sqrt(5 / 3), -1.5),
        ],
    )
