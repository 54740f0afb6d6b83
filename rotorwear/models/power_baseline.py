"""Multivariate baseline model of the power output of a turbine with new blades.

Power curves have a similar shape and differ mainly in scale, so each turbine model gets a scale factor
(``size``) and the trees are trained on power normalized by it. The curve shape is shared across turbine
models, and a model with no first-year readings defaults to the fleet-average scale.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide

from rotorwear.functions import physics
from rotorwear.functions.clock import to_day, life_year
from rotorwear.functions.values import all_not_null, sensor_value
from rotorwear.models.boosting import BoostedModel, TrainingSet, TreeSettings
from rotorwear.models.preparation import ModelInputs
from rotorwear.operators.frames import replace_sentinel
from rotorwear.operators.power import filter_producing, wind_bin
from rotorwear.operators.registers import attach_elevation, attach_turbine
from rotorwear.session import broadcast_if_small, materialize

# Wind speed is the dominant feature, so it gets twice as many quantile bins as the others.
_QUANTILE_STEPS = {"wind_speed": 64}

POWER_INPUTS = ModelInputs(
    ("wind_speed", "turbulence", "tem_out", "wind_dir", "elevation_m"),
    "wtg_model_id",
    "power_per_size",
)
POWER_TREES = TreeSettings(max_depth=5, n_trees=10)


@dataclass(frozen=True)
class PowerBaseline:
    """Scale factors per turbine model, and the boosted trees that predict normalized power."""

    sizes: DataFrame
    trees: BoostedModel

    @classmethod
    def fit(
        cls, conditions: DataFrame, settings: TreeSettings = POWER_TREES
    ) -> "PowerBaseline":
        """Fit on the first year of :func:`operating_conditions` only, before erosion can have reduced output."""
        first_year = materialize(
            conditions.filter(col("life_year") == 1).select(
                *POWER_INPUTS.features, "power_kw"
            )
        )
        scales = broadcast_if_small(materialize(_model_scale_factors(first_year)))
        train = _with_scale_factor(first_year, scales).withColumn(
            "power_per_size", col("power_kw") / col("size")
        )
        return cls(
            scales,
            TrainingSet.build(train, POWER_INPUTS, _QUANTILE_STEPS).fit(settings),
        )

    def predict(self, conditions: DataFrame) -> DataFrame:
        """Add the predicted baseline power as ``expected_kw``."""
        scored = self.trees.predict(_with_scale_factor(conditions, self.sizes))
        return scored.select(
            *conditions.columns, (col("prediction") * col("size")).alias("expected_kw")
        )


def add_conditions(
    telemetry: DataFrame, turbines: DataFrame, farms: DataFrame
) -> DataFrame:
    """Add the model's feature columns and ``life_year`` to each reading."""
    readings = attach_elevation(
        attach_turbine(telemetry, turbines, "wtg_model_id", "cod_date"), farms
    )
    return replace_sentinel(readings, ["tem_out", "wind_dir"]).withColumns(
        {
            "life_year": life_year(to_day("reading_ts")),
            "turbulence": physics.turbulence(
                sensor_value("wind_speed_std"), "wind_speed"
            ),
        }
    )


def operating_conditions(
    telemetry: DataFrame, turbines: DataFrame, farms: DataFrame
) -> DataFrame:
    """Apply :func:`add_conditions` to producing, commissioned turbines and select only the modeling columns."""
    conditions = add_conditions(filter_producing(telemetry), turbines, farms).filter(
        col("life_year") >= 1
    )
    return conditions.select("wtg_id", "life_year", *POWER_INPUTS.features, "power_kw")


def compute_underperformance(
    conditions: DataFrame, baseline: PowerBaseline
) -> DataFrame:
    """Compare output with the baseline per turbine and operating year; a positive residual is a shortfall."""
    residual = col("expected_kw") - col("power_kw")
    return (
        baseline.predict(conditions)
        .groupBy("wtg_id", "life_year")
        .agg(
            count("*").alias("n_readings"),
            avg("power_kw").alias("mean_power_kw"),
            avg("expected_kw").alias("mean_expected_kw"),
            avg(residual).alias("mean_residual_kw"),
            sqrt(avg(residual * residual)).alias("rmse_kw"),
        )
    )


def _model_scale_factors(readings: DataFrame) -> DataFrame:
    """Compute the ratio of each turbine model's output to the fleet average in the same wind bins."""
    binned = readings.groupBy("wtg_model_id", wind_bin()).agg(
        count("*").alias("n"), F.sum("power_kw").alias("kw")
    )
    bin_window = Window.partitionBy("wind_bin")
    compared = binned.withColumn(
        "fleet_kw",
        col("n") * F.sum("kw").over(bin_window) / F.sum("n").over(bin_window),
    )
    scales = compared.groupBy("wtg_model_id").agg(
        try_divide(F.sum("kw"), F.sum("fleet_kw")).alias("size")
    )
    return scales.filter(all_not_null("wtg_model_id") & (col("size") > 0))


def _with_scale_factor(conditions: DataFrame, scales: DataFrame) -> DataFrame:
    return conditions.join(scales, "wtg_model_id", "left").fillna({"size": 1.0})
