"""Model input columns and the preprocessing that turns them into a feature vector."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat

from rotorwear.operators.preprocessing import (
    FeatureScale,
    impute_missing,
    fill_missing,
    learn_categories,
    compute_medians,
    fit_scales,
    one_hot,
)


@dataclass(frozen=True)
class ModelInputs:
    """The columns of a regression: numeric features, one categorical feature and the label."""

    numeric: tuple[str, ...]
    categorical: str
    label: str

    @property
    def features(self) -> tuple[str, ...]:
        """All input features."""
        return (*self.numeric, self.categorical)

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns required for training: the features and the label."""
        return (*self.features, self.label)


SEVERITY_INPUTS = ModelInputs(
    ("rain_wind_log", "turbine_age", "turbulence_turbine_log"),
    "wtg_model_id",
    "severity",
)


@dataclass(frozen=True)
class Preparation:
    """Preprocessing state fitted on a training set: medians, scales and categories."""

    inputs: ModelInputs
    medians: Mapping[str, float | None]
    scales: Mapping[str, FeatureScale]
    categories: Sequence

    @classmethod
    def learn(
        cls, train: DataFrame, inputs: ModelInputs = SEVERITY_INPUTS
    ) -> "Preparation":
        """Fit on ``train`` only. Scales are computed after imputing missing values."""
        medians = compute_medians(train, inputs.numeric)
        scales = fit_scales(impute_missing(train, medians), inputs.numeric)
        return cls(inputs, medians, scales, learn_categories(train, inputs.categorical))

    def assemble_features(self) -> Column:
        """Build an array of the imputed, standardized numeric features followed by the one-hot encoded category."""
        scaled = [
            self.scales[name].z_score(fill_missing(name, self.medians[name]))
            for name in self.inputs.numeric
        ]
        return concat(
            array(*scaled),
            one_hot(self.inputs.categorical, self.categories).cast("array<double>"),
        )

    def to_json(self) -> str:
        """Serialize to JSON at full floating-point precision."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Preparation":
        """Deserialize the output of :meth:`to_json`."""
        state = json.loads(text)
        inputs = ModelInputs(
            **{**state["inputs"], "numeric": tuple(state["inputs"]["numeric"])}
        )
        scales = {name: FeatureScale(*scale) for name, scale in state["scales"].items()}
        return cls(inputs, state["medians"], scales, state["categories"])
