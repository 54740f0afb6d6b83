"""Gradient-boosted regression trees with squared loss, trained with MLlib.

MLlib scans the training data once per level of every tree, but only splits a feature at a few dozen
quantiles. Rows are therefore quantized to those values first and pre-aggregated into cells with a
mean label and a weight. Under squared loss the cells give the same splits and leaf values as the
quantized rows, and with few features the cell count plateaus as the data grows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    collect_set,
    count,
    inline,
    least,
    lit,
    struct,
    when,
)

from rotorwear.functions.statistics import DEFAULT_SEED
from rotorwear.functions.values import constant_array
from rotorwear.models.preparation import SEVERITY_INPUTS, ModelInputs, Preparation
from rotorwear.operators.preprocessing import impute_missing, fit_scales
from rotorwear.operators.quantiles import column_quantiles
from rotorwear.session import (
    materialize,
    new_run_folder,
    map_concurrently,
    run_actions_concurrently,
    create_local_relation,
)
from rotorwear.sources import files

QUANTILE_STEPS = 32
MAX_CELLS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of a tree ensemble.

    ``learning_rate`` is the fraction of the residual that each tree corrects. ``min_leaf_rows`` is the
    minimum number of rows per leaf, which prevents overfitting to a single faulty sensor.
    """

    max_depth: int = 4
    learning_rate: float = 0.5
    n_trees: int = 12
    min_leaf_rows: int = 10


@dataclass(frozen=True)
class BoostedModel:
    """A fitted tree ensemble and the preprocessing it was trained with."""

    preparation: Preparation
    trees: GBTRegressionModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Predictions are finite even when features are missing, and are not clipped."""
        return self.trees.transform(_with_vectors(df, self.preparation)).drop(
            "_features"
        )

    def errors_by_tree(self, df: DataFrame) -> list[float]:
        """Return the mean squared error on ``df`` after each boosting iteration."""
        eval_df = _with_vectors(df, self.preparation).withColumn("n_rows", lit(1.0))
        return list(self.trees.evaluateEachIteration(eval_df, "squared"))

    def error_reductions(self) -> dict[str, float]:
        """Return the reduction in training SSE from the splits on each feature; categories count as one feature.

        Each tree after the first is fitted to twice the residual and applied with weight ``w``, so its actual
        error reduction is ``w (1 - w)`` times its split gains.
        """
        spark = SparkSession.active()
        inputs = self.preparation.inputs
        # MLlib only exposes all tree nodes as a table in the saved model.
        model_path = new_run_folder(spark, "tree-nodes")
        self.trees.write().save(model_path)
        splits = (
            spark.read.parquet(f"{model_path}/data")
            .select("treeID", "nodeData.*")
            .filter("leftChild >= 0")
        )
        gain_factors = constant_array(
            [1.0, *(weight * (1 - weight) for weight in self.trees.treeWeights[1:])]
        )
        reduction = (
            F.col("gain") * F.col("impurityStats")[0] * gain_factors[F.col("treeID")]
        )
        feature_idx = least("split.featureIndex", lit(len(inputs.numeric)))
        totals = dict(splits.groupBy(feature_idx).agg(F.sum(reduction)).collect())
        return {name: totals.get(idx, 0.0) for idx, name in enumerate(inputs.features)}

    def importances(self) -> dict[str, float]:
        """Return :meth:`error_reductions` normalized to sum to 1, or all zeros if no tree has a split."""
        reductions = self.error_reductions()
        total = sum(reductions.values())
        return {
            name: reduction / total if total else 0.0
            for name, reduction in reductions.items()
        }

    def save(self, path: str) -> None:
        """Save the model to a directory. The preprocessing metadata is written last and marks the save as complete."""
        self.trees.write().overwrite().save(f"{path}/trees")
        metadata_df = create_local_relation(
            SparkSession.active(), [(self.preparation.to_json(),)], "value string"
        )
        files.overwriting(metadata_df).text(f"{path}/preparation")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether :meth:`save` has completed for ``path``."""
        return files.is_write_complete(spark, f"{path}/preparation")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        """Load a saved model. Its predictions are identical to the original's."""
        preparation = Preparation.from_json(
            spark.read.text(f"{path}/preparation").first().value
        )
        return cls(preparation, GBTRegressionModel.load(f"{path}/trees"))


@dataclass(frozen=True)
class TrainingSet:
    """Training data pre-aggregated into cells, reusable across model fits.

    ``levels`` holds the quantization levels of each numeric feature. A cell has one level per feature, a
    category, the mean label and the weight ``n_rows``. ``vectors`` holds the cells in MLlib's input format.
    """

    preparation: Preparation
    levels: Mapping[str, Sequence[float]]
    cells: DataFrame
    vectors: DataFrame
    n_rows: int

    @classmethod
    def build(
        cls,
        train_df: DataFrame,
        inputs: ModelInputs = SEVERITY_INPUTS,
        steps: Mapping[str, int] | None = None,
    ) -> "TrainingSet":
        """Fit the preprocessing on ``train_df`` and aggregate its rows into cells; see :meth:`build_each`."""
        return cls.build_each(train_df, [lit(True)], inputs, steps)[0]

    @classmethod
    def build_each(
        cls,
        df: DataFrame,
        subsets: Sequence[Column],
        inputs: ModelInputs = SEVERITY_INPUTS,
        steps: Mapping[str, int] | None = None,
    ) -> list["TrainingSet"]:
        """Build one training set per filter condition in ``subsets``, using only the matching rows.

        All sets share four scans of ``df``: each gets its own copy of the numeric feature columns, null for rows
        outside the set. ``steps`` overrides the number of quantile steps per feature.
        """
        steps = {
            name: (steps or {}).get(name, QUANTILE_STEPS) for name in inputs.numeric
        }
        col_maps = [
            {name: f"_set{set_idx}_{name}" for name in inputs.numeric}
            for set_idx in range(len(subsets))
        ]
        col_to_feature = {col: name for cols in col_maps for name, col in cols.items()}
        masks = {
            col: when(subset, F.col(col))
            for subset, cols in zip(subsets, col_maps)
            for col in cols.values()
        }
        wide_df = df.withColumns(
            {col: F.col(name) for col, name in col_to_feature.items()}
        )

        n_steps = math.lcm(2, *steps.values())
        raw_quantiles = column_quantiles(
            wide_df.withColumns(masks),
            list(masks),
            [i / n_steps for i in range(n_steps + 1)],
        )
        # An entirely missing feature becomes a constant, so no tree splits on it.
        quantiles = {
            col: raw_quantiles.get(col, [0.0] * (n_steps + 1)) for col in masks
        }
        medians = {col: values[n_steps // 2] for col, values in quantiles.items()}
        levels = {
            col: sorted(set(values[:: n_steps // steps[col_to_feature[col]]]))
            for col, values in quantiles.items()
        }

        imputed_df = impute_missing(wide_df, medians)
        all_cells, scales = run_actions_concurrently(
            df.sparkSession,
            lambda: materialize(
                _aggregate_cells(
                    imputed_df, inputs, levels, list(zip(subsets, col_maps))
                )
            ),
            lambda: fit_scales(imputed_df.withColumns(masks), list(masks)),
        )
        stats_df = all_cells.groupBy("_set").agg(
            count("*"), F.sum("n_rows"), collect_set(inputs.categorical)
        )
        stats_by_set = {set_idx: stats for set_idx, *stats in stats_df.collect()}
        if len(stats_by_set) < len(subsets):
            raise ValueError(f"There are no rows to learn {inputs.label} from")

        def build_set(set_idx: int) -> TrainingSet:
            def for_set(values_by_col: Mapping) -> dict:
                return {
                    name: values_by_col[col] for name, col in col_maps[set_idx].items()
                }

            n_cells, n_rows, categories = stats_by_set[set_idx]
            preparation = Preparation(
                inputs, for_set(medians), for_set(scales), sorted(categories)
            )
            quantized_cols = {
                name: constant_array(values)[F.col(name)]
                for name, values in for_set(levels).items()
            }
            cells = (
                all_cells.filter(F.col("_set") == set_idx)
                .drop("_set")
                .withColumns(quantized_cols)
            )
            return cls(
                preparation,
                for_set(levels),
                cells,
                _repartition_and_sort(cells, n_cells, preparation),
                n_rows,
            )

        return map_concurrently(df.sparkSession, build_set, range(len(subsets)))

    def fit(self, settings: TreeSettings = TreeSettings()) -> BoostedModel:
        """Train a gradient-boosted tree ensemble."""
        regressor = GBTRegressor(
            featuresCol="_features",
            labelCol=self.preparation.inputs.label,
            weightCol="n_rows",
            lossType="squared",
            maxIter=settings.n_trees,
            maxDepth=settings.max_depth,
            # MLlib fits the gradient of the squared error, which is twice the residual.
            stepSize=settings.learning_rate / 2,
            minWeightFractionPerNode=min(
                max(settings.min_leaf_rows - 0.5, 0) / self.n_rows, 0.49
            ),
            maxBins=max(map(len, self.levels.values())) + 1,
            seed=DEFAULT_SEED,
        )
        return BoostedModel(self.preparation, regressor.fit(self.vectors))


def fit_severity_model(
    train_df: DataFrame, settings: TreeSettings = TreeSettings()
) -> BoostedModel:
    """Fit a severity model on cleaned snapshot rows, using log rain impact, age, log turbulence and turbine model."""
    return TrainingSet.build(train_df).fit(settings)


def _with_vectors(df: DataFrame, preparation: Preparation) -> DataFrame:
    return df.withColumn("_features", array_to_vector(preparation.assemble_features()))


def _repartition_and_sort(
    cells: DataFrame, n_cells: int, preparation: Preparation
) -> DataFrame:
    """Repartition and sort the cells by feature values, so that training does not depend on the input partitioning.

    Training runs each task hundreds of times, so both the size and the number of partitions grow with the data.
    """
    inputs = preparation.inputs
    n_partitions = 2 + max(math.isqrt(n_cells // 4000), n_cells // MAX_CELLS_PER_TASK)
    sorted_df = cells.repartition(n_partitions, *inputs.features).sortWithinPartitions(
        *inputs.features
    )
    return materialize(
        _with_vectors(sorted_df, preparation).select(
            "_features", inputs.label, "n_rows"
        )
    )


def _aggregate_cells(
    df: DataFrame,
    inputs: ModelInputs,
    levels: Mapping[str, Sequence[float]],
    sets: Sequence[tuple[Column, Mapping[str, str]]],
) -> DataFrame:
    """Group the rows of each ``_set`` by category and by the index of each numeric feature's nearest level.

    MLlib splits at the midpoints between observed values, which are also the bucket boundaries. The
    trees can therefore score unquantized rows directly.
    """
    # A constant feature also gets a boundary, because Bucketizer requires at least two buckets.
    boundaries = [
        sorted({(low + high) / 2 for low, high in pairwise(values)}) or values
        for values in levels.values()
    ]
    bucketizer = Bucketizer(
        splitsArray=[[-math.inf, *splits, math.inf] for splits in boundaries],
        inputCols=list(levels),
        outputCols=[f"{col}_level" for col in levels],
    )

    def build_cell_key(set_idx: int, cols: Mapping[str, str]) -> Column:
        indices = {
            name: least(f"{col}_level", lit(len(levels[col]) - 1))
            for name, col in cols.items()
        }
        return struct(
            lit(set_idx).alias("_set"),
            *(idx.cast("int").alias(name) for name, idx in indices.items()),
        )

    cell_keys = array(
        *(
            when(subset, build_cell_key(set_idx, cols))
            for set_idx, (subset, cols) in enumerate(sets)
        )
    )
    return (
        bucketizer.transform(df)
        .select(inline(cell_keys), inputs.categorical, inputs.label)
        .filter(F.col("_set").isNotNull())
        .groupBy("_set", *inputs.features)
        .agg(avg(inputs.label).alias(inputs.label), count("*").alias("n_rows"))
    )
