"""Feature engineering reports that impute, scale and encode model inputs.

Reports with an ``is_train`` column fit their statistics only on inspections before ``train_before``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rotorwear.functions.statistics import DEFAULT_SEED
from rotorwear.models.preparation import SEVERITY_INPUTS, Preparation
from rotorwear.operators import preprocessing, training_rows
from rotorwear.operators.frames import replace_sentinel
from rotorwear.operators.readings import CHANNELS
from rotorwear.operators.training_rows import clean_snapshot, add_log_features
from rotorwear.sources.fleet import FleetData

TRAIN_BEFORE = date(2016, 1, 1)


def _load_archive(spark: SparkSession, data_dir: str, train_before: date) -> DataFrame:
    return FleetData(spark, data_dir).wear_archive.withColumn(
        "is_train", col("inspect_date") < lit(train_before)
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create a reproducible random train/test split of the cleaned snapshot."""
    clean_df = clean_snapshot(FleetData(spark, data_dir).wear_archive).select(
        "archive_id", "wtg_id", "severity"
    )
    return training_rows.train_test_split(clean_df, ["archive_id"], test_share, seed)


def impute_median(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Impute missing values in the model's numeric features with the training set medians."""
    numeric_columns = SEVERITY_INPUTS.numeric
    df = add_log_features(_load_archive(spark, data_dir, train_before)).select(
        "archive_id", "is_train", *numeric_columns
    )
    medians = preprocessing.compute_medians(df.filter("is_train"), numeric_columns)
    return preprocessing.impute_missing(df, medians, counter="n_imputed")


def standardize(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Standardize the model's numeric features using the training set mean and standard deviation."""
    df = add_log_features(_load_archive(spark, data_dir, train_before))
    scales = preprocessing.fit_scales(df.filter("is_train"), SEVERITY_INPUTS.numeric)
    return preprocessing.fit_categories(df, scales).select(
        "archive_id", "is_train", *[f"{name}_z" for name in scales]
    )


def one_hot_model(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """One-hot encode the turbine model. Models not seen in training are encoded as all zeros."""
    df = _load_archive(spark, data_dir, train_before).select(
        "archive_id", "is_train", "wtg_model_id"
    )
    categories = preprocessing.learn_categories(df.filter("is_train"), "wtg_model_id")
    return df.withColumn("slots", preprocessing.one_hot("wtg_model_id", categories))


def feature_matrix(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Assemble the severity model's feature vector for each row of the cleaned snapshot.

    The result is empty if any numeric feature has no values in the training set.
    """
    df = clean_snapshot(_load_archive(spark, data_dir, train_before))
    preprocessor = Preparation.learn(df.filter("is_train"))
    imputable_df = df.filter(lit(None not in preprocessor.medians.values()))
    return imputable_df.select(
        "archive_id",
        "is_train",
        preprocessor.assemble_features().alias("features"),
        "severity",
    )


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the sensor error sentinel with null and add a missing-value indicator for each channel."""
    readings = FleetData(spark, data_dir).telemetry.select("reading_id", *CHANNELS)
    return preprocessing.add_missing_indicators(
        replace_sentinel(readings, CHANNELS), CHANNELS
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each sensor channel with the channel mean."""
    raw_readings = FleetData(spark, data_dir).telemetry.select(
        "reading_id", "wtg_id", *CHANNELS
    )
    readings = replace_sentinel(raw_readings, CHANNELS)
    return preprocessing.impute_missing(
        readings, preprocessing.compute_means(readings, CHANNELS), counter="n_imputed"
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical defect columns as dense integer codes, treating null as its own category."""
    columns = ["site", "defect_type", "blade_edge", "contractor"]
    encoded_df = preprocessing.add_category_codes(
        FleetData(spark, data_dir).inspections, columns
    )
    return encoded_df.select("defect_id", *[f"{name}_code" for name in columns])


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the snapshot's model, farm and turbine IDs in sorted order."""
    output_columns = {
        "wtg_model_id": "model_ordinal",
        "wpp_id": "farm_ordinal",
        "wtg_id": "turbine_ordinal",
    }
    encoded_df = preprocessing.ordinal_encode(
        FleetData(spark, data_dir).wear_archive, output_columns
    )
    return encoded_df.select("archive_id", *output_columns.values())
