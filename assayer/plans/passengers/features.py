"""Feature engineering and dataset splits for the passenger models."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from assayer.catalog import job
from assayer.models.base import save_model
from assayer.models.preparation import (
    Imputer,
    OneHotEncoderModel,
    SquaredFeatures,
    TitleGrouper,
    encode_levels,
    number_levels,
    with_feature_vector,
)
from assayer.operators.profiling import require_no_missing_values
from assayer.operators.sampling import exact_sample, with_stratified_folds
from assayer.sources.tables import read_table, write_table
from assayer.workspace import output_folder

KEY, LABEL = "passenger_id", "survived"
TEXT_COLUMNS = ("full_name", "sex", "ticket", "embarked")
UNKNOWN_PORT = "NA"
# Titles by profession. All other passengers default to 'working'.
PROFESSIONS = {
    "professional": ("Dr", "Rev"),
    "military": ("Col", "Major", "Capt"),
    "royalty": (
        "Master",
        "Sir",
        "Lady",
        "Mme",
        "Don",
        "Jonkheer",
        "the Countess",
        "Countess",
    ),
}
# The reference levels (female, C, 1, military) have no indicator because the intercept absorbs them.
INDICATORS = {
    "sex_male": ("sex", "male"),
    "embarked_q": ("embarked", "Q"),
    "embarked_s": ("embarked", "S"),
    "pclass_2": ("pclass", 2),
    "pclass_3": ("pclass", 3),
    "profession_professional": ("profession", "professional"),
    "profession_royalty": ("profession", "royalty"),
    "profession_working": ("profession", "working"),
}
NUMERIC_COLUMNS = ("age", "sibsp", "parch", "fare")
FEATURES = (*NUMERIC_COLUMNS, *INDICATORS)
# The log-odds are not linear in fare, so the predictive models use its square.
MODEL_FEATURES = tuple("fare_squared" if name == "fare" else name for name in FEATURES)


def read_labelled_passengers(spark: SparkSession, source: str) -> DataFrame:
    """Read the passengers with a valid survival label."""
    return read_table(spark, source, "passengers").filter(col(LABEL).isin(0, 1))


def fit_feature_pipeline(labelled: DataFrame) -> PipelineModel:
    """Fit the feature pipeline, learning imputation values from the labelled passengers."""
    stages = [
        TitleGrouper("full_name", "profession", PROFESSIONS, default="working"),
        Imputer(medians=NUMERIC_COLUMNS, modes=["embarked"]),
        OneHotEncoderModel(INDICATORS),
        SquaredFeatures(["fare"]),
    ]
    return Pipeline(stages=stages).fit(labelled)


def build_labelled_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the key, label and all features for the labelled passengers."""
    labelled = read_labelled_passengers(spark, source)
    return (
        fit_feature_pipeline(labelled)
        .transform(labelled)
        .select(KEY, LABEL, *FEATURES, "fare_squared")
    )


@job
def passenger_features(
    spark: SparkSession, source: str, output: str | None = None, constant: bool = False
) -> DataFrame:
    """Return each passenger's title, profession and twelve features, imputing missing values from the labelled rows.

    Saves the fitted pipeline for new data and writes the feature vectors, with a leading 1 if `constant` is set.
    """
    output_dir = output_folder(spark, output, "passenger_features")
    pipeline_model = fit_feature_pipeline(read_labelled_passengers(spark, source))
    features = pipeline_model.transform(read_table(spark, source, "passengers"))
    require_no_missing_values(features, FEATURES)
    save_model(spark, pipeline_model, f"{output_dir}/preparation")
    write_table(
        with_feature_vector(features, FEATURES, constant).select(
            KEY, LABEL, "features"
        ),
        f"{output_dir}/vectors",
    )
    return features.select(KEY, LABEL, "title", "profession", *FEATURES)


@job
def passenger_sparse_encoding(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """One-hot encode the text columns as a list of active indices per passenger, with no cardinality limit.

    Also writes the level-to-index lookup table.
    """
    output_dir = output_folder(spark, output, "passenger_sparse_encoding")
    passengers = read_table(spark, source, "passengers").fillna(
        {"embarked": UNKNOWN_PORT}
    )
    levels = write_table(
        number_levels(passengers, TEXT_COLUMNS), f"{output_dir}/levels"
    )
    return encode_levels(passengers, KEY, TEXT_COLUMNS, levels).withColumn(
        "levels", levels.agg(count("*")).scalar()
    )


@job
def passenger_holdout_split(
    spark: SparkSession, source: str, test_share: float = 0.2, seed: int = 0
) -> DataFrame:
    """Randomly split the labelled passengers into train and test, holding out exactly `test_share` (rounded up)."""
    labelled = read_labelled_passengers(spark, source)
    split = when(exact_sample(labelled, KEY, test_share, seed), "test").otherwise(
        "train"
    )
    return labelled.select(KEY, LABEL, split.alias("role"))


@job
def passenger_stratified_folds(
    spark: SparkSession, source: str, seed: int = 0
) -> DataFrame:
    """Assign two sets of stratified folds: 10-fold ordered by ID and 3-fold shuffled."""
    labelled = read_labelled_passengers(spark, source).select(KEY, LABEL)
    ordered_folds = with_stratified_folds(labelled, KEY, LABEL, 10, name="ordered_fold")
    return with_stratified_folds(
        ordered_folds, KEY, LABEL, 3, seed, name="shuffled_fold"
    )
