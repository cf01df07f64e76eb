"""Predict wine quality bands from the principal components of the wine measurements."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, lit

from assayer.catalog import job
from assayer.functions.columns import band
from assayer.models.base import Classifier, fit_in_parallel, save_model, save_models
from assayer.models.classifiers import Forest, GaussianNaiveBayes, KernelSvm, Softmax
from assayer.models.scaling import PCA, PCAModel, StandardScaler
from assayer.operators.evaluation import Evaluation
from assayer.operators.profiling import counts_with_shares
from assayer.operators.sampling import with_holdout
from assayer.sources.schemas import WINE_MEASUREMENTS
from assayer.sources.tables import (
    read_table,
    repartition_small_scan,
    write_table,
    write_tables,
)
from assayer.workspace import output_folder

# Quality rating ranges for poor, fair and good wines.
BANDS = {"1": (1, 3), "2": (4, 6), "3": (7, 10)}
COMPONENTS = 8


def _read_wines(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "wines").withColumn(
        "band", band(col("quality"), BANDS)
    )


def read_complete_wines(spark: SparkSession, source: str) -> DataFrame:
    """Read wines with their quality `band`, dropping rows with missing measurements."""
    return _read_wines(spark, source).dropna(subset=WINE_MEASUREMENTS)


def fit_projection(wines_df: DataFrame) -> PCAModel:
    """Fit a PCA model, including feature scaling, on the wine measurements."""
    return PCA(WINE_MEASUREMENTS, COMPONENTS).fit(wines_df)


def build_band_classifiers(
    feature_cols: Sequence[str], seed: int, forest: Mapping | None
) -> dict[str, Classifier]:
    """Build the four classifiers to compare. `forest` holds extra keyword arguments for `Forest`."""
    return {
        "logistic": Softmax(feature_cols, "band"),
        "forest": Forest(feature_cols, "band", seed=seed, **(forest or {})),
        "naive_bayes": GaussianNaiveBayes(feature_cols, "band"),
        "svm": KernelSvm(feature_cols, "band", seed=seed),
    }


@job
def wine_standardize(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each wine's band and measurements scaled to zero mean and unit variance, and save the scaler."""
    wines_df = _read_wines(spark, source)
    scaler_model = StandardScaler(WINE_MEASUREMENTS).fit(wines_df)
    save_model(
        spark,
        scaler_model,
        f"{output_folder(spark, output, 'wine_standardize')}/scaling",
    )
    return scaler_model.transform(wines_df).select("wine_id", "band", "scaled")


@job
def wine_pca_variance(
    spark: SparkSession, source: str, target: float = 0.9
) -> DataFrame:
    """Report the explained variance per principal component and which components are needed to reach `target`."""
    return fit_projection(read_complete_wines(spark, source)).variance_table(
        spark, target
    )


@job
def wine_pca_projection(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Project wines with complete measurements onto the top eight components, and save the PCA model."""
    wines_df = read_complete_wines(spark, source)
    pca_model = fit_projection(wines_df)
    save_model(
        spark,
        pca_model,
        f"{output_folder(spark, output, 'wine_pca_projection')}/projection",
    )
    return pca_model.transform(wines_df).select(
        "wine_id", array(*pca_model.components).alias("components")
    )


def _predict_band_probabilities(
    wines_df: DataFrame, classifier_cls: type[Classifier]
) -> DataFrame:
    pca_model = fit_projection(wines_df)
    projected_df = pca_model.transform(wines_df)
    model = classifier_cls(pca_model.components, "band").fit(projected_df)
    probability_cols = [
        model.probability_of(label).alias(f"p{label}") for label in BANDS
    ]
    return model.transform(projected_df).select(
        "wine_id", "band", *probability_cols, col("prediction").cast("string")
    )


@job
def wine_softmax(spark: SparkSession, source: str) -> DataFrame:
    """Predict band probabilities for wines with complete measurements using multinomial logistic regression."""
    return _predict_band_probabilities(read_complete_wines(spark, source), Softmax)


@job
def wine_naive_bayes(spark: SparkSession, source: str) -> DataFrame:
    """Predict band probabilities for wines with complete measurements using Gaussian naive Bayes."""
    return _predict_band_probabilities(
        read_complete_wines(spark, source), GaussianNaiveBayes
    )


@job
def wine_kernel_svm(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    """Predict bands for labeled wines with complete measurements using an RBF SVM trained on a 75% split."""
    wines_df = read_complete_wines(spark, source)
    pca_model = fit_projection(wines_df)
    features_df = pca_model.transform(
        with_holdout(wines_df.dropna(subset="band"), "wine_id", 0.25, seed)
    )
    model = KernelSvm(pca_model.components, "band", seed=seed).fit(
        features_df.filter(~col("held_out"))
    )
    return model.transform(features_df).select(
        "wine_id",
        "band",
        "held_out",
        lit(model.gamma).alias("gamma"),
        col("prediction").cast("string"),
    )


@job
def wine_model_comparison(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = 0,
    forest: Mapping | None = None,
) -> DataFrame:
    """Return band predictions from four classifiers, with each model's accuracy on a shared 25% holdout set.

    Scores all labeled wines with complete measurements. Like the classifiers, PCA is fit on the training
    split only. Writes band counts, explained variance per component, and each model's accuracy, confusion
    matrix and classification report. Fitted models are saved under `models`. `forest` may set `trees`,
    `max_depth`, `min_leaf_rows` and `groves`.
    """
    output_dir = output_folder(spark, output, "wine_model_comparison")
    wines_df = with_holdout(
        read_complete_wines(spark, source).dropna(subset="band"), "wine_id", 0.25, seed
    )
    pca_model = fit_projection(wines_df.filter(~col("held_out")))
    feature_cols = pca_model.components
    projected_df = pca_model.transform(wines_df).select(
        "wine_id", "band", "held_out", *feature_cols
    )
    features_df = write_table(projected_df, f"{output_dir}/components")
    models = fit_in_parallel(
        build_band_classifiers(feature_cols, seed, forest),
        features_df.filter(~col("held_out")),
    )
    save_models(spark, pca_model, models, f"{output_dir}/models")
    output_cols = "wine_id", "band", "held_out", col("prediction").cast("string")
    prediction_dfs = [
        model.transform(repartition_small_scan(features_df)).select(
            lit(name).alias("model_name"), *output_cols
        )
        for name, model in models.items()
    ]
    predictions_df = write_table(
        reduce(DataFrame.union, prediction_dfs), f"{output_dir}/predictions"
    )
    evaluation = Evaluation(
        predictions_df.filter("held_out"), ["model_name"], label="band"
    )
    reports = {
        "band_counts": counts_with_shares(features_df, ["band"]),
        "component_variance": pca_model.variance_table(spark),
        "accuracy": evaluation.accuracy(),
        "confusion_matrix": evaluation.confusion_matrix(),
        "classification_report": evaluation.classification_report(),
    }
    accuracy_df = write_tables(spark, output_dir, reports)["accuracy"]
    return predictions_df.join(
        broadcast(accuracy_df.select("model_name", "accuracy")), "model_name", "left"
    )
