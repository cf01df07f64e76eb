"""Train and save the four wine classifiers, and use them to score landed laboratory files."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, isnotnull, isnull, lit, size, when

from assayer.catalog import job
from assayer.functions.columns import band
from assayer.models.base import fit_in_parallel, load_model, save_models
from assayer.plans.wines.quality import (
    BANDS,
    build_band_classifiers,
    read_complete_wines,
    fit_projection,
)
from assayer.sources.delimited import landed_csv, plain_number
from assayer.sources.quarantine import store_with_quarantine
from assayer.sources.schemas import WINE_MEASUREMENTS
from assayer.sources.tables import write_table
from assayer.workspace import run_concurrently, materialize, output_folder

MODELS = ("logistic", "forest", "naive_bayes", "svm")
_FIELDS = ("row_index", *WINE_MEASUREMENTS, "quality")


def train_wine_models(
    spark: SparkSession,
    source: str,
    models: str,
    seed: int = 0,
    forest: Mapping | None = None,
) -> None:
    """Train on all complete, rated wines and save each model with its scaling and projection under `models`."""
    wines = read_complete_wines(spark, source)
    projection = fit_projection(wines)
    train_df = materialize(
        projection.transform(wines).select("band", *projection.components)
    )
    fitted_models = fit_in_parallel(
        build_band_classifiers(projection.components, seed, forest), train_df
    )
    save_models(spark, projection, fitted_models, models)


def _parse_landed_wines(spark: SparkSession, source: str) -> DataFrame:
    fields = {name: get("fields", index) for index, name in enumerate(_FIELDS)}
    lines = landed_csv(spark, source, "wines").filter(isnotnull("line"))
    parsed = lines.select(
        "file_path",
        "line",
        when(size("fields") != len(_FIELDS), "wrong number of fields").alias("problem"),
        fields["row_index"].alias("row_index"),
        band(plain_number(fields["quality"], "bigint"), BANDS).alias("band"),
        *[
            plain_number(fields[name], "double").alias(name)
            for name in WINE_MEASUREMENTS
        ],
    )
    reject_reasons = [
        when(isnull(name), f"{name} is not a number") for name in WINE_MEASUREMENTS
    ]
    return parsed.withColumn("problem", coalesce("problem", *reject_reasons))


def grade_delivered_wines(
    spark: SparkSession, source: str, models: str, output: str
) -> DataFrame:
    """Score valid rows from the files under `wines/` with each saved model and quarantine invalid rows."""
    valid_wines = store_with_quarantine(
        _parse_landed_wines(spark, source), f"{output}/delivered_wines"
    )

    def predict(model_name: str) -> DataFrame:
        scored = load_model(spark, f"{models}/{model_name}").transform(valid_wines)
        prediction = col("prediction").cast("string")
        return scored.select(
            lit(model_name).alias("model_name"),
            "file_path",
            "row_index",
            "band",
            prediction,
        )

    prediction_dfs = run_concurrently(
        spark, [partial(predict, model_name) for model_name in MODELS]
    )
    return write_table(reduce(DataFrame.union, prediction_dfs), f"{output}/predictions")


@job
def wine_delivery_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Score landed wines with four classifiers and return the predicted and reported quality bands.

    `models` is the folder of models saved by a previous run or by the model comparison job. If omitted,
    the models are trained first and saved to `output/models`.
    """
    folder = output_folder(spark, output, "wine_delivery_scoring")
    if models is None:
        train_wine_models(spark, source, models := f"{folder}/models")
    return grade_delivered_wines(spark, source, models, folder)
