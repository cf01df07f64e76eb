"""Scorecards, reports and curves for every model in the validation logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from assayer.catalog import job
from assayer.operators.evaluation import Evaluation
from assayer.sources.tables import read_table, write_tables
from assayer.workspace import output_folder


def _evaluate_by_model(spark: SparkSession, source: str) -> Evaluation:
    return Evaluation(read_table(spark, source, "eval_cases"), by=["model_name"])


@job
def classifier_scorecard(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each model's accuracy, log loss and ROC AUC over cases with both a label and a prediction.

    Also writes each model's classification report, confusion matrix, ROC curve, 95% sensitivity
    threshold and number of excluded cases.
    """
    cases = read_table(spark, source, "eval_cases")
    is_valid = col("label").isNotNull() & col("prediction").isNotNull()
    excluded_counts = cases.groupBy("model_name").agg(
        count("*").alias("cases"), count_if(~is_valid).alias("left_out")
    )
    reports = {
        **Evaluation(cases.filter(is_valid), by=["model_name"]).reports(),
        "left_out": excluded_counts,
    }
    return write_tables(
        spark, output_folder(spark, output, "classifier_scorecard"), reports
    )["scorecard"]


@job
def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's confusion matrix, as counts and as shares of the actual class."""
    return _evaluate_by_model(spark, source).confusion_matrix()


@job
def classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Compute precision, recall and F1 per model and class, with macro and weighted averages."""
    return _evaluate_by_model(spark, source).classification_report()


@job
def roc_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant intermediate points."""
    return _evaluate_by_model(spark, source).roc_curve()


@job
def sensitivity_threshold(
    spark: SparkSession, source: str, target: float = 0.95
) -> DataFrame:
    """Find each model's threshold at which sensitivity first exceeds `target`, and the corresponding specificity."""
    return _evaluate_by_model(spark, source).sensitivity_threshold(target)
