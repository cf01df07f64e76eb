"""Base classes and model persistence.

Steps and learners are standard `pyspark.ml` transformers and estimators, so they compose in a
`Pipeline`. They are dataclasses, and a fitted step keeps all of its state in its fields.
"""

import json
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from functools import partial, reduce
from importlib import import_module

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, array_repeat, col, get, lit

from assayer.functions.columns import columns_by_name, named
from assayer.sources import storage
from assayer.sources.tables import write_table
from assayer.workspace import run_concurrently, materialize

MAX_CLASSES = 10_000


@dataclass(eq=False)
class Step(Model):
    """Base class for fixed or fitted transformers that `save_model` can serialize."""

    def __post_init__(self) -> None:
        super().__init__()


@dataclass(eq=False)
class Learner(Estimator):
    """Base class for estimators that fit a `Step` to a DataFrame."""

    def __post_init__(self) -> None:
        super().__init__()


@dataclass(eq=False)
class ClassifierModel(Step):
    """Adds `scores`, ordered like `classes`, and the top-scoring class as `prediction`. Ties go to the first class.

    Scores are probabilities unless a subclass documents otherwise.
    """

    features: Sequence[str]
    classes: Sequence

    @abstractmethod
    def _with_scores(self, df: DataFrame) -> DataFrame:
        """Return `df` with a `scores` column added."""

    def _transform(self, df: DataFrame) -> DataFrame:
        best_index = array_position("scores", array_max("scores")).cast("int") - 1
        return self._with_scores(df).withColumn(
            "prediction", get(lit(list(self.classes)), best_index)
        )

    def probability_of(self, label: object) -> Column:
        """Return the score for `label` in a transformed DataFrame, or 0 if the class was not seen in training."""
        return (
            col("scores")[self.classes.index(label)]
            if label in self.classes
            else lit(0.0)
        )


@dataclass(eq=False)
class SingleClassModel(ClassifierModel):
    """Constant classifier for training data that contains only one class."""

    def _with_scores(self, df: DataFrame) -> DataFrame:
        return df.withColumn("scores", array_repeat(lit(1.0), len(self.classes)))


@dataclass(eq=False)
class Classifier(Learner):
    """Base class for estimators that predict `label` from numeric `features` with no missing values."""

    scores_are_probabilities = True

    features: Sequence[str]
    label: str

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.filter(named(self.label).isNotNull()).select(
            *columns_by_name([self.label, *self.features])
        )

    def _classes(self, labelled_df: DataFrame) -> tuple[list, int]:
        """Return the distinct labels in ascending order and the total row count."""
        class_counts = dict(
            labelled_df.groupBy(named(self.label))
            .count()
            .limit(MAX_CLASSES + 1)
            .collect()
        )
        if len(class_counts) > MAX_CLASSES:
            raise ValueError(f"{self.label} has more than {MAX_CLASSES} classes.")
        return sorted(class_counts), sum(class_counts.values())

    def out_of_fold(self, df: DataFrame, num_folds: int) -> DataFrame:
        """Score each fold with a model trained on the other folds.

        Returns `fold`, the label, the `score` of class 1 and the `prediction`.
        """

        def score_fold(fold: int) -> DataFrame:
            model = self.fit(df.filter(col("fold") != fold))
            scored = model.transform(df.filter(col("fold") == fold))
            output_cols = model.probability_of(1).alias("score"), col(
                "prediction"
            ).cast("int")
            return materialize(scored.select("fold", named(self.label), *output_cols))

        # Fit two folds at a time to keep the cluster busy between jobs without caching the rows once per fold.
        scored = run_concurrently(
            df.sparkSession,
            [partial(score_fold, fold) for fold in range(num_folds)],
            at_once=2,
        )
        return reduce(DataFrame.union, scored)


def fit_in_parallel(
    classifiers: Mapping[str, Classifier], df: DataFrame
) -> dict[str, ClassifierModel]:
    """Fit several classifiers concurrently on the same DataFrame."""
    fit_tasks = [partial(classifier.fit, df) for classifier in classifiers.values()]
    return dict(
        zip(classifiers, run_concurrently(df.sparkSession, fit_tasks), strict=True)
    )


def save_models(
    spark: SparkSession,
    preprocessor: Transformer,
    models: Mapping[str, Transformer],
    output_dir: str,
) -> None:
    """Save each model to `output_dir/<name>` as a pipeline starting with `preprocessor`, so it can score raw rows."""
    pipelines = {
        f"{output_dir}/{name}": PipelineModel([preprocessor, model])
        for name, model in models.items()
    }
    run_concurrently(
        spark,
        [
            partial(save_model, spark, pipeline, path)
            for path, pipeline in pipelines.items()
        ],
    )


def save_model(spark: SparkSession, model: Transformer, path: str) -> None:
    """Save a step, or a pipeline of steps, to the directory `path` as human-readable JSON."""
    entries = []
    for index, step in enumerate(_flatten_stages(model)):
        state = {field.name: getattr(step, field.name) for field in fields(step)}
        nested = [
            name for name, value in state.items() if isinstance(value, PipelineModel)
        ]
        for name in nested:
            state.pop(name).write().overwrite().save(f"{path}/{index}-{name}")
        tables = [name for name, value in state.items() if isinstance(value, DataFrame)]
        for name in tables:
            write_table(state.pop(name), f"{path}/{index}-{name}")
        class_info = {
            "module": type(step).__module__.removeprefix(__package__),
            "step": type(step).__name__,
        }
        entries.append(
            {**class_info, "state": state, "nested": nested, "tables": tables}
        )
    storage.write_bytes(
        spark, f"{path}/steps.json", json.dumps(entries, indent=1).encode()
    )


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a model written by `save_model` as a `PipelineModel`."""
    steps = []
    for index, entry in enumerate(
        json.loads(storage.read_bytes(spark, f"{path}/steps.json"))
    ):
        step_class = getattr(
            import_module(__package__ + entry["module"]), entry["step"]
        )
        if not issubclass(step_class, Step):
            raise ValueError(f"{path} holds {entry['step']}, which is not a step.")
        nested = {
            name: PipelineModel.load(f"{path}/{index}-{name}")
            for name in entry["nested"]
        }
        tables = {
            name: materialize(spark.read.parquet(f"{path}/{index}-{name}"))
            for name in entry.get("tables", ())
        }
        steps.append(step_class(**entry["state"], **nested, **tables))
    return PipelineModel(steps)


def _flatten_stages(model: Transformer) -> list[Step]:
    if isinstance(model, PipelineModel):
        return [step for stage in model.stages for step in _flatten_stages(stage)]
    return [model]
