"""Model training, holdout evaluation, persistence and batch inference."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Protocol

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from hemline.lake import Lake
from hemline.runtime import DataError, materialize
from hemline.sources.filesystem import list_committed_folders
from hemline.sources.sinks import create_table


class NotTrainedError(DataError):
    """Raised when applying a model that has no saved version in the lake."""


class Model(Protocol):
    """Interface for a fitted model. Spark's ``PipelineModel`` satisfies it."""

    def transform(self, examples: DataFrame, /) -> DataFrame: ...

    def save(self, path: str) -> None: ...


def _load_pipeline(_: SparkSession, path: str) -> Model:
    return PipelineModel.load(path)


def sql_column_transformer(expression: str, output_col: str) -> Transformer:
    """Create a pipeline stage that adds a column computed from a SQL expression."""
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS {output_col} FROM __THIS__"
    )


@dataclass(frozen=True)
class Learner:
    """A supervised learning task on the bronze loads.

    ``examples`` converts loads into the rows to score, each with a ``held_out`` flag. The SQL
    predicate ``labelled`` selects rows with a known label. ``fit`` receives the labelled rows that
    are not held out and returns a model that adds the ``prediction`` column. The model's mean
    ``loss`` is compared with that of a constant baseline, the SQL aggregate ``naive_guess``.
    """

    name: str
    examples: Callable[[DataFrame], DataFrame]
    labelled: str
    fit: Callable[[DataFrame], Model]
    shown: tuple[str, ...]
    prediction: str
    metric: str
    loss: Callable[[Column], Column]
    naive_guess: str
    load: Callable[[SparkSession, str], Model] = _load_pipeline

    def fit_and_predict(self, loads: DataFrame) -> DataFrame:
        """Fit on the training split and score all examples without saving the model."""
        examples = materialize(self.examples(loads))
        return self._predict(self.fit(self._training(examples)), examples)

    def train(self, lake: Lake) -> DataFrame:
        """Train and save a new version under ``models/<name>``, and return its holdout metrics.

        The metrics are written last, so a version without them is incomplete and is never applied.
        """
        examples = materialize(self.examples(lake.read_bronze()))
        model = self.fit(self._training(examples))
        version = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
        model.save(lake.path("models", self.name, "stages", version))
        metrics = self._held_out_error(model, examples)
        return create_table(metrics, lake.path("models", self.name, "error", version))

    def apply(self, lake: Lake) -> DataFrame:
        """Score the bronze table with the latest saved model version."""
        versions = list_committed_folders(
            lake.spark, lake.path("models", self.name, "error")
        )
        if not versions:
            raise NotTrainedError(
                f"no {self.name} model has been trained in {lake.root}"
            )
        model = self.load(
            lake.spark, lake.path("models", self.name, "stages", versions[-1])
        )
        return self._predict(model, self.examples(lake.read_bronze()))

    def _training(self, examples: DataFrame) -> DataFrame:
        return examples.where("NOT held_out").where(self.labelled)

    def _predict(self, model: Model, examples: DataFrame) -> DataFrame:
        return model.transform(examples).select(*self.shown, self.prediction)

    def _held_out_error(self, model: Model, examples: DataFrame) -> DataFrame:
        row_count, baseline = (
            self._training(examples).selectExpr("count(*)", self.naive_guess).first()
        )
        return model.transform(examples.where("held_out").where(self.labelled)).agg(
            lit(self.name).alias("model"),
            lit(row_count).cast("bigint").alias("training_rows"),
            count("*").alias("held_out_rows"),
            lit(self.metric).alias("metric"),
            avg(self.loss(col(self.prediction))).alias("model_error"),
            avg(self.loss(lit(baseline))).alias("naive_error"),
        )
