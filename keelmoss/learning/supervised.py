"""Shared workflow for supervised models: fit, predict, evaluate against a baseline, and save."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelmoss.functions.numeric import is_finite
from keelmoss.sources.models import ModelStore
from keelmoss.sources.scratch import materialise, create_scratch_folder, scratch_scope

logger = logging.getLogger(__name__)

SEED = 7

# Columns with this prefix are used as model features.
_FEATURE_PREFIX = "feature_"


def with_features(rows: DataFrame, **features: Column) -> DataFrame:
    """Add feature columns. Null and non-finite values are imputed with 0 so that every row can be scored."""
    feature_columns = {
        _FEATURE_PREFIX + name: value.cast("double") for name, value in features.items()
    }
    imputed_columns = {
        name: F.when(is_finite(F.col(name)), F.col(name)).otherwise(0.0)
        for name in feature_columns
    }
    return rows.withColumns(feature_columns).withColumns(imputed_columns)


def materialise_sorted(rows: DataFrame, sort_key: str) -> DataFrame:
    """Sort rows within partitions and materialise them so that seeded algorithms are reproducible."""
    return materialise(rows.sortWithinPartitions(sort_key))


def _get_feature_columns(rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name.startswith(_FEATURE_PREFIX)]


@scratch_scope()
def _fit(pipeline: Pipeline, training: DataFrame) -> PipelineModel:
    """Fit the pipeline, then save and reload the model to drop its training summary.

    A binary classification summary references the session, which is not serialisable once it has observed a write.
    """
    path = f"{create_scratch_folder(training.sparkSession, 'model')}/fit"
    pipeline.fit(training).save(path)
    return PipelineModel.load(path)


def build_ridge_regression(**options: str) -> LinearRegression:
    """Build a single-pass ridge regression. Light regularisation keeps it stable when features are collinear."""
    return LinearRegression(solver="normal", regParam=1e-3, **options)


def mean_absolute_error(truth: Column, guess: Column) -> Column:
    """Return the mean absolute difference between the actual and predicted values."""
    return F.avg(F.abs(truth - guess))


def accuracy(truth: Column, guess: Column) -> Column:
    """Return the fraction of correct predictions."""
    return F.avg((truth == guess).cast("double"))


@dataclass(frozen=True)
class Learner:
    """A supervised model specification. Expects rows from :func:`with_features`; training rows also need a ``label``.

    Attributes:
        estimators: Factory for the pipeline stages that follow the feature assembler.
        output: Name of the output column, whose SQL type is ``output_type``.
        answer: Converts a fitted model's ``prediction`` column to the output column.
        metric: Aggregates the actual and predicted values into an evaluation metric.
    """

    estimators: Callable[[], Sequence[Estimator]]
    output: str
    answer: Callable[[PipelineModel], Column]
    metric: Callable[[Column, Column], Column] = mean_absolute_error
    output_type: str = "double"

    def predict(self, model: PipelineModel, rows: DataFrame) -> DataFrame:
        """Apply a fitted or loaded model."""
        return model.transform(rows).select(
            *rows.columns, self.answer(model).alias(self.output)
        )

    def fit_and_predict(
        self,
        training: DataFrame,
        holdout: DataFrame,
        truth: Column,
        baseline: Column,
        store: ModelStore,
    ) -> DataFrame:
        """Fit a model, score the holdout rows, and save the model with holdout metrics for it and the baseline.

        If the training set is empty, nothing is saved and the predictions are null.
        """
        if training.isEmpty():
            return holdout.withColumn(self.output, F.lit(None).cast(self.output_type))
        assembler = VectorAssembler(
            inputCols=_get_feature_columns(training), outputCol="features"
        )
        model = _fit(Pipeline(stages=[assembler, *self.estimators()]), training)
        predictions = self.predict(model, holdout)
        evaluation = self._evaluate(predictions, truth, baseline)
        store.save(model, evaluation)
        logger.info("fitted %s: %s", store.name, evaluation)
        return predictions

    def _evaluate(
        self, predictions: DataFrame, truth: Column, baseline: Column
    ) -> dict[str, Any]:
        eval_df = predictions.select(
            truth.alias("truth"),
            F.col(self.output).alias("model"),
            baseline.alias("baseline"),
        )
        metrics = (
            self.metric(F.col("truth"), F.col(name)).alias(name)
            for name in ("model", "baseline")
        )
        metrics_df = eval_df.dropna(subset="truth").agg(
            *metrics, F.count("*").alias("n_rows")
        )
        return {"metric": self.metric.__name__, **metrics_df.first().asDict()}
