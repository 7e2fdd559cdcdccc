"""Training, saving and applying linear models over named feature columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.files import Location

_REG_PARAM = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A ridge regression, or a logistic regression if `logistic` is set, persisted at `path`.

    A saved model is reused and never overwritten. To retrain, use a new path.
    """

    spark: SparkSession
    path: str
    features: Sequence[str]
    logistic: bool = False

    @property
    def is_saved(self) -> bool:
        """Whether a trained model exists at `path`."""
        return Location(self.spark, self.path).exists()

    def train(self, examples: DataFrame, label: Column) -> None:
        """Fit and save the model, unless it is already saved or the label has no variance."""
        if self.is_saved:
            return
        vector = array_to_vector(
            F.array(*[F.col(name).cast("double") for name in self.features])
        )
        examples = examples.select(
            vector.alias("features"), label.cast("double").alias("label")
        )
        label_stddev = examples.agg(F.stddev_pop("label")).first()[0]
        if not label_stddev:
            return
        if self.logistic:
            LogisticRegression(regParam=_REG_PARAM, tol=1e-3).fit(examples).save(
                self.path
            )
        else:
            # Spark divides the penalty by the label's standard deviation, so scale it back up.
            ridge = LinearRegression(
                regParam=_REG_PARAM * label_stddev, solver="normal"
            )
            ridge.fit(examples).save(self.path)

    def prediction(self, untrained: Column) -> Column:
        """Return the saved model's prediction (a probability if logistic) as a column expression.

        Falls back to `untrained` if no model has been saved.
        """
        if not self.is_saved:
            return untrained
        model_class = (
            LogisticRegressionModel if self.logistic else LinearRegressionModel
        )
        model = model_class.load(self.path)
        terms = zip(self.features, model.coefficients.tolist())
        margin = sum(
            (F.col(name) * weight for name, weight in terms), F.lit(model.intercept)
        )
        return 1 / (1 + F.exp(-margin)) if self.logistic else margin
