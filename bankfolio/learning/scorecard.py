"""Logistic regression stored as a scorecard, with one interpretable weight per named feature."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, exp, lit

from bankfolio.sources.filesystem import read_json, write_json

_REGULARIZATION = 1e-3
# Gradients are summed in nondeterministic order. Rounding the weights makes refits reproducible.
_WEIGHT_DIGITS = 6


@dataclass(frozen=True)
class Scorecard:
    """Models log-odds as `intercept` plus the weighted sum of numeric feature columns."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label: str
    ) -> "Scorecard":
        """Fit to the boolean `label`. Return an intercept-only model if either class is missing."""
        total, positives = examples.agg(count("*"), count_if(label)).first()
        if positives in (0, total):
            return cls(log((positives + 1) / (total - positives + 1)), {})
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        training = assembler.transform(
            examples.withColumn("label", col(label).cast("double"))
        )
        model = LogisticRegression(regParam=_REGULARIZATION, tol=1e-4).fit(training)
        weights = model.coefficients.toArray().round(_WEIGHT_DIGITS).tolist()
        return cls(round(model.intercept, _WEIGHT_DIGITS), dict(zip(features, weights)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        return cls(**read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))
