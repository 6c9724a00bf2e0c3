"""Linear models that are fitted with Spark ML, stored as tables and scored as column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_if,
    explode,
    greatest,
    lit,
    map_from_arrays,
)

_INTERCEPT = "(intercept)"
_RIDGE = 1e-4
# Round fitted values for reproducibility: digits beyond this depend on task completion order.
DECIMALS = 7


def linear_spline_features(
    name: str, value: Column, knots: Sequence[float]
) -> dict[str, Column]:
    """Build linear spline features: one hinge function per knot, plus a null indicator."""
    features = {f"{name}_missing": value.isNull()}
    return features | {
        f"{name}_above_{knot}": greatest(value - knot, lit(0)) for knot in knots
    }


def _build_training_data(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> DataFrame:
    vector = array_to_vector(
        array(*(value.cast("double") for value in features.values()))
    )
    metadata = {"ml_attr": {"num_attrs": len(features)}}
    return df.select(
        vector.alias("features", metadata=metadata), label.cast("double").alias("label")
    )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per named feature. Features must be non-null."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def least_squares(
        cls, df: DataFrame, features: Mapping[str, Column], label: Column, prior: float
    ) -> "LinearModel":
        """Fit a linear regression in one pass using the normal equations. Predict ``prior`` if the input is empty."""
        min_label, max_label = df.agg(F.min(label), F.max(label)).first()
        if min_label == max_label:
            return cls(prior if min_label is None else min_label, {})
        model = LinearRegression(solver="normal", regParam=_RIDGE).fit(
            _build_training_data(df, features, label)
        )
        return cls._from_fit(model, features)

    @classmethod
    def logistic(
        cls, df: DataFrame, features: Mapping[str, Column], label: Column
    ) -> "LinearModel":
        """Fit a logistic regression on a boolean label.

        If either class is absent, return an intercept-only model with the smoothed log-odds.
        """
        n_positive, n_negative = df.agg(count_if(label), count_if(~label)).first()
        if not (n_positive and n_negative):
            return cls(math.log((n_positive + 1) / (n_negative + 1)), {})
        model = LogisticRegression(regParam=_RIDGE, maxIter=25, tol=1e-4).fit(
            _build_training_data(df, features, label)
        )
        return cls._from_fit(model, features)

    @classmethod
    def _from_fit(cls, model, features: Mapping[str, Column]) -> "LinearModel":
        weights = model.coefficients.toArray().round(DECIMALS).tolist()
        return cls(
            round(model.intercept, DECIMALS), dict(zip(features, weights, strict=True))
        )

    @classmethod
    def from_rows(cls, df: DataFrame) -> "LinearModel":
        """Load a model from a DataFrame produced by :meth:`to_rows`."""
        weights = dict(sorted(df.select("feature", "weight").collect()))
        return cls(weights.pop(_INTERCEPT), weights)

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one (``feature``, ``weight``) row per coefficient, including the intercept."""
        weights = {_INTERCEPT: self.intercept, **self.weights}
        entries = map_from_arrays(
            lit(list(weights)), lit([float(weight) for weight in weights.values()])
        )
        return spark.range(1, numPartitions=1).select(
            explode(entries).alias("feature", "weight")
        )

    def score(self, features: Mapping[str, Column]) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
        )
        return sum(terms, lit(float(self.intercept)))
