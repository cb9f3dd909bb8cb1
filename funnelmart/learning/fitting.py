"""Helpers for fitting a model on one DataFrame and scoring others."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from funnelmart.functions.numbers import as_double

# Feature hashing avoids collecting the distinct category values, whatever their cardinality.
NUM_HASH_FEATURES = 256

# Adds a ``prediction`` column to a DataFrame.
Predictor = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Features:
    """Model inputs: named numeric expressions (nulls are filled with 0) and categorical columns."""

    numeric: Mapping[str, Column]
    categorical: Sequence[str] = ()

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the assembled ``features`` vector column."""
        numeric_columns = {
            f"_{name}": as_double(value) for name, value in self.numeric.items()
        }
        input_columns = list(numeric_columns)
        df = df.withColumns(numeric_columns).fillna(0.0, input_columns)
        if self.categorical:
            hasher = FeatureHasher(
                numFeatures=NUM_HASH_FEATURES,
                inputCols=list(self.categorical),
                outputCol="_categories",
            )
            df = hasher.transform(df)
            input_columns = [*input_columns, "_categories"]
        return (
            VectorAssembler(inputCols=input_columns, outputCol="features")
            .transform(df)
            .drop(*input_columns)
        )


def fit_linear(
    training_data: DataFrame,
    features: Features,
    label: Column,
    *,
    penalty: float,
    fallback: Column,
    weight: Column | None = None,
) -> Predictor:
    """Fit a ridge regression in one pass. Predict ``fallback`` if the training data is empty."""
    if training_data.isEmpty():
        return lambda df: df.withColumn("prediction", fallback)
    weight = lit(1) if weight is None else weight
    labelled = training_data.withColumns(
        {"label": as_double(label), "_weight": as_double(weight)}
    )
    regression = LinearRegression(
        solver="normal", regParam=penalty, weightCol="_weight"
    )
    model = regression.fit(features.add_to(labelled))
    return lambda df: model.transform(features.add_to(df)).drop("features")


def fit_logistic(
    training_data: DataFrame,
    features: Features,
    label: Column,
    *,
    penalty: float,
    fallback: Column,
) -> Predictor:
    """Fit a logistic regression that predicts the probability that ``label`` is true.

    Predict ``fallback`` if the training data does not contain both classes.
    """
    labelled = training_data.withColumn("label", as_double(label))
    if labelled.select("label").distinct().count() < 2:
        return lambda df: df.withColumn("prediction", fallback)
    model = LogisticRegression(regParam=penalty, tol=1e-4).fit(
        features.add_to(labelled)
    )
    probability = vector_to_array(col("probability"))[1].alias("prediction")
    return lambda df: model.transform(features.add_to(df)).select(
        *df.columns, probability
    )
