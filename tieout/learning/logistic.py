"""Logistic regression on low-cardinality categorical features.

Rows with identical features are interchangeable, so one aggregation reduces a training set of any
size to a small weighted table, and the optimizer iterates over only that table. The fitted model
is evaluated as a column expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.sources.scratch import materialize

REGULARIZATION = 1e-4
MAX_ITERATIONS = 40

# One pseudo-observation per label, with only this feature, keeps the fit well defined on empty
# or single-class data.
_PRIOR = "prior"


@dataclass(frozen=True)
class CategoricalLogisticModel:
    """Log-odds are the `intercept` plus the `weights` of a row's features; unseen values add 0."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        terms = (self._weight(name, value) for name, value in features.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def _weight(self, name: str, value: Column) -> Column:
        weights = {name: 0.0} | {
            k: w for k, w in self.weights.items() if k.split("=")[0] == name
        }
        weight_map = F.create_map(*map(F.lit, chain.from_iterable(weights.items())))
        return F.coalesce(
            F.try_element_at(weight_map, encode_feature(name, value)), F.lit(0.0)
        )


def fit(
    train_df: DataFrame, features: Mapping[str, Column], label: Column
) -> CategoricalLogisticModel:
    """Fit a model of the probability that the boolean `label` is true."""
    feature_cols = [value.alias(name) for name, value in features.items()]
    counts_df = train_df.groupBy(
        *feature_cols, label.cast("double").alias("label")
    ).count()
    tokens = F.array(*(encode_feature(name, F.col(name)) for name in features))
    prior_df = train_df.sparkSession.range(2).select(F.lit([_PRIOR]), "id", F.lit(1))
    weighted_df = counts_df.select(tokens.alias("traits"), "label", "count").union(
        prior_df
    )
    # Fix the row order so that the same training data produces exactly the same model.
    sorted_df = materialize(
        weighted_df.repartition(1).sortWithinPartitions("traits", "label")
    )

    vectorizer = CountVectorizer(inputCol="traits", outputCol="features").fit(sorted_df)
    model = LogisticRegression(
        weightCol="count",
        regParam=REGULARIZATION,
        maxIter=MAX_ITERATIONS,
        standardization=False,
    ).fit(vectorizer.transform(sorted_df))
    weights = dict(zip(vectorizer.vocabulary, model.coefficients.toArray().tolist()))
    return CategoricalLogisticModel(model.intercept, weights)


def encode_feature(name: str, value: Column) -> Column:
    """Encode a feature as the string `name=value`, or just `name` if the value is null."""
    return F.concat_ws("=", F.lit(name), value.cast("string"))
