"""FTRL-proximal logistic regression over binary features (McMahan et al., 2013)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.shipping import ship_library

# Index of the bias term, which is present in every example and is not regularised.
BIAS_INDEX = 0


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer and hyperparameters. Training state is two accumulators per coordinate.

    `n` is the sum of squared gradients and sets the learning rate to alpha / (beta + sqrt(n)). `z`
    is the sum of gradients minus the proximal terms for earlier weights. A regularised weight is
    exactly 0 unless |z| exceeds `l1`.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    batch_size: int = 16
    passes: int = 8
    merges: int = 3
    shard_size: int = 10_000

    def fit(
        self, examples: DataFrame, num_examples: int, num_features: int
    ) -> np.ndarray:
        """Train on rows of `draw`, `label` and `coordinates`, and return `num_features` weights.

        The random `draw` partitions examples into shards of about `shard_size` and orders each shard.
        Each round trains the shards in parallel for `passes` epochs, then averages their states.
        """
        ship_library(examples.sparkSession)
        shard = F.pmod("draw", F.lit(num_examples // self.shard_size + 1))
        sharded = examples.withColumn("shard", shard)
        state = np.zeros((2, num_features))
        for _ in range(self.merges):
            state = self._learn_and_merge(sharded, state)
        return self.weights(state, np.arange(num_features))

    def weights(self, state: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
        z, n = state[:, coordinates]
        regularised = coordinates != BIAS_INDEX
        thresholded = np.maximum(np.abs(z) - self.l1 * regularised, 0)
        denominator = (self.beta + np.sqrt(n)) / self.alpha + self.l2 * regularised
        return -np.sign(z) * thresholded / denominator

    def learn(self, state: np.ndarray, examples: pa.Table) -> np.ndarray:
        """Return the updated state after `passes` epochs over the examples, in input order."""
        minibatches = []
        for batch in examples.combine_chunks().to_batches(self.batch_size):
            features = batch["coordinates"]
            active, column = np.unique(
                features.flatten().to_numpy(), return_inverse=True
            )
            row = np.repeat(
                np.arange(len(features)), features.value_lengths().to_numpy()
            )
            minibatches.append((active, row, column, batch["label"].to_numpy()))
        z, n = state = state.copy()
        for active, row, column, labels in minibatches * self.passes:
            weights = self.weights(state, active)
            errors = sigmoid(np.bincount(row, weights[column], len(labels))) - labels
            gradient = np.bincount(column, errors[row])
            new_n = n[active] + np.bincount(column, errors[row] ** 2)
            z[active] += (
                gradient - (np.sqrt(new_n) - np.sqrt(n[active])) / self.alpha * weights
            )
            n[active] = new_n
        return state

    def _learn_and_merge(self, examples: DataFrame, state: np.ndarray) -> np.ndarray:
        def train_shard(shard: pa.Table) -> pa.Table:
            z, n = self.learn(state, shard.sort_by("draw"))
            return pa.table({"coordinate": np.arange(len(z)), "z": z, "n": n})

        states = examples.groupBy("shard").applyInArrow(
            train_shard, "coordinate long, z double, n double"
        )
        # Decimal addition is exact, so the model doesn't depend on task completion order.
        means = (
            F.avg(F.col(name).cast("decimal(24,9)")).cast("double")
            for name in ("z", "n")
        )
        merged = (
            states.groupBy("coordinate").agg(*means).toArrow().sort_by("coordinate")
        )
        return np.array([column.to_numpy() for column in merged.columns[1:]])


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
