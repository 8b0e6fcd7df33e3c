"""Toxicity scoring with FTRL-proximal logistic regression over hashed n-grams and skip-grams.

Features are binary, so an insult has the same weight regardless of text length. They are 64-bit
hashes: in a smaller hash space, a long clean text would collide with a toxic feature by chance.
The large space adds no cost, because a feature only gets an index if it is associated with the
label in the training data, and L1 regularization sets most of those weights to zero.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tieout.llm.batches import (
    Columns,
    distinct_pairs,
    lists_by_row,
    map_partitions,
    map_slices,
    prepare_python_tasks,
    iter_slices,
)
from tieout.llm.documents import doc_id, sanitize_text
from tieout.llm.ftrl import BIAS_INDEX, Ftrl, sigmoid
from tieout.llm.words import Words
from tieout.sources.scratch import materialize, scratch_scope

# Word offsets that make up each feature: unigram, bigram and 1-skip bigram.
Patterns = Sequence[Sequence[int]]
PATTERNS = ((0,), (0, 1), (0, 2))
THRESHOLD = 0.7


@dataclass(frozen=True)
class Training:
    """Training configuration for the toxicity model.

    At most `max_examples` labelled documents are used, sampled by a hash of their id. A feature is
    selected if it is among the `max_features` most common in toxic examples, occurs in at least
    `min_support` of them, and has a G statistic of at least `min_evidence` against the label.
    """

    patterns: Patterns = PATTERNS
    max_examples: int = 50_000
    max_features: int = 500_000
    min_support: int = 2
    min_evidence: float = 8.0
    learner: Ftrl = Ftrl()


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of at most `Training.max_features` hashed `features` with non-zero weights."""

    patterns: Patterns
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that `text` is toxic. `text` must not be null."""
        prepare_python_tasks(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = broadcast_model.value
            feature_index = pd.Index(model.features)
            for texts in batches:
                weight_sums = [np.zeros(0)]
                for chunk in iter_slices(texts):
                    row_idx, col_idx = _find_known_features(
                        chunk, model.patterns, feature_index
                    )
                    weight_sums.append(
                        np.bincount(row_idx, model.weights[col_idx], len(chunk))
                    )
                yield pa.array(sigmoid(model.bias + np.concatenate(weight_sums)))

        return toxicity(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: Training | None = None
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Other labels, null ids and labels without a document are ignored. Examples are deduplicated by
    text and label. If either class is missing, the model predicts the smoothed fraction of toxic
    examples, which is 0.5 when there are no examples.
    """
    config = config or Training()
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            _sample_training_examples(docs, labels, config.max_examples)
        )
        label_counts = dict(examples.groupBy("label").count().collect())
        n_clean = label_counts.get(0, 0)
        n_toxic = label_counts.get(1, 0)
        if not (n_clean and n_toxic):
            bias = np.log((n_toxic + 1) / (n_clean + 1))
            return ToxicityModel(
                config.patterns, np.zeros(0, np.int64), np.zeros(0), bias
            )
        features = _select_features(examples, n_clean, n_toxic, config)
        encoded = materialize(_encode_examples(examples, features, config.patterns))
        weights = config.learner.fit(encoded, n_clean + n_toxic, len(features) + 1)
    nonzero = np.flatnonzero(weights[1:])
    return ToxicityModel(
        config.patterns, features[nonzero], weights[1:][nonzero], weights[BIAS_INDEX]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if score >= `threshold`), without a shuffle.

    Each row is scored on its full text alone, so duplicate rows and null ids need no special
    handling. Null or empty text is scored from the bias only. Empty input gives an empty result.
    """
    scored = docs.select(
        doc_id(), model.score(docs.sparkSession, sanitize_text()).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that `score_toxicity` classifies as clean, preserving all columns."""
    return docs.where(model.score(docs.sparkSession, sanitize_text()) < threshold)


def hashed_features(
    texts: pa.Array, patterns: Patterns
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes of each pattern's occurrences, ignoring case and punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = Words.of(normalized)
    encoded = words.values.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    row_idx = np.repeat(np.arange(len(texts), dtype=np.int32), words.counts)
    for pattern in patterns:
        count = max(len(hashes) - pattern[-1], 0)
        ngram_hashes = np.zeros(count, np.uint64)
        for offset in pattern:
            multiplier = xxh3_64_intdigest(bytes([*pattern, offset])) | 1
            ngram_hashes += hashes[offset : offset + count] * np.uint64(multiplier)
        same_row = row_idx[:count] == row_idx[pattern[-1] :]
        yield row_idx[:count][same_row], ngram_hashes[same_row].view(np.int64)


def _find_known_features(
    texts: pa.Array, patterns: Patterns, feature_index: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, feature) index pairs for features found in `feature_index`."""
    rows, columns = [], []
    for row_idx, hashes in hashed_features(texts, patterns):
        col_idx = feature_index.get_indexer(hashes)
        hits = np.flatnonzero(col_idx >= 0)
        rows.append(row_idx[hits])
        columns.append(col_idx[hits])
    return distinct_pairs(np.concatenate(rows), np.concatenate(columns))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    texts = docs.select(doc_id(), sanitize_text())
    sample = (
        labels.select(doc_id(), F.col("toxic").try_cast("int").alias("label"))
        .where(F.col("label").isin(0, 1))
        .join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(limit)
    )
    return (
        texts.join(F.broadcast(materialize(sample)), "doc_id")
        .select("text", "label")
        .distinct()
    )


def _select_features(
    examples: DataFrame, n_clean: int, n_toxic: int, config: Training
) -> np.ndarray:
    """Select features by G-test, using the most common features in toxic examples as candidates."""

    def count_features(batch: pa.RecordBatch) -> Columns:
        row_idx, hashes = map(
            np.concatenate, zip(*hashed_features(batch["text"], config.patterns))
        )
        col_idx, features = pd.factorize(hashes)
        return features, np.bincount(distinct_pairs(row_idx, col_idx)[1])

    candidates = (
        map_slices(
            examples.where("label = 1"), count_features, "feature long, texts long"
        )
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .where(F.col("texts") >= config.min_support)
        .orderBy(F.desc("texts"), "feature")
        .limit(config.max_features)
        .toArrow()
    )
    features = candidates["feature"].to_numpy()

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        feature_index = pd.Index(features)
        doc_freq = np.zeros(len(features), np.int64)
        for batch in batches:
            np.add.at(
                doc_freq,
                _find_known_features(batch["text"], config.patterns, feature_index)[1],
                1,
            )
        nonzero = np.flatnonzero(doc_freq)
        yield nonzero, doc_freq[nonzero]

    counts = map_partitions(
        examples.where("label = 0"), count_candidates, "at long, texts long"
    )
    col_idx, doc_freq = counts.groupBy("at").sum("texts").toArrow().columns
    clean_freq = np.bincount(col_idx.to_numpy(), doc_freq.to_numpy(), len(features))
    g_scores = _g_statistic(
        candidates["texts"].to_numpy(), clean_freq, n_toxic, n_clean
    )
    return features[g_scores >= config.min_evidence]


def _g_statistic(
    toxic_freq: np.ndarray, clean_freq: np.ndarray, n_toxic: int, n_clean: int
) -> np.ndarray:
    observed = np.array(
        [[toxic_freq, n_toxic - toxic_freq], [clean_freq, n_clean - clean_freq]], float
    )
    expected = (
        observed.sum(0, keepdims=True)
        * observed.sum(1, keepdims=True)
        / (n_toxic + n_clean)
    )
    ratio = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    return 2 * (observed * np.log(ratio)).sum((0, 1))


def _encode_examples(
    examples: DataFrame, features: np.ndarray, patterns: Patterns
) -> DataFrame:
    """Encode examples as sparse learner input. Feature i is coordinate i + 1, after the bias."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        feature_index = pd.Index(features)
        for batch in batches:
            row_idx, col_idx = _find_known_features(
                batch["text"], patterns, feature_index
            )
            row_idx, coordinates = distinct_pairs(
                np.append(row_idx, np.arange(len(batch))),
                np.append(col_idx + 1, [BIAS_INDEX] * len(batch)),
            )
            yield batch["draw"], batch["label"], lists_by_row(
                row_idx, coordinates, len(batch)
            )

    hashed = examples.withColumn("draw", F.xxhash64("text", "label"))
    return map_partitions(
        hashed, encode, "draw long, label int, coordinates array<int>"
    )
