"""Tests for the toxicity classifier. The toxic phrases use made-up nonsense words."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    table,
)
from tieout.llm.ftrl import Ftrl
from tieout.llm.toxicity import Training, drop_toxic, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
# A unigram, a bigram and a skip-gram. The words in the last two are benign on their own.
TOXIC_PHRASES = ["Grobnik!", "utter snarf", "you {} blorp"]
BENIGN_PHRASES = ["snarf {} utter", "blorp you", "{}"]


def labelled_text(number: int) -> tuple[str, int]:
    rng = random.Random(number)
    toxic = int(number % 4 == 0)
    phrase = rng.choice(TOXIC_PHRASES if toxic else BENIGN_PHRASES).format(
        generate_text(("gap", number), 1)
    )
    return (
        f"{generate_text(number, rng.randint(3, 80))} {phrase} {generate_text(-number, 5)}",
        toxic,
    )


@pytest.fixture(scope="module")
def examples(spark):
    texts, labels = zip(*map(labelled_text, range(900)))
    return make_documents(spark, texts), table(spark, LABELS_SCHEMA, enumerate(labels))


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples, Training(learner=Ftrl(shard_size=400)))


def test_sparse_model_learns_unigrams_bigrams_and_skip_grams(spark, model):
    texts, labels = zip(*map(labelled_text, range(1000, 1400)))
    scored = collect_by_id(score_toxicity(make_documents(spark, texts), model))
    assert (
        sum(scored[doc_id].predicted != label for doc_id, label in enumerate(labels))
        <= 2
    )
    assert len(model.features) < 30


def test_long_text_causes_no_false_positive_or_negative(spark, model):
    scored = collect_by_id(
        score_toxicity(
            make_documents(spark, [LONG_TEXT, f"{LONG_TEXT} «GROBNIK»"]), model
        )
    )
    assert (scored[0].predicted, scored[1].predicted) == (0, 1)


def test_model_is_independent_of_partitioning(examples, model):
    docs_df, labels_df = (df.repartition(5) for df in examples)
    refit_model = fit_toxicity(
        docs_df, labels_df, Training(learner=Ftrl(shard_size=400))
    )
    assert refit_model.features.tolist() == model.features.tolist()
    assert refit_model.weights.tolist() == model.weights.tolist()


def test_single_example_steps_match_published_ftrl_update():
    learner = Ftrl(alpha=0.5, l1=0.6, l2=0.2, batch_size=1, passes=1)
    rng = random.Random(1)
    rows = [[0, *rng.sample(range(1, 6), 2)] for _ in range(60)] + [[0, 1, 6]]
    labels = [int(1 in row) for row in rows]
    z, n = [0.0] * 7, [0.0] * 7

    def compute_weight(i: int) -> float:
        l1, l2 = (0.6, 0.2) if i else (0, 0)
        thresholded_z = z[i] - math.copysign(l1, z[i]) if abs(z[i]) > l1 else 0
        return -thresholded_z / ((1 + math.sqrt(n[i])) / 0.5 + l2)

    for row, label in zip(rows, labels):
        weights = {i: compute_weight(i) for i in row}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - label
        for i in row:
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weights[i]
            )
            n[i] += gradient**2

    state = learner.learn(
        np.zeros((2, 7)), pa.table({"coordinates": rows, "label": labels})
    )
    learned_weights = learner.weights(state, np.arange(7))
    assert learned_weights == pytest.approx([compute_weight(i) for i in range(7)])
    assert learned_weights[6] == 0


def test_training_respects_max_examples(examples):
    model = fit_toxicity(*examples, Training(max_examples=1))
    assert len(model.features) == 0 and abs(model.bias) == pytest.approx(math.log(2))


def test_invalid_or_unmatched_labels_yield_neutral_scores(spark):
    docs_df = make_documents(spark, ["a", None, "c"])
    model = fit_toxicity(
        docs_df, table(spark, LABELS_SCHEMA, [(0, None), (None, 1), (2, 7), (99, 1)])
    )
    assert {row[1:] for row in score_toxicity(docs_df, model).collect()} == {(0.5, 0)}


def test_no_shared_features_yields_bias_only_model(spark):
    model = fit_toxicity(
        make_documents(spark, [None, "b"]),
        table(spark, LABELS_SCHEMA, [(0, 1), (1, 0)]),
    )
    assert len(model.features) == 0 and model.bias == pytest.approx(0)


def test_handles_edge_case_rows(spark, model):
    docs_df = make_edge_case_documents(spark)
    scored_df = score_toxicity(docs_df, model)
    assert [0 < row.score < 0.7 for row in scored_df.collect()] == [
        True
    ] * docs_df.count()
    assert "Exchange" not in get_executed_plan(scored_df)
    assert sorted(drop_toxic(docs_df, model).collect(), key=str) == sorted(
        docs_df.collect(), key=str
    )
    assert score_toxicity(make_documents(spark, []), model).isEmpty()
