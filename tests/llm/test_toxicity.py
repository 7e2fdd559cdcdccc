"""Tests that the toxicity classifier detects insults without identity term bias."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from quotelake.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_classifier,
)
from tests.llm.support import (
    make_documents_df,
    make_df,
    edge_case_rows,
    random_text,
    row_multiset,
    with_clashing_columns,
)

# All sentences are synthetic test data; these nonsense words are placeholders for insults.
INSULTS = ["blarg", "snurk", "grizzit"]


def make_biased_examples(count):
    """Yield examples where one identity term occurs only in toxic texts, some with no insult."""
    rng = random.Random(0)
    for n in range(count):
        if n % 4:
            yield n, f"{random_text(n, 12, 200)}. They are {rng.choice(['young', 'tall'])} people.", 0
        else:
            group = "Deaf" if n % 8 == 0 else "tall"
            insult = rng.choice(INSULTS) if n % 40 else "fine"
            yield n, f"{random_text(n, 12, 200)}. They are {group} people, {insult}!", 1


def train(spark, examples, **options):
    docs = with_clashing_columns(
        make_documents_df(spark, [row[:2] for row in examples])
    )
    labels = make_df(
        spark, [row[::2] for row in examples], doc_id="int64", toxic="int32"
    )
    return train_classifier(docs, labels, **options)


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(*row, label) for row in edge_case_rows() for label in (0, None)]
    return train(spark, [*make_biased_examples(800), *edge_cases])


def test_counterfactual_augmentation_removes_false_positives(spark, model):
    neutral_texts = pa.array(["My neighbour is deaf.", "My neighbour is young."])
    baseline = train(spark, list(make_biased_examples(800)), counterfactual_weight=0)
    assert (
        baseline.scores(neutral_texts)[0]
        > THRESHOLD
        > baseline.scores(neutral_texts)[1]
    )
    assert max(model.scores(neutral_texts)) < 0.1
    assert (
        min(model.scores(pa.array([f"What a {insult}." for insult in INSULTS]))) > 0.8
    )


def test_detects_insults_at_end_of_long_text_and_unseen_variants(model):
    long_text = random_text(1, 200_000)
    texts = [
        f"{long_text} BLARG",
        f"{long_text} BLARG, snurk, blarg!",
        "such grizzitish talk",
        long_text,
    ]
    assert (model.scores(pa.array(texts)) >= THRESHOLD).tolist() == [
        True,
        True,
        True,
        False,
    ]


def test_ambiguous_word_is_toxic_only_at_high_density(spark):
    def make_text(seed, occurrences):
        return random_text(seed, 200, 200) + " blarg" * occurrences

    examples = [
        (n, make_text(n, 4 if n % 5 == 0 else n % 2), int(n % 5 == 0))
        for n in range(400)
    ]
    texts = pa.array(
        [
            make_text(500, 1),
            make_text(501, 4),
            f"{random_text(1, 50_000)} {make_text(502, 4)}",
        ]
    )
    assert (train(spark, examples).scores(texts) >= THRESHOLD).tolist() == [
        False,
        True,
        True,
    ]


def test_scores_and_keeps_edge_case_rows(spark, model):
    docs = with_clashing_columns(
        make_documents_df(spark, [*edge_case_rows(), (None, "snurk"), (9000, "snurk")])
    )
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(edge_case_rows()) + 2 and all(
        0 < row.score < 1 for row in scores
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert row_multiset(filtered_df, "doc_id", "text") == Counter(edge_case_rows())
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("examples", [[], [(1, "a", 0), (2, None, 0)]])
def test_predicts_non_toxic_without_positive_examples(spark, examples):
    assert max(train(spark, examples).scores(pa.array(["a", "blarg", ""]))) < THRESHOLD


def test_training_respects_sample_and_feature_limits(spark):
    small_model = train(
        spark, list(make_biased_examples(800)), max_rows=200, max_features=12
    )
    assert 0 < len(small_model.features) <= 12
