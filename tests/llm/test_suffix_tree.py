"""Tests that the suffix tree matches a brute-force reference and learns predictive contexts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quotelake.llm.chunks import ChunkedCorpus
from quotelake.llm.suffix_tree import score_documents
from tests.llm.support import (
    make_documents_df,
    lower,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    words_of,
)

END_TOKEN = " "
WEIGHTS = [0.1, 0.3, 0.5, 0.7, 0.85, 0.95, 0.99]


def iter_token_contexts(text, max_depth):
    """Yield each token with its preceding contexts, ordered from empty to longest."""
    tokens = [END_TOKEN, *words_of(lower(text)), END_TOKEN]
    for i in range(1, len(tokens)):
        yield tokens[i], [
            tuple(tokens[i - n : i]) for n in range(min(max_depth, i) + 1)
        ]


def brute_force(train_texts, texts, max_depth, min_count, min_divergence):
    next_counts = defaultdict(Counter)
    for text in train_texts:
        for token, contexts in iter_token_contexts(text, max_depth):
            for context in contexts:
                next_counts[context][token] += 1
    totals = {context: counts.total() for context, counts in next_counts.items()}
    unigram_counts = next_counts[()]
    train_tokens = totals[()]

    def gain(context, predictor, weight):
        def likelihood_ratio(token):
            leave_one_out_prob = (next_counts[predictor][token] - 1) / max(
                totals[predictor] - 1, 1
            )
            return leave_one_out_prob / ((unigram_counts[token] - 0.5) / train_tokens)

        return sum(
            n * math.log10(1 + weight * (likelihood_ratio(t) - 1))
            for t, n in next_counts[context].items()
        )

    candidates = [
        context for context in totals if context and totals[context] >= min_count
    ]
    best_weights = {
        c: max(WEIGHTS, key=lambda weight: gain(c, c, weight)) for c in candidates
    }
    parent_gains = {
        c: max(gain(c, c[1:], best_weights[c[1:]]), 0) if c[1:] else 0
        for c in candidates
    }
    state_weights = {
        c: w
        for c, w in best_weights.items()
        if gain(c, c, w) - parent_gains[c] >= min_divergence
    } | {(): 0}
    for text in texts:
        in_vocab, base_log_probs, log_probs = [], [], []
        for token, contexts in iter_token_contexts(text, max_depth):
            state = next(
                context for context in reversed(contexts) if context in state_weights
            )
            base_prob = (unigram_counts[token] + 0.5) / (
                train_tokens + 0.5 * (len(unigram_counts) + 1)
            )
            state_prob = next_counts[state][token] / totals[state]
            in_vocab.append(unigram_counts[token] > 0)
            base_log_probs.append(math.log10(base_prob))
            log_probs.append(
                math.log10(
                    state_weights[state] * state_prob
                    + (1 - state_weights[state]) * base_prob
                )
            )
        yield len(in_vocab), sum(in_vocab), train_tokens, sum(base_log_probs), sum(
            log_probs
        )


def grammar(seed):
    """Generate synthetic text in which the word after "of" depends on the word before it."""
    rng = random.Random(seed)
    kinds = rng.choices("123", k=20)
    return " ".join(
        f"{random_text(rng.random(), 1, 30)} A{kind} of b{kind}" for kind in kinds
    )


@pytest.mark.parametrize(("share", "fan_out"), [(0.001, 4096), (0, 4096), (0, 3)])
def test_matches_brute_force(spark, monkeypatch, share, fan_out):
    monkeypatch.setattr("quotelake.llm.chunks.FAN_OUT", fan_out)
    rows = [*((n, grammar(n)) for n in range(120)), *edge_case_rows()]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    train_texts = [text for id_, text in rows if id_ is not None and id_ % 4 != 1]
    min_count = math.ceil(share * sum(len(words_of(text)) + 1 for text in train_texts))
    scored_df = score_documents(
        docs, F.col("doc_id") % 4 != 1, 3, min_count or 2, 2.0, chunk_bytes=30_000
    )
    expected = sorted(
        brute_force(train_texts, [text for _, text in rows], 3, min_count, 2.0)
    )
    actual = scored_df.select(
        "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ).collect()

    def round_row(row):
        return [round(value, 6) for value in row]

    for actual_row, expected_row in zip(
        sorted(actual, key=round_row), sorted(expected, key=round_row), strict=True
    ):
        assert tuple(actual_row) == pytest.approx(expected_row, rel=1e-9)


def test_keeps_rare_divergent_context_in_large_corpus(spark):
    train_texts = ["rare pair"] * 2 + ["filler " * 20_000] * 10
    docs = make_documents_df(spark, enumerate(["rare pair", *train_texts]))
    actual = (
        score_documents(docs, F.col("doc_id") > 0).filter("not is_training").first()
    )
    [(*_, expected)] = brute_force(train_texts, ["rare pair"], 4, 0, 4.0)
    assert actual.mean_depth == 1
    assert actual.score == pytest.approx(expected, rel=1e-9)


def test_each_aggregation_shuffles_less_than_twice_the_text_size(spark, monkeypatch):
    def record_shuffle_size(
        chunks, payload_df, *args, reply_to=ChunkedCorpus._reply_to
    ):
        shuffle_sizes.append(
            payload_df.agg(F.sum(F.length("keys") + F.length("values"))).first()[0]
        )
        return reply_to(chunks, payload_df, *args)

    monkeypatch.setattr(ChunkedCorpus, "_reply_to", record_shuffle_size)
    texts = [f"{random_text(n, 300, vocabulary=150)} {grammar(n)}" for n in range(150)]
    shuffle_sizes = []
    scored_df = score_documents(
        make_documents_df(spark, enumerate(texts)), max_depth=2, chunk_bytes=30_000
    )
    assert max(shuffle_sizes) < 2 * sum(map(len, texts))
    expected = [score for *_, score in brute_force(texts, texts, 2, 2, 4.0)]
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(
        expected, rel=1e-9
    )


def test_duplicate_passages_are_aggregated_in_few_passes_and_only_up_to_bigrams(
    spark, monkeypatch
):
    def record_key_count(chunks, payload_df, *args, reply_to=ChunkedCorpus._reply_to):
        key_counts.append(payload_df.agg(F.sum("size")).first()[0] or 0)
        return reply_to(chunks, payload_df, *args)

    monkeypatch.setattr(ChunkedCorpus, "_reply_to", record_key_count)
    texts = [" ".join(f"t{n % 10}w{i}" for i in range(200)) for n in range(20)]
    key_counts = []
    scored_df = score_documents(make_documents_df(spark, enumerate(texts)))
    # Each token is shuffled three times: as a unigram, in a bigram and as a context.
    assert sum(key_counts) < 3.1 * 20 * 201 and len(key_counts) == 6
    expected = [score for *_, score in brute_force(texts, texts, 4, 2, 4.0)]
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(
        expected, rel=1e-9
    )


def test_scoring_avoids_shuffle_and_keeps_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "a b"),
        (None, "a b c"),
        (None, None),
        (2, ""),
    ]
    scored_df = score_documents(make_documents_df(spark, rows))
    assert "Exchange" not in scored_df._jdf.queryExecution().executedPlan().toString()
    texts = [text for _, text in rows]
    actual = scored_df.collect()
    assert Counter(row.doc_id for row in actual) == {1: 3, None: 2, 2: 1}
    expected = sorted(score for *_, score in brute_force(texts, texts, 4, 2, 4.0))
    assert sorted(row.score for row in actual) == pytest.approx(expected, rel=1e-9)


def test_keeps_divergent_context_with_uninformative_parent(spark):
    texts = [f"a{n % 3} kind of b{n % 3} {random_text(n, 2, 30)}" for n in range(90)]
    scored_df = score_documents(
        make_documents_df(spark, enumerate(texts)), F.col("doc_id") >= 9
    )
    expected = [score for *_, score in brute_force(texts[9:], texts, 4, 2, 4.0)]
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(
        expected, rel=1e-9
    )
    assert sum(expected) > sum(
        score for *_, score in brute_force(texts[9:], texts, 2, 2, 4.0)
    )


def test_keeps_long_contexts_only_when_predictive(spark):
    def evaluate_held_out(make_text):
        docs = make_documents_df(spark, [(n, make_text(n)) for n in range(300)])
        scored_df = score_documents(docs, F.col("doc_id") >= 50).filter(
            "not is_training"
        )
        gain = (F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")
        return scored_df.agg(gain, F.avg("mean_depth")).first()

    gain, depth = evaluate_held_out(grammar)
    assert gain > 0.6 and 1.2 < depth < 1.4
    gain, depth = evaluate_held_out(lambda seed: random_text(seed, 80, vocabulary=40))
    assert abs(gain) < 0.002 and depth < 0.05


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = score_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)]), F.lit(None).cast("boolean")
    )
    assert sorted(scored_df.collect()) == [
        (1, False, 3, 0, 0, 0, 0, 0),
        (2, False, 1, 0, 0, 0, 0, 0),
    ]
    assert score_documents(make_documents_df(spark, [])).collect() == []
