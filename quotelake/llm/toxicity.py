"""A toxicity classifier trained to be invariant to the identity terms in a text.

Some groups are mentioned far more often in toxic training examples than in non-toxic ones, so a
naive classifier learns to flag the mention itself. To counter this, each labelled sentence with an
identity term is paired with counterfactuals that swap the term, and the score difference is
penalised (Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).

The model is a sparse logistic regression on words and word prefixes. Its weights are non-negative
and long texts are also scored per passage, so no amount of benign text can mask a toxic passage.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import (
    BATCH_BYTES,
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    rebatch_by_text_size,
)
from quotelake.llm.corpus import long_id, eager_shuffle_cleanup, text_or_empty
from quotelake.llm.words import ALPHANUMERIC, Words, split_words
from quotelake.runtime import materialize_with_metrics, spread

# Terms for demographic groups. The last few are controls that anchor the rest to a neutral score.
IDENTITY_TERMS = tuple("""
    gay lesbian bisexual queer transgender trans straight heterosexual homosexual
    woman women man men female male girls boys
    black white asian african european american arab indian chinese mexican latino hispanic
    muslim muslims jewish jews christian christians catholic hindu buddhist sikh atheist
    immigrant immigrants refugee refugees disabled blind deaf elderly young
    local neighbouring assorted
    """.split())
# Scores at or above this threshold are classified as toxic.
THRESHOLD = 0.3

# A word's features are the whole word and its prefixes, which are shared by its inflected forms.
_STEM_BYTES = (4, 5, 6, 7)
_PASSAGE_WORDS = 500
_SENTENCE_WORDS = 16
# Minimum z-score of a feature's association with the label for it to be selected.
_MIN_SIGNIFICANCE = 3.5
# A feature found in at least this many toxic texts and no non-toxic ones is "conclusive":
# a single occurrence gives it the maximum feature value.
_CONCLUSIVE_TEXTS = 50
_SENTENCE = re.compile(r"[^.!?\n]+")
_COORDINATE_DESCENT_SWEEPS = 40


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression: features with nonzero weights, and the bias in log-odds."""

    features: pa.Array
    conclusive: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. `texts` must not contain nulls."""
        words = split_words(texts, ALPHANUMERIC)
        occurrences = _find_feature_occurrences(words, self.features)
        passage_counts = words.counts // _PASSAGE_WORDS + 1
        text_idx = lengths_to_run_ids(passage_counts)
        passage_idx = concat_ranges(np.zeros_like(passage_counts), passage_counts)
        starts = (
            words.offsets[text_idx]
            + passage_idx * words.counts[text_idx] // passage_counts[text_idx]
        )
        passage_margins = self._margins(occurrences, np.append(starts, len(words.ids)))
        max_margins = np.maximum.reduceat(
            passage_margins, lengths_to_offsets(passage_counts)[:-1]
        )
        return _sigmoid(
            self.bias
            + np.maximum(self._margins(occurrences, words.offsets), max_margins)
        )

    def _margins(
        self, occurrences: tuple[np.ndarray, np.ndarray], offsets: np.ndarray
    ) -> np.ndarray:
        rows, columns, values = _build_sparse_features(
            *occurrences, offsets, self.conclusive
        )
        return np.bincount(rows, self.weights[columns] * values, len(offsets) - 1)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    counterfactual_weight: float = 1.0,
    reg_strength: float = 2.0,
    max_rows: int = 20_000,
    max_features: int = 1_000,
) -> ToxicityModel:
    """Train the classifier on `docs` joined by `doc_id` to the binary `toxic` column of `labels`.

    Training uses a sample of at most `max_rows` untruncated labelled documents and the
    `max_features` most significant features in that sample. Only this feature matrix is collected
    to the driver. The squared change in log-odds under an identity term swap is added to the loss,
    scaled by `counterfactual_weight`. `reg_strength` scales the regularization, which is strongest
    for the least significant features.

    Null labels and ids are ignored. A document with conflicting labels is treated as toxic.
    Examples are deduplicated by id and by text. If there are no toxic examples, every text scores
    below the threshold.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        examples, metrics = materialize_with_metrics(
            _sample_labelled_texts(docs, labels, max_rows),
            texts=F.count("*"),
            toxic=F.count_if("toxic"),
        )
        selected_features = _select_features(
            examples, metrics["texts"], metrics["toxic"], max_features
        )
        features = selected_features["feature"].combine_chunks().cast(pa.large_binary())
        conclusive = selected_features["conclusive"].to_numpy()
        matrix = examples.mapInArrow(
            partial(_encode, features=features, conclusive=conclusive),
            "toxic boolean, columns array<int>, values array<float>",
        ).toArrow()
        unscaled_penalty = _build_counterfactual_penalty(
            examples, features, identity_terms
        )
    reg_strengths = reg_strength / selected_features["significance"].to_numpy() ** 2
    sentence_values = np.where(
        conclusive, 1.0, _normalize_term_frequency(1, _SENTENCE_WORDS)
    )
    penalty = (
        counterfactual_weight
        * unscaled_penalty
        * np.outer(sentence_values, sentence_values)
    )
    weights, bias = _fit_logistic_regression(
        _add_single_feature_rows(matrix, conclusive), penalty, reg_strengths
    )
    is_active = weights > 0
    return ToxicityModel(
        features.filter(is_active), conclusive[is_active], weights[is_active], bias
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` in [0, 1] for each input row, based only on its text.

    Null texts are treated as empty and get the minimum score. Texts are never truncated. Null ids,
    duplicate rows and empty DataFrames pass through, and other columns are ignored.
    """
    texts = spread(docs.select(long_id(), text_or_empty()))
    return texts.select("doc_id", _score(model, F.col("text")).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to rows that score below `threshold`, preserving all columns."""
    return spread(docs).filter(_score(model, text_or_empty()) < threshold)


def _score(model: ToxicityModel, text: Column) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *(model.scores(batch["text"]) for batch in batches)])
        )

    return F.arrow_udf(score, "double")(text)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample the labelled ids with the lowest hashes. Return distinct texts with `toxic` labels."""
    sampled_labels = (
        labels.select(long_id(), (F.col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # Safe to broadcast: `sampled_labels` has at most `max_rows` rows.
    labelled_docs = docs.select(long_id(), text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduped_by_id = labelled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    deduped_by_text = deduped_by_id.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return deduped_by_text.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "text"
    )


def _select_features(
    examples: DataFrame, num_texts: int, num_toxic: int, limit: int
) -> pa.Table:
    """Select the top features by a score test against the label, with their `significance`."""
    toxic_rate = (num_toxic + 0.5) / (num_texts + 1)
    partial_sums = examples.mapInArrow(
        partial(_score_test_sums, share=toxic_rate),
        "feature binary, excess double, squares double, texts long, clean long",
    )
    std_dev = F.sqrt((F.sum("squares") + 0.25) * toxic_rate * (1 - toxic_rate))
    significance = F.round(F.sum("excess") / std_dev, 6).alias("significance")
    conclusive = (F.sum("clean") == 0) & (F.sum("texts") >= _CONCLUSIVE_TEXTS)
    feature_stats = partial_sums.groupBy("feature").agg(
        significance, conclusive.alias("conclusive")
    )
    significant_features = feature_stats.filter(
        F.col("significance") >= _MIN_SIGNIFICANCE
    )
    return (
        significant_features.orderBy(F.desc("significance"), "feature")
        .limit(limit)
        .toArrow()
    )


def _build_counterfactual_penalty(
    examples: DataFrame, features: pa.Array, identity_terms: Sequence[str]
) -> np.ndarray:
    """Build Q such that w'Qw sums the mean squared log-odds change per swap over all mentions.

    Identical deltas are aggregated first, so the number of rows collected to the driver is bounded
    by the set of identity terms.
    """
    deltas = examples.mapInArrow(
        partial(_swap_identity_terms, features=features, terms=identity_terms),
        "columns array<int>, changes array<int>, pairs long",
    )
    penalty = np.zeros((len(features), len(features)))
    for columns, delta, pair_count in sorted(
        deltas.groupBy("columns", "changes").sum().collect()
    ):
        penalty[np.ix_(columns, columns)] += pair_count * np.outer(delta, delta)
    return penalty / max(len(identity_terms) - 1, 1)


def _add_single_feature_rows(matrix: pa.Table, conclusive: np.ndarray) -> pa.Table:
    """Append a synthetic toxic row for each conclusive feature, containing only that feature.

    This prevents co-occurring features from absorbing its weight.
    """
    columns = np.flatnonzero(conclusive).tolist()
    rows = [{"toxic": True, "columns": [column], "values": [1.0]} for column in columns]
    return pa.concat_tables([matrix, pa.Table.from_pylist(rows, matrix.schema)])


def _fit_logistic_regression(
    matrix: pa.Table, penalty: np.ndarray, reg_strengths: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the penalised logistic loss by coordinate descent with damped Newton steps.

    Each weight w has an elastic net penalty of w + w^2 / 16, scaled by its entry in
    `reg_strengths`. The L2 term spreads weight across correlated features.
    """
    labels = matrix["toxic"].to_numpy().astype(np.float64)
    columns, values = (
        pc.list_flatten(matrix[name]).to_numpy() for name in ("columns", "values")
    )
    rows = lengths_to_run_ids(pc.list_value_length(matrix["columns"]).to_numpy())
    order = np.argsort(columns, kind="stable")
    split_points = np.searchsorted(columns[order], np.arange(1, len(reg_strengths)))
    rows = np.split(rows[order], split_points)
    values = np.split(values[order].astype(np.float64), split_points)
    weights, bias = np.zeros(len(reg_strengths)), -2.0
    margins = np.full(len(labels), bias)
    for _ in range(_COORDINATE_DESCENT_SWEEPS):
        for j, (reg_strength, feature_rows, feature_values) in enumerate(
            zip(reg_strengths, rows, values)
        ):
            probs = _sigmoid(margins[feature_rows])
            gradient = (
                feature_values @ (probs - labels[feature_rows])
                + 2 * penalty[j] @ weights
            )
            gradient += reg_strength * (1 + weights[j] / 8)
            hessian = (
                feature_values**2 @ (probs * (1 - probs))
                + 2 * penalty[j, j]
                + reg_strength / 8
            )
            step = max(min(-gradient / hessian, 2.0), -2.0, -weights[j])
            weights[j] += step
            margins[feature_rows] += step * feature_values
        probs = _sigmoid(margins)
        gradient = (probs - labels).sum() + bias + 2
        hessian = probs @ (1 - probs) + 1
        step = float(np.clip(-gradient / hessian, -1, 1))
        bias, margins = bias + step, margins + step
    return weights, bias


def _word_features(vocabulary: pa.Array) -> list[pa.Array]:
    """Return whole-word features and one array per stem length, null where a word is too short."""
    lengths = pc.binary_length(vocabulary)
    null_value = pa.scalar(None, vocabulary.type)
    space, separator = (pa.scalar(text, vocabulary.type) for text in (b" ", b""))
    return [
        pc.binary_join_element_wise(vocabulary, space, separator),
        *(
            pc.if_else(
                pc.less(lengths, stem_length),
                null_value,
                pc.binary_slice(vocabulary, 0, stem_length),
            )
            for stem_length in _STEM_BYTES
        ),
    ]


def _find_feature_occurrences(
    words: Words, features: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and column index of every feature occurrence."""
    occurrences = []
    for vocab_features in _word_features(words.vocabulary):
        columns = (
            pc.index_in(vocab_features, features).fill_null(-1).to_numpy()[words.ids]
        )
        occurrences.append(
            (positions := np.flatnonzero(columns >= 0), columns[positions])
        )
    return tuple(map(np.concatenate, zip(*occurrences)))


def _build_sparse_features(
    positions: np.ndarray,
    columns: np.ndarray,
    offsets: np.ndarray,
    conclusive: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Build a COO matrix as (rows, columns, values), with one row per span between `offsets`."""
    rows = np.searchsorted(offsets, positions, "right") - 1
    packed_indices, counts = np.unique(rows << 32 | columns, return_counts=True)
    rows, columns = np.divmod(packed_indices, 1 << 32)
    values = np.where(
        conclusive[columns],
        1.0,
        _normalize_term_frequency(counts, np.diff(offsets)[rows]),
    )
    return rows, columns, values


def _score_test_sums(
    batches: Iterable[pa.RecordBatch], share: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, limit=BATCH_BYTES // 2):
        words = split_words(batch["text"], ALPHANUMERIC)
        features = pc.unique(
            pa.concat_arrays(_word_features(words.vocabulary))
        ).drop_null()
        occurrences = _find_feature_occurrences(words, features)
        conclusive = np.zeros(len(features), bool)
        rows, columns, values = _build_sparse_features(
            *occurrences, words.offsets, conclusive
        )
        residuals = batch["toxic"].to_numpy(zero_copy_only=False)[rows] - share
        if len(features):
            yield pa.record_batch(
                {
                    "feature": features.cast(pa.binary()),
                    "excess": np.bincount(columns, values * residuals),
                    "squares": np.bincount(columns, values**2),
                    "texts": np.bincount(columns),
                    "clean": np.bincount(
                        columns[residuals < 0], minlength=len(features)
                    ),
                }
            )


def _encode(
    batches: Iterable[pa.RecordBatch], features: pa.Array, conclusive: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = split_words(batch["text"], ALPHANUMERIC)
        occurrences = _find_feature_occurrences(words, features)
        rows, columns, values = _build_sparse_features(
            *occurrences, words.offsets, conclusive
        )
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        yield pa.record_batch(
            {
                "toxic": batch["toxic"],
                "columns": list_array(columns.astype(np.int32), offsets),
                "values": list_array(values.astype(np.float32), offsets),
            }
        )


def _swap_identity_terms(
    batches: Iterable[pa.RecordBatch], features: pa.Array, terms: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Count the feature deltas produced by swapping one identity term in a sentence for another."""
    lexicon = pa.array([term.lower().encode() for term in terms], pa.large_binary())
    term_pattern = re.compile(
        rf"\b(?:{'|'.join(map(re.escape, terms))})\b", re.IGNORECASE
    )
    delta_counts = Counter()
    for batch in rebatch_by_text_size(batches):
        words = split_words(batch["text"], ALPHANUMERIC)
        is_term = pc.is_in(words.vocabulary, lexicon).to_numpy(zero_copy_only=False)
        matching_rows = np.unique(words.text_of(np.flatnonzero(is_term[words.ids])))
        for text in batch["text"].take(matching_rows).to_pylist():
            for sentence in _SENTENCE.findall(text):
                for term in set(term_pattern.findall(sentence)):
                    fragments = re.split(rf"\b{re.escape(term)}\b", sentence)
                    variants = [
                        replacement.join(fragments) for replacement in (term, *terms)
                    ]
                    delta_counts.update(_feature_deltas(variants, features))
    int_list_type = pa.list_(pa.int32())
    yield pa.record_batch(
        {
            "columns": pa.array(
                [columns for columns, _ in delta_counts], int_list_type
            ),
            "changes": pa.array([delta for _, delta in delta_counts], int_list_type),
            "pairs": pa.array(delta_counts.values(), pa.int64()),
        }
    )


def _feature_deltas(
    sentences: list[str], features: pa.Array
) -> Iterator[tuple[tuple, tuple]]:
    """Yield changed columns and deltas (+1 or -1) for each sentence that differs from the first."""
    words = split_words(pa.array(sentences), ALPHANUMERIC)
    positions, columns = _find_feature_occurrences(words, features)
    indicators = np.zeros((len(sentences), len(features)), np.int8)
    indicators[words.text_of(positions), columns] = 1
    for delta in indicators[1:] - indicators[0]:
        if len(changed_columns := np.flatnonzero(delta)):
            yield tuple(changed_columns.tolist()), tuple(
                delta[changed_columns].tolist()
            )


def _normalize_term_frequency(
    count: np.ndarray | int, num_words: np.ndarray | int
) -> np.ndarray | float:
    """Scale a term count to [0, 1), downweighting isolated occurrences in long texts."""
    return count**2 / (count**2 + np.sqrt(num_words) / 4)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
