"""Score documents with a word-level probabilistic suffix tree.

See Ron, Singer and Tishby, "The Power of Amnesia" (1996). Training has three steps:

1. Tokenize the documents once, then count all unigrams and bigrams.
2. Count higher-order n-grams, one order at a time. An n-gram containing a bigram that is unique in
   the training set must also be unique, so its count is known without a shuffle.
3. At each depth, smooth every context's distribution towards the root (unigram) distribution.
   Retain the context if it diverges from its parent, the context without its oldest token.

A context with the same count as its parent occurs at the same positions, as in duplicated passages.
It inherits its parent's counts and weight and cannot diverge from it, so it also skips the shuffle.

Each token is then predicted from the longest retained context immediately preceding it. The tree
grows with the corpus, so counts, log-likelihood gains and weights are aggregated by hash, and each
chunk of documents only receives the values for its own contexts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import (
    BATCH_BYTES,
    chain_hash,
    compress,
    decompress,
    distinct,
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    sort_hashes,
)
from quotelake.llm.chunks import ChunkedCorpus, PartialAggregate, AggregateSpec
from quotelake.llm.corpus import long_id, materialize, text_or_empty
from quotelake.llm.words import LOWER_CASE, hash_words

# Candidate weights for interpolating a context's distribution with the root distribution.
_INTERPOLATION_WEIGHTS = np.array([0.1, 0.3, 0.5, 0.7, 0.85, 0.95, 0.99])
_PSEUDO_COUNT = 0.5
# Sentinel hash for the end-of-text token.
_END_TOKEN = 2**61 - 1

_TOKENS_SCHEMA = "doc_ids array<long>, is_training binary, lengths binary, vocabulary binary, ids binary"
_SCORES_SCHEMA = (
    "doc_id long, is_training boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, mean_depth double"
)


class _RootStats(NamedTuple):
    """Total and distinct token counts of the training set."""

    train_tokens: int
    vocabulary_size: int


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    max_depth: int = 4,
    min_count: int = 2,
    min_divergence: float = 4.0,
    chunk_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Train a suffix tree on the rows where `training` is true (default: all) and score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended.
    A context has up to `max_depth` tokens and must precede at least `min_count` training tokens.
    It is retained if their leave-one-out likelihood is at least 10 ** `min_divergence` times that
    under its parent. A context seen once cannot pass this test, so by default `min_count` prunes
    nothing extra.

    Returns one row per input row: `doc_id`, `is_training`, `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens`, the text's log10 probability under the root alone (`base_score`,
    with a pseudocount of 0.5 for every token and one unknown token) and under the tree (`score`),
    and the `mean_depth` of the contexts used.

    Null text is treated as empty and has only the end token. Text is never truncated. Duplicate
    rows are counted separately, ids may be null, and a null `training` value is treated as false.
    Without training rows every score is 0. Other columns are ignored; empty input returns no rows.
    """
    is_training = (
        F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    )
    input_df = docs.select(long_id(), text_or_empty(), is_training.alias("is_training"))
    chunks = ChunkedCorpus(input_df, chunk_bytes).stored_as(_tokenize, _TOKENS_SCHEMA)
    counts = []
    decisions = []

    def make_chunk_loader() -> Callable[..., _Chunk]:
        """Return a chunk loader for the counts and pruning decisions computed so far."""
        return partial(_Chunk, min_count, min_divergence, len(counts))

    def count_next_ngrams() -> DataFrame:
        load_chunk = make_chunk_loader()
        return chunks.pool(
            lambda *inputs: load_chunk(*inputs).next_counts(), np.add.reduceat, *counts
        )

    def map_chunks(func: Callable[[_Chunk], pa.Table], schema: str) -> DataFrame:
        load_chunk = make_chunk_loader()
        return chunks.apply(
            lambda *inputs: func(load_chunk(*inputs)), schema, *counts, *decisions
        )

    counts.append(chunks.deliver(count_next_ngrams()))
    root = _compute_root_stats(
        map_chunks(_Chunk.root_share, "tokens long, kinds double")
    )
    encode_decisions = partial(_encode_pruning_decisions, min_divergence=min_divergence)
    pruning_spec = AggregateSpec(
        partial(_Chunk.evidence, root=root), _sum_row_groups, encode_decisions
    )
    count_spec = AggregateSpec(_Chunk.next_counts, np.add.reduceat)
    if max_depth > 0:
        counts.append(chunks.deliver(count_next_ngrams()))
    for depth in range(1, max_depth + 1):
        specs = [pruning_spec, count_spec] if depth < max_depth else [pruning_spec]
        aggregates = chunks.pool_in_turns(
            make_chunk_loader(), specs, *counts, *decisions
        )
        new_decisions, *new_counts = map(chunks.deliver, aggregates)
        decisions.append(new_decisions)
        counts.extend(new_counts)
    return map_chunks(partial(_Chunk.scores, root=root), _SCORES_SCHEMA)


def _tokenize(rows: pa.Table) -> pa.Table:
    """Tokenize a chunk into one row, encoding tokens as indices into a sorted hash vocabulary."""
    hashes, offsets = hash_words(rows["text"], LOWER_CASE)
    vocabulary, token_ids = distinct(
        np.insert(hashes, offsets[1:], np.uint64(_END_TOKEN))
    )
    arrays = {
        "is_training": rows["is_training"].to_numpy().astype(np.int8),
        "lengths": np.diff(offsets) + 1,
        "vocabulary": vocabulary,
        "ids": token_ids,
    }
    doc_ids = list_array(rows["doc_id"].combine_chunks(), np.array([0, len(rows)]))
    return pa.table(
        {"doc_ids": doc_ids} | {name: [compress(arrays[name])] for name in arrays}
    )


def _compute_root_stats(chunk_stats_df: DataFrame) -> _RootStats:
    train_tokens, vocabulary_size = (
        materialize(chunk_stats_df).agg(F.sum("tokens"), F.sum("kinds")).first()
    )
    return _RootStats(train_tokens or 0, round(vocabulary_size or 0))


def _sum_row_groups(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each group of rows delimited by `starts`, in double precision."""
    group_ids = lengths_to_run_ids(np.diff(starts, append=len(rows)))
    return np.column_stack([np.bincount(group_ids, column) for column in rows.T])


def _log_gain(weight: np.ndarray | float, relative_lift: np.ndarray) -> np.ndarray:
    """Return the smoothed log10 gain over the root, where `relative_lift` is p / p_root - 1."""
    gain = weight * relative_lift
    gain += 1
    return np.log10(gain, out=gain)


def _context_gains(
    singleton_counts: np.ndarray, node_ids: np.ndarray, relative_lift: np.ndarray
) -> np.ndarray:
    """Return one row per context with its gain at each weight and a placeholder for the parent's.

    `singleton_counts` is the number of tokens per context with zero leave-one-out probability.
    `node_ids` gives the context of each remaining token.
    """
    losses = np.append(np.log10(1 - _INTERPOLATION_WEIGHTS), 0)
    loss_lookup = np.outer(
        np.arange(singleton_counts.max(initial=0) + 1), losses
    ).astype(np.float32)
    gains = loss_lookup.take(singleton_counts, axis=0)
    has_repeats = np.zeros(len(singleton_counts), bool)
    has_repeats[node_ids] = True
    unique_node_ids = np.flatnonzero(has_repeats)
    group_ids = (np.cumsum(has_repeats) - 1).take(node_ids)
    singleton_counts = singleton_counts.take(unique_node_ids)
    sums = np.zeros((len(losses), len(unique_node_ids)), np.float32)
    for i, weight in enumerate(_INTERPOLATION_WEIGHTS):
        sums[i] = (
            np.bincount(group_ids, _log_gain(weight, relative_lift))
            + singleton_counts * losses[i]
        )
    gains[unique_node_ids] = sums.T
    return gains


def _encode_pruning_decisions(
    evidence: np.ndarray, min_divergence: float
) -> np.ndarray:
    """Encode each context's decision as 2 * its best weight index, plus 1 if it is retained."""
    context_gains = evidence[:, :-1]
    parent_gains = evidence[:, -1]
    best_indices = context_gains.argmax(axis=1)
    # Gains are relative to the root, which becomes the baseline if the parent performs worse.
    divergence = context_gains[
        np.arange(len(context_gains)), best_indices
    ] - np.maximum(parent_gains, 0)
    return 2 * best_indices + (divergence >= min_divergence)


def _decisions_to_evidence(decisions: np.ndarray) -> np.ndarray:
    """Build gains that compress well and yield these decisions however often they are summed."""
    evidence = np.zeros((len(decisions), len(_INTERPOLATION_WEIGHTS) + 1), np.float32)
    evidence[np.arange(len(decisions)), decisions >> 1] = np.where(
        decisions & 1, np.inf, 1
    )
    evidence[:, -1] = np.where(decisions & 1, 0, np.inf)
    return evidence


class _NGrams(NamedTuple):
    """N-gram occurrences in a chunk: positions (`places`) and indices (`which`) into sorted `hashes`."""

    places: np.ndarray | slice
    which: np.ndarray
    hashes: np.ndarray

    @classmethod
    def at(cls, positions: np.ndarray, hashes: np.ndarray) -> _NGrams:
        """Group positions by n-gram, given one hash per position in ascending hash order."""
        is_new = np.ones(len(hashes), bool)
        is_new[1:] = hashes[1:] != hashes[:-1]
        ngram_ids = is_new.astype(np.int32)
        ngram_ids[:1] = 0
        return cls(
            positions.astype(np.int32),
            ngram_ids.cumsum(out=ngram_ids),
            hashes.compress(is_new),
        )

    def spread(self, values: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Scatter each n-gram's value to its positions in `out` and return `out`."""
        out[self.places] = values.astype(out.dtype, copy=False).take(self.which)
        return out


class _Chunk:
    """A tokenized chunk of documents, with the global `aggregates` computed so far.

    The first `n_orders` aggregates are the `totals` of `next_counts`, one per n-gram order. The
    rest form the `tree`: the pruning decisions derived from `evidence`, one array per depth.

    `counts[depth]` holds the training count of the (`depth` + 1)-gram ending at each position.
    That n-gram is also the next position's context at `depth` + 1. Each document's history starts
    with an end token. `phrases[depth]` holds the n-grams that were shuffled for counting.
    """

    def __init__(
        self,
        min_count: int,
        min_divergence: float,
        n_orders: int,
        tokenized: pa.Table,
        *aggregates: np.ndarray,
    ):
        def read_column(name: str) -> np.ndarray:
            return decompress(tokenized[name][0].as_py())

        self.min_count = min_count
        self.min_divergence = min_divergence
        self.totals = aggregates[:n_orders]
        self.tree = aggregates[n_orders:]
        self.vocabulary = read_column("vocabulary").view(np.uint64)
        self.ids = read_column("ids").astype(np.intp)
        self.lengths = read_column("lengths")
        self.is_training_text = read_column("is_training").view(bool)
        self.doc_ids, self.offsets = tokenized["doc_ids"][0].values, lengths_to_offsets(
            self.lengths
        )
        self.is_training = np.repeat(self.is_training_text, self.lengths)
        self.phrases: list[_NGrams] = []
        self.counts: list[np.ndarray] = []
        for totals in self.totals:
            self.phrases.append(self._next_phrases())
            self.counts.append(self.phrases[-1].spread(totals, self._implied_counts()))

    def next_counts(self) -> PartialAggregate:
        """Count the next order of n-grams in this chunk's training documents."""
        ngrams = self._next_phrases()
        return PartialAggregate(ngrams.hashes, ngrams.hashes, self._own_counts(ngrams))

    def root_share(self) -> pa.Table:
        """Return this chunk's training token count and occurrence-weighted share of the vocabulary."""
        local_counts = self._own_counts(self.phrases[0])
        vocabulary_shares = local_counts / np.maximum(self.totals[0], 1)
        return pa.table(
            {"tokens": [local_counts.sum()], "kinds": [vocabulary_shares.sum()]}
        )

    def evidence(self, root: _RootStats) -> PartialAggregate:
        """Compute each context's log-likelihood gain over the root per weight, and its parent's gain."""
        depth = len(self.tree) + 1
        contexts = self._contexts(depth)
        hashes = self.phrases[depth - 1].hashes.take(contexts)
        positions = np.flatnonzero(self._is_tested(depth) & self.is_training)
        context_indices = np.arange(len(contexts), dtype=np.int32)
        node_ids = (
            self._by_place(depth, contexts, context_indices)
            .take(positions)
            .astype(np.intp)
        )
        root_probs = (
            self.counts[0].take(positions) - 1 + _PSEUDO_COUNT
        ) / root.train_tokens
        probs = self._left_out(depth, positions)
        parent_gains = np.zeros(len(positions))
        if self.tree:
            weights = _INTERPOLATION_WEIGHTS.take(
                self._longest_verdicts().take(positions) >> 1
            )
            parent_gains = _log_gain(
                weights, self._left_out(depth - 1, positions) / root_probs - 1
            )

        # A token that follows its context only once has zero leave-one-out probability.
        singleton_counts = np.bincount(
            node_ids.compress(probs == 0), minlength=len(hashes)
        )
        branching_indices = np.flatnonzero((probs > 0) & (probs < 1))
        gains = _context_gains(
            singleton_counts,
            node_ids.take(branching_indices),
            probs.take(branching_indices) / root_probs.take(branching_indices) - 1,
        )
        gains[:, -1] = np.bincount(node_ids, parent_gains, len(hashes))

        # If a context is always followed by the same token, its total gain can be computed from
        # any single occurrence, and the largest weight is optimal.
        deterministic_indices = np.flatnonzero(probs == 1)
        ngram_counts = self.counts[depth].take(positions[deterministic_indices])
        context_gains = (
            _log_gain(
                _INTERPOLATION_WEIGHTS[-1], 1 / root_probs[deterministic_indices] - 1
            )
            * ngram_counts
        )
        is_retained = (
            context_gains
            - np.maximum(parent_gains[deterministic_indices] * ngram_counts, 0)
            >= self.min_divergence
        )
        evidence_lookup = _decisions_to_evidence(
            2 * (len(_INTERPOLATION_WEIGHTS) - 1) + np.arange(2)
        )
        gains[node_ids[deterministic_indices]] = evidence_lookup.take(
            is_retained, axis=0
        )
        return PartialAggregate(hashes, hashes, gains)

    def scores(self, root: _RootStats) -> pa.Table:
        """Compute each document's log10 probability using each token's longest retained context."""
        smoothed_total = root.train_tokens + _PSEUDO_COUNT * (root.vocabulary_size + 1)
        root_probs = (self.counts[0] + _PSEUDO_COUNT) / smoothed_total
        probs = root_probs.copy()
        context_depths = np.zeros(len(root_probs))
        for depth, decisions in enumerate(self.tree, 1):
            decisions = self._by_place(
                depth, self._contexts(depth), decisions.astype(np.int8)
            )
            positions = np.flatnonzero(decisions & 1 == 1)
            weights = _INTERPOLATION_WEIGHTS[decisions[positions] >> 1]
            context_probs = (
                self.counts[depth][positions] / self.counts[depth - 1][positions - 1]
            )
            probs[positions] = (
                weights * context_probs + (1 - weights) * root_probs[positions]
            )
            context_depths[positions] = depth
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "is_training": self.is_training_text,
                "n_tokens": self.lengths,
                "n_known": self._per_text(self.counts[0] > 0),
                "train_tokens": np.full(len(self.lengths), root.train_tokens),
                "base_score": self._per_text(np.log10(root_probs)),
                "score": self._per_text(np.log10(probs)),
                "mean_depth": self._per_text(context_depths) / self.lengths,
            }
        )

    def _next_phrases(self) -> _NGrams:
        """Return the next order of n-grams to count, with their end positions."""
        depth = len(self.counts)
        if not depth:
            return _NGrams(slice(None), self.ids, self.vocabulary)
        # Rehash the context so that the n-gram hash depends on token order.
        if depth == 1:
            self._symbols = self.vocabulary.take(self.ids)
            self._endings = chain_hash(np.uint64(0), self.vocabulary).take(
                np.roll(self.ids, 1)
            )
            self._endings += self._symbols
            return _NGrams.at(*sort_hashes(self._endings))
        needs_count = self._is_tested(depth)
        # With min_count < 2, even a unique n-gram is a context and cannot be skipped.
        if self.min_count >= 2:
            needs_count &= self.counts[1] >= 2
        positions = np.flatnonzero(needs_count)
        hashes = chain_hash(np.uint64(0), self._endings.take(positions - 1))
        hashes += self._symbols.take(positions)
        self._endings[positions] = hashes
        order, sorted_hashes = sort_hashes(hashes)
        return _NGrams.at(positions.take(order), sorted_hashes)

    def _implied_counts(self) -> np.ndarray:
        """Infer per-position counts for the next-order n-grams that skip the shuffle."""
        depth = len(self.counts)
        if depth < 2:
            return np.zeros(len(self.ids), np.min_scalar_type(self.totals[0].max()))
        inherits_count = self._is_frequent(depth)
        if self.min_count >= 2:
            inherits_count &= self.counts[1] >= 2
        return np.maximum(self.counts[-1] * inherits_count, self.is_training)

    def _own_counts(self, ngrams: _NGrams) -> np.ndarray:
        train_ngram_ids = ngrams.which.compress(self.is_training[ngrams.places])
        return np.bincount(train_ngram_ids, minlength=len(ngrams.hashes))

    def _is_frequent(self, depth: int) -> np.ndarray:
        """Return a mask of positions whose `depth`-token context occurs at least `min_count` times."""
        is_frequent = np.roll(self.counts[depth - 1] >= self.min_count, 1)
        for offset in range(depth - 1):
            is_frequent[self.offsets[:-1][self.lengths > offset] + offset] = False
        return is_frequent

    def _is_tested(self, depth: int) -> np.ndarray:
        """Return a mask of positions whose context is frequent and a candidate for retention."""
        is_candidate = self._is_frequent(depth)
        if depth > 1 and self.min_divergence > 0:
            is_candidate &= np.roll(self.counts[depth - 1] < self.counts[depth - 2], 1)
        return is_candidate

    def _contexts(self, depth: int) -> np.ndarray:
        """Return the indices of the distinct `depth`-token n-grams that are candidate contexts."""
        end_positions, ngram_ids, hashes = self.phrases[depth - 1]
        if depth == 1:
            return np.flatnonzero(self.totals[0] >= self.min_count)
        is_context = np.zeros(len(hashes), bool)
        is_context[ngram_ids] = np.roll(self._is_tested(depth), -1).take(end_positions)
        return np.flatnonzero(is_context)

    def _by_place(
        self, depth: int, contexts: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Look up the value of each position's context, defaulting to 0 if not in `contexts`."""
        ngrams = self.phrases[depth - 1]
        ngram_values = np.zeros(len(ngrams.hashes), values.dtype)
        ngram_values[contexts] = values
        return np.roll(
            ngrams.spread(ngram_values, np.zeros(len(self.ids), values.dtype)), 1
        )

    def _longest_verdicts(self) -> np.ndarray:
        """Return the pruning decision for the longest tested context at each position."""
        position_decisions = np.zeros(len(self.ids), np.int8)
        for depth, decisions in enumerate(self.tree, 1):
            position_decisions *= ~self._is_tested(depth)
            position_decisions += self._by_place(
                depth, self._contexts(depth), decisions.astype(np.int8)
            )
        return position_decisions

    def _left_out(self, depth: int, positions: np.ndarray) -> np.ndarray:
        """Return the leave-one-out probability of each training token given its context.

        Including the token's own count would make rare contexts appear to diverge by overfitting.
        """
        context_counts = self.counts[depth - 1].take(positions - 1) - 1
        return (self.counts[depth].take(positions) - 1) / np.maximum(context_counts, 1)

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(values, self.offsets[:-1])
