"""Test the Jaccard join's similar pairs and clusters against an all-pairs comparison."""

from __future__ import annotations

import math
import random
from collections import Counter
from contextlib import nullcontext
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quotelake.llm import minhash
from quotelake.llm.jaccard_join import JaccardJoin
from quotelake.llm.minhash import MinHashConfig
from tests.llm.support import (
    make_documents_df,
    lower,
    edge_case_rows,
    random_text,
    row_multiset,
    with_clashing_columns,
    without_broadcasts,
    words_of,
)


def find_similar_pairs(rows):
    def get_shingles(text):
        words = words_of(lower(text))
        return {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}

    for (a, left), (b, right) in combinations(
        enumerate(get_shingles(text) for _, text in rows), 2
    ):
        overlap = len(left & right)
        if (similarity := overlap / (len(left) + len(right) - overlap)) >= 0.8:
            yield a, b, similarity


def brute_force(rows):
    clusters = [{n} for n in range(len(rows))]
    degrees = Counter()
    for a, b, _ in find_similar_pairs(rows):
        degrees.update((a, b))
        if clusters[a] is not clusters[b]:
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    for n, (id_, _) in enumerate(rows):
        member_ids = [rows[member][0] for member in clusters[n]]
        yield id_, None if None in member_ids else min(member_ids), degrees[n]


def apply_random_edits(text, seed, num_edits):
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def corpus():
    """Build a corpus for near-duplicate detection.

    It contains a dense cluster, a long chain of near-duplicates, many exact duplicates,
    texts that share only one passage, and edge-case rows.
    """
    chain_words = random_text(2, 400).split()
    texts = [
        apply_random_edits(random_text(1, 120), seed, seed % 4) for seed in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [random_text(3, 50)] * 100 + [
        random_text(3, 50).upper(),
        "Two words",
        "two  WORDS",
        "words two",
    ]
    texts += [
        f"{random_text(4, 40)} {random_text(seed, 20)}" for seed in range(100, 160)
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize("large", [False, True])
def test_matches_brute_force(spark, large):
    rows = corpus()
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    with without_broadcasts(spark) if large else nullcontext():
        join = JaccardJoin(docs_df, block_members=16 if large else 1024)
        members = join.classes().collect()
        deduplicated_df = join.deduplicated()
        links = join.links().collect()
        retained_ids = row_multiset(deduplicated_df, "doc_id")
    assignments = Counter(member[:3] for member in members)
    assert assignments == Counter(brute_force(rows))
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert retained_ids == {(class_id,): 1 for _, class_id, _ in assignments} | {
        (None,): 2
    }

    min_id_by_text = {}
    for id_, text in sorted(
        rows, key=lambda row: -math.inf if row[0] is None else row[0]
    ):
        min_id_by_text.setdefault(text or "", id_)
    doc_text_ids = Counter((member.doc_id, member.text_id) for member in members)
    assert doc_text_ids == Counter(
        (id_, min_id_by_text[text or ""]) for id_, text in rows
    )
    texts = [(id_, text) for text, id_ in min_id_by_text.items()]
    expected = [
        (frozenset({texts[a][0], texts[b][0]}), s)
        for a, b, s in find_similar_pairs(texts)
    ]
    actual = [
        (frozenset({row.doc_id, neighbor_id}), similarity)
        for row in links
        for neighbor_id, similarity in zip(row.partners, row.similarities)
    ]
    assert Counter(actual) == Counter(expected)
    assert min(similarity for _, similarity in actual) == 0.8


def test_common_passage_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    def count_and_prune(join, tiles_df, original_prune=JaccardJoin._prune):
        tile_row_counts.append(tiles_df.count())
        return original_prune(join, tiles_df)

    texts = [
        f"{random_text(4, 80)} {random_text(seed, 30)}" for seed in range(100, 1100)
    ]
    tile_row_counts = []
    texts += [
        apply_random_edits(texts[0], 0, 1),
        random_text(4, 80),
        f"{random_text(4, 80)} {random_text(5, 19)}",
    ]
    monkeypatch.setattr(JaccardJoin, "_prune", count_and_prune)
    clusters_df = JaccardJoin(
        make_documents_df(spark, enumerate(texts)), block_members=4
    ).classes()
    actual = row_multiset(
        clusters_df.filter("n_links > 0"), "doc_id", "class_id", "n_links"
    )
    assert actual == Counter(
        [(0, 0, 1), (1000, 0, 1), (1001, 1001, 1), (1002, 1001, 1)]
    )
    assert tile_row_counts[0] < MinHashConfig().bands * len(texts)


def test_pruning_bound_matches_posterior_tolerance():
    def compute_posterior(num_matches, num_hashes):
        grid = np.linspace(0, 1, 200_001)
        density = grid**num_matches * (1 - grid) ** (num_hashes - num_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for num_hashes in (20, 60, 160):
        min_matches = MinHashConfig().fewest_matches(num_hashes)
        assert (
            compute_posterior(min_matches - 1, num_hashes)
            < 1e-7
            <= compute_posterior(min_matches, num_hashes)
        )


def test_prunes_unlikely_candidates_before_verification():
    texts = [
        f"{random_text(4, 30)} {random_text(seed, 40)}" for seed in range(100, 150)
    ]
    texts.append(apply_random_edits(texts[7], 0, 1))
    zeros = [0] * len(texts)
    tile = {
        "band": zeros,
        "bucket": zeros,
        "tile": zeros,
        "side": [minhash.BOTH] * len(texts),
    }
    batch = pa.record_batch(tile | {"node": range(len(texts)), "text": texts})
    pruned = pa.Table.from_batches(
        minhash.prune(minhash.sign([batch], MinHashConfig()), MinHashConfig())
    )
    assert (pruned["node"].to_pylist(), pruned["partners"].to_pylist()) == (
        [7, 50],
        [[50], []],
    )


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError, match="Links would be lost"):
        MinHashConfig(threshold=0.5)
    assert MinHashConfig(threshold=0.5, bands=80, band_values=3)


@pytest.mark.parametrize("rows", [[], [(1, random_text(1, 9)), (2, random_text(2, 9))]])
def test_handles_corpus_without_candidate_pairs(spark, rows):
    join = JaccardJoin(make_documents_df(spark, rows))
    assert row_multiset(join.classes().drop("text_id")) == Counter(brute_force(rows))
    assert row_multiset(join.deduplicated(), "doc_id", "text") == Counter(rows)
