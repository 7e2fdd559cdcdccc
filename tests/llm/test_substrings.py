"""Tests that passage deduplication matches a brute-force comparison of all word windows."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from quotelake.llm.substrings import remove_repeats
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
    words_of,
)


def brute_force(rows, width):
    ranked = [
        (math.inf if id_ is None else id_, id_, words_of(text)) for id_, text in rows
    ]
    min_rank = {}
    for rank, _, words in ranked:
        for window in zip(*(words[offset:] for offset in range(width))):
            min_rank[window] = min(rank, min_rank.get(window, rank))
    for rank, id_, words in ranked:
        windows = enumerate(zip(*(words[offset:] for offset in range(width))))
        removed = {
            i + n
            for i, window in windows
            if min_rank[window] < rank
            for n in range(width)
        }
        yield id_, len(words), len(removed), tuple(
            w for i, w in enumerate(words) if i not in removed
        )


def collect_results(rows):
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(words_of(r.text))) for r in rows
    )


@pytest.mark.parametrize("width", [1, 4, 13])
def test_matches_brute_force(spark, width):
    source = random_text(1, 200).split()
    rows = [(0, " ".join(source)), *edge_case_rows()]
    for shift in range(30):
        passage = " ".join(source[shift : shift + 11 + shift % 4])
        rows.append(
            (
                100 + shift,
                f"{random_text(shift + 2, shift % 9)} {passage}\n{random_text(-shift, 3)}",
            )
        )
    rows += [(200 + seed, random_text(seed, 150, vocabulary=2)) for seed in range(30)]
    result = remove_repeats(
        with_clashing_columns(make_documents_df(spark, rows)), width, 16_000
    )
    assert collect_results(result.collect()) == Counter(brute_force(rows, width))


def test_removes_maximal_repeat_and_preserves_remaining_whitespace(spark):
    passage = random_text(1, 40)
    rows = [
        (5, f"a b c {passage} d"),
        (8, f"x\ty\n{passage}  z\n\nend"),
        (9, f"{passage} d"),
    ]
    first, second, third = (
        remove_repeats(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert (first.text, first.repeats) == (rows[0][1], [])
    assert (second.text, second.repeats) == ("x\ty\nz\n\nend", [(2, 40, 5)])
    assert (third.text, third.repeats) == ("", [(0, 41, 5)])


def test_keeps_text_only_in_first_of_many_duplicates(spark):
    result = remove_repeats(
        make_documents_df(spark, [(id_, random_text(1, 20)) for id_ in range(3, 3000)])
    )
    assert [row.doc_id for row in result.filter("n_removed < 20").collect()] == [3]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_words(spark, rows):
    result = remove_repeats(make_documents_df(spark, rows))
    assert collect_results(result.collect()) == Counter(brute_force(rows, 13))
