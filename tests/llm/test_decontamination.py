"""Test indexed phrase matching against a brute-force scan of every position."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from quotelake.llm.decontamination import (
    build_index,
    contamination,
    decontaminate,
    find_matches,
)
from tests.llm.support import (
    make_documents_df,
    make_df,
    lower,
    edge_case_rows,
    random_text,
    row_multiset,
    with_clashing_columns,
    without_broadcasts,
)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_match_end(words, start, phrase, slop):
    pos = start
    for term in phrase:
        window = words[pos : start + len(phrase) + slop]
        if term not in window:
            return None
        pos += window.index(term) + 1
    return pos


def brute_force(rows, items, width, slop):
    by_first_term = {}
    for item_id, words in ((item_id, terms(text)) for item_id, text in items):
        for pos in range(max(len(words) - width + 1, 1) if words else 0):
            by_first_term.setdefault(words[pos], []).append(
                (item_id, words[pos : pos + width])
            )
    for id_, words in ((id_, terms(text)) for id_, text in rows):
        hit_positions, matched_ids = set(), set()
        for start, word in enumerate(words):
            for item_id, phrase in by_first_term.get(word, []):
                if end := find_match_end(words, start, phrase, slop):
                    hit_positions.update(range(start, end))
                    matched_ids.add(item_id)
        item_ids = tuple(sorted(matched_ids - {None}))
        yield id_, len(words), len(hit_positions), item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, item_id="int64", text="string")


def collect_report(index_df, matches_df):
    rows = contamination(index_df, matches_df).collect()
    return Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.items), r.contaminated) for r in rows
    )


@pytest.mark.parametrize(("width", "slop"), [(13, 0), (13, 2), (6, 0), (6, 3)])
def test_matches_brute_force(spark, width, slop):
    question = random_text(1, 40).split()
    items = [(1, " ".join(question)), (2, "Cödé, 字"), (3, None), (4, "?!"), (5, "one")]
    items += [
        (6, random_text(78, 30)),
        (6, random_text(78, 30)),
        (6, random_text(9, 14)),
        (None, random_text(80, 20)),
    ]
    items += [(10 + seed, random_text(seed, 16, vocabulary=2)) for seed in range(4)]
    rows = [*edge_case_rows(), (500, random_text(9, 14)), (501, "CöDé-字")]
    for n in range(25):
        excerpt = question[n : n + 11 + n % 5]
        excerpt[5:5] = ["aside"] * (n % 3 * (n % 2))
        rows.append((n, f"{random_text(n + 2, n * 12)} {', '.join(excerpt).upper()}"))
    rows += [(50, " ".join(question[:7])), (51, " ".join(question[7:14]))]
    rows += [
        (100 + seed, random_text(seed + 10, 200, vocabulary=2)) for seed in range(10)
    ]
    index_df = build_index(
        with_clashing_columns(make_documents_df(spark, rows)), segment_bytes=4000
    )
    matches_df = find_matches(
        index_df, make_benchmark_df(spark, items), width, slop, block_bytes=500
    )
    assert collect_report(index_df, matches_df) == Counter(
        brute_force(rows, items, width, slop)
    )


def test_find_matches_returns_spans_with_is_exact_flag(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(1, "x a b c d y"), (2, "a x b c"), (3, "c b a"), (4, "a x x b c")]
    )
    build_index(docs_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    matches_df = find_matches(
        index_df, make_benchmark_df(spark, [(7, "a b c d")]), window=3, slop=1
    )
    actual = row_multiset(
        matches_df, "key.doc_id", "item_id", "start", "end", "is_exact"
    )
    assert actual == {(1, 7, 1, 5, True): 1, (2, 7, 0, 4, False): 1}


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    phrase = random_text(1, 13)
    rows = [
        (1, f"{phrase} {random_text(2, 247)}"),
        (1, f"{phrase} {random_text(2, 248)}"),
        (2, None),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, rows + [(None, phrase)] * 500)
    )
    with without_broadcasts(spark):
        cleaned_df = decontaminate(docs_df, make_benchmark_df(spark, [(1, phrase)]))
        assert row_multiset(cleaned_df, "doc_id", "text") == Counter(rows[1:])
    assert cleaned_df.dtypes == docs_df.dtypes


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, "")], [(1, "a")]),
        ([(1, "a")], [(1, None)]),
    ],
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    index_df = build_index(make_documents_df(spark, rows))
    matches_df = find_matches(index_df, make_benchmark_df(spark, items))
    assert collect_report(index_df, matches_df) == Counter(
        brute_force(rows, items, 13, 0)
    )
