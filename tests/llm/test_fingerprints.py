"""Test the properties of document fingerprints, which are sums of paragraph hashes."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.llm.fingerprints import (
    delete_paragraphs,
    fingerprint,
    fingerprint_documents,
    insert_paragraphs,
    estimate_cosine_similarity,
)
from tests.llm.support import (
    make_documents_df,
    make_df,
    edge_case_rows,
    row_multiset,
    with_clashing_columns,
)


def brute_force(text):
    lines = [
        line for raw in (text or "").split("\n") if (line := raw.strip(" \t\v\f\r"))
    ]
    digests = [hashlib.sha512(line.encode()).digest() for line in lines]
    lanes = [
        sum(2 * digest[lane] - 255 for digest in digests) % 2**32 for lane in range(64)
    ]
    return "".join(f"{lanes[lane ^ 3]:08x}" for lane in range(64))


def pairs(spark, rows):
    return make_df(spark, rows, one="string", other="string")


def test_matches_brute_force(spark):
    rows = [
        *edge_case_rows(),
        (1, "a\n b \n\na"),
        (2, "\n".join(map(str, range(3000)))),
    ]
    result_df = fingerprint_documents(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    expected = Counter((id_, "row", brute_force(text)) for id_, text in rows)
    assert row_multiset(result_df, "doc_id", "row", "fingerprint") == expected
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().toString()
    )
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []


def test_ignores_paragraph_order_but_counts_duplicates(spark):
    rows = [
        ("a\nb\nc", "c\r\n\r\na\nb"),
        ("a\nb", "a\nb\nb"),
        ("a b", "b a"),
        (None, ""),
    ]
    is_equal = fingerprint(F.col("one")) == fingerprint(F.col("other"))
    assert pairs(spark, rows).select(is_equal).collect() == [
        (True,),
        (False,),
        (False,),
        (True,),
    ]


def test_updates_fingerprint_incrementally(spark):
    original = F.col("one")
    paragraphs = F.col("other")
    before = fingerprint(original)
    after = fingerprint(F.concat_ws("\n", paragraphs, original))
    checks_df = pairs(spark, [("a\nb", "c\na"), ("", "x"), ("x", None)]).select(
        insert_paragraphs(before, paragraphs) == after,
        delete_paragraphs(after, paragraphs) == before,
        insert_paragraphs(delete_paragraphs(before, paragraphs), paragraphs) == before,
    )
    assert row_multiset(checks_df) == {(True, True, True): 3}


@pytest.mark.parametrize("shared", [0, 5, 9, 10])
def test_cosine_similarity_estimates_paragraph_overlap(spark, shared):
    def make_text(doc_id, start):
        return "\n".join(f"{doc_id} {n}" for n in range(start, start + 10))

    pairs_df = pairs(
        spark,
        [
            (make_text(doc_id, 0), make_text(doc_id, 10 - shared))
            for doc_id in range(100)
        ],
    )
    similarities = pairs_df.select(
        estimate_cosine_similarity(
            fingerprint(F.col("one")), fingerprint(F.col("other"))
        )
    ).collect()
    assert 0 <= np.min(similarities) <= np.max(similarities) <= 1
    assert np.mean(similarities) == pytest.approx(shared / 10, abs=0.07)


def test_empty_text_is_similar_only_to_empty_text(spark):
    similarity = estimate_cosine_similarity(
        fingerprint(F.col("one")), fingerprint(F.col("other"))
    )
    assert pairs(spark, [(None, " "), ("", "a")]).select(similarity).collect() == [
        (1.0,),
        (0.0,),
    ]
