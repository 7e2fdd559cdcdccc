"""Test that a line is removed if and only if it appears on enough distinct sites."""

from __future__ import annotations

import re
from collections import Counter
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from quotelake.llm import boilerplate
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    row_multiset,
    with_clashing_columns,
    without_broadcasts,
)


@pytest.mark.parametrize("large", [False, True])
def test_removes_only_lines_that_reach_min_sites(spark, large):
    rows = [
        (n, f" notice\r\nown {n}\n\nnear\nnotice", site)
        for n, site in enumerate(["", "b"])
    ]
    rows += [
        (2, "notice", "c"),
        (3, "near\nnotice", None),
        (None, "notice\nx", "a"),
    ] * 2
    rows += [(100 + n, "house style", "a") for n in range(300)]
    rows += [(*row, None) for row in edge_case_rows()]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    with without_broadcasts(spark) if large else nullcontext():
        cleaned_df = boilerplate.remove_boilerplate(docs_df, min_sites=3)
        actual = row_multiset(cleaned_df, "doc_id", "text", "source", "row", "key")

    def remove_notice(text):
        return text and "\n".join(
            line for line in text.split("\n") if line.strip() != "notice"
        )

    assert cleaned_df.dtypes == docs_df.dtypes
    assert actual == Counter(
        (id_, remove_notice(text), site, "row", "key") for id_, text, site in rows
    )


@pytest.mark.parametrize("large", [False, True])
def test_duplicate_texts_count_as_one_site(spark, large):
    rows = [
        (0, "story\nnotice", None),
        *((n, "story\nnotice", f"site {n}") for n in range(1, 13)),
    ]
    rows += [(20 + n, f"own {n}\nnotice", f"site {n}") for n in range(2, 11)]
    with without_broadcasts(spark) if large else nullcontext():
        actual = row_multiset(
            boilerplate.remove_boilerplate(
                make_documents_df(spark, rows), drop_emptied=True
            )
        )
    assert actual == Counter(
        (id_, text.removesuffix("\nnotice"), site) for id_, text, site in rows
    )


def test_updates_n_chars_and_drops_emptied_documents(spark):
    rows = [
        (1, "é\nshared", "a"),
        (2, "shared\n \n", "b"),
        (3, "", "c"),
        (4, None, "d"),
    ]
    docs_df = make_documents_df(spark, rows).withColumn("n_chars", F.lit(-1))
    cleaned_df = boilerplate.remove_boilerplate(docs_df, min_sites=2, drop_emptied=True)
    actual = row_multiset(cleaned_df, "doc_id", "text", "n_chars")
    assert set(actual) == {(1, "é", 1), (3, "", -1), (4, None, -1)}


def test_threshold_is_exact_beyond_sketch_precision(spark):
    site_counts = [2000, *range(2990, 3010), 4000]
    lines_df = spark.range(4000).select(F.col("id").cast("string").alias("site"), "id")
    lines_df = lines_df.withColumn("line_hash", F.explode(F.lit(site_counts))).where(
        "id < line_hash"
    )
    sketches = [
        boilerplate.build_site_sketches(lines_df.where(F.col("id") % 2 == n))
        for n in range(2)
    ]
    result_df = boilerplate.find_cross_site_lines(
        lines_df, 3000, boilerplate.merge_site_sketches(*sketches)
    )
    actual = {
        row.line_hash: row.is_exact and row.n_sites for row in result_df.collect()
    }
    assert actual == {4000: False} | {n_sites: n_sites for n_sites in range(3000, 3010)}


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    cleaned_df = boilerplate.remove_boilerplate(make_documents_df(spark, []))
    assert cleaned_df.collect() == []
    assert not re.search(
        "Python|Pandas|Arrow", cleaned_df._jdf.queryExecution().toString()
    )
