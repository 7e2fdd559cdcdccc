"""Tests for the corpus queries and pipeline on a realistic sample."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotelake.llm import definitions, queries
from tests.compare import assert_matches_sql, connect
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    row_multiset,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.remove_cross_site_lines, definitions.CROSS_SITE_LINES_REMOVED),
        (queries.measure_contamination, definitions.CONTAMINATION),
        (queries.remove_repeated_passages, definitions.REPEATED_PASSAGES_REMOVED),
    ],
    ids=["lines", "contamination", "passages"],
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    assert_matches_sql(query(spark, sample), connect(sample), sql)


def test_toxicity_f1_meets_threshold_on_held_out_labels(spark, sample):
    scored_df = queries.score_document_toxicity(spark, sample).filter("held_out")
    labels = queries.read_table(spark, sample, "labels")
    confusion = row_multiset(scored_df.join(labels, "doc_id"), "toxic", "predicted")
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.8
    )


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_texts(spark, sample):
    scored_df = queries.score_with_suffix_tree(spark, sample).filter("held_out")
    assert (
        scored_df.agg(
            (F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")
        ).first()[0]
        > 0.02
    )


def test_each_pipeline_stage_removes_expected_documents(spark, sample, tmp_path):
    source_df, labels, benchmark = (
        queries.read_table(spark, sample, name)
        for name in ("documents", "labels", "benchmark")
    )
    # Some low-quality text is labelled toxic but contains no insult, so the example must be prose.
    toxic_df = source_df.join(labels.filter("toxic = 1 and quality = 1"), "doc_id")
    toxic_text = toxic_df.orderBy(F.desc("n_chars")).first().text
    injected = [(-1, f"{toxic_text} again", "a"), (-2, benchmark.first().text, "a")]
    injected += [
        (-4, random_text(1, 200), "a"),
        (-3, random_text(1, 200) + " more", "b"),
    ]
    injected += [
        (-10 - n, f"{random_text(10 + n, 50)}\nshared line", f"site {n}")
        for n in range(12)
    ]
    docs = source_df.unionByName(
        make_documents_df(spark, [*injected, (-5, "shared line")]), True
    )
    for name, table in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))

    remaining_ids = set(range(-5, 0)) | set(range(-21, -9))
    for (name, _), removed_id in zip(corpus_pipeline.STAGES, [-1, -5, -3, -2]):
        stage_df = spark.read.parquet(str(tmp_path / "stages" / name))
        remaining_ids.remove(removed_id)
        assert stage_df.dtypes == source_df.dtypes
        assert {
            id_ for (id_,) in row_multiset(stage_df.filter("doc_id < 0"), "doc_id")
        } == remaining_ids
    assert stage_df.filter("doc_id = -10").first().text == random_text(10, 50)
    assert row_multiset(packed_df.filter("start = 0"), "doc_id") == row_multiset(
        stage_df, "doc_id"
    )


def test_keeps_first_copy_of_syndicated_article_intact(spark, sample):
    article = f"{random_text(1, 60)}\n{random_text(2, 60)}"
    docs = make_documents_df(spark, [(n, article, f"site {n}") for n in range(12)])
    cleaned_df = corpus_pipeline.deduplicate_lines(spark, docs, sample).checkpoint()
    deduplicated_df = corpus_pipeline.deduplicate_documents(spark, cleaned_df, sample)
    assert deduplicated_df.collect() == [(0, article, "site 0")]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_handle_edge_case_and_empty_inputs(spark, sample, rows):
    docs = with_clashing_columns(make_documents_df(spark, rows))
    doc_counts = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sample).checkpoint()
        doc_counts.append(
            docs.filter("start = 0" if "start" in docs.columns else "true").count()
        )
    assert doc_counts == ([12, 12, 7, 7, 7] if rows else [0] * 5)
