"""Test that each chunk gets the global totals for its keys, for any number of aggregation stages."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotelake.llm.chunks import ChunkedCorpus, PartialAggregate, AggregateSpec
from quotelake.llm.corpus import materialize
from quotelake.llm.words import VERBATIM, split_words
from tests.llm.support import make_documents_df, random_text, row_multiset


@pytest.mark.parametrize("fan_out", [3, 5, 4096])
def test_each_chunk_receives_global_word_counts(spark, monkeypatch, fan_out):
    def aggregate_words(chunk):
        words = split_words(chunk["text"], VERBATIM)
        hashes, first_idx, counts = np.unique(
            words.hashes(), return_index=True, return_counts=True
        )
        return words.vocabulary.take(words.ids[first_idx]), PartialAggregate(
            hashes, hashes, counts
        )

    def build_result(chunk, totals):
        return pa.table(
            {"word": aggregate_words(chunk)[0].cast(pa.string()), "total": totals}
        )

    monkeypatch.setattr("quotelake.llm.chunks.FAN_OUT", fan_out)
    texts = ["the " * 30 + random_text(seed, 20, vocabulary=900) for seed in range(200)]
    chunks = ChunkedCorpus(make_documents_df(spark, enumerate(texts)), chunk_bytes=1000)
    totals_df = chunks.pool(lambda chunk: aggregate_words(chunk)[1], np.add.reduceat)
    result_df = chunks.apply(build_result, "word string, total long", totals_df)

    assert set(row_multiset(result_df)) == set(Counter(" ".join(texts).split()).items())
    assert totals_df.groupBy("sender").count().agg(F.max("count")).first()[0] <= fan_out
    assert (
        "ENSURE_REQUIREMENTS"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )


def count_words(chunk):
    hashes, counts = np.unique(
        split_words(chunk["text"], VERBATIM).hashes(), return_counts=True
    )
    return PartialAggregate(hashes, hashes, counts)


def test_apply_on_materialized_chunks_shuffles_only_aggregates(spark):
    docs_df = make_documents_df(spark, [(n, "same") for n in range(50)])
    chunks = ChunkedCorpus(docs_df).stored_as(
        lambda chunk: chunk.select(["text"]), "text string"
    )
    totals_df = materialize(chunks.pool(count_words, np.add.reduceat))
    result_df = chunks.apply(
        lambda _, totals: pa.table({"total": totals}), "total long", totals_df
    )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert set(row_multiset(result_df)) == {(50,)}


def test_apply_with_copartitioned_aggregates_does_not_shuffle(spark):
    def make_empty_aggregate(chunk):
        return count_words(chunk.slice(0, 0))

    def build_result(_, empty_totals, totals):
        return pa.table({"unasked": [len(empty_totals)], "total": totals})

    docs_df = make_documents_df(spark, [(n, "same") for n in range(50)])
    chunks = ChunkedCorpus(docs_df, 20).stored_as(
        lambda chunk: chunk.select(["text"]), "text string"
    )
    aggregates = [
        chunks.pool(map_fn, np.add.reduceat)
        for map_fn in (make_empty_aggregate, count_words)
    ]
    result_df = chunks.apply(
        build_result, "unasked long, total long", *map(chunks.deliver, aggregates)
    )
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert set(row_multiset(result_df)) == {(0, 50)}


@pytest.mark.parametrize(
    ("chunk_bytes", "fan_out"), [(10**6, 4096), (10**6, 2), (500, 4096)]
)
def test_aggregations_with_same_keys_are_independent(
    spark, monkeypatch, chunk_bytes, fan_out
):
    def build_result(_, totals, doubled):
        return pa.table({"total": totals, "doubled": doubled})

    monkeypatch.setattr("quotelake.llm.chunks.FAN_OUT", fan_out)
    texts = [random_text(seed, 20, vocabulary=300) for seed in range(60)]
    chunks = ChunkedCorpus(make_documents_df(spark, enumerate(texts)), chunk_bytes)
    count_spec = AggregateSpec(count_words, np.add.reduceat)
    specs = [count_spec, count_spec._replace(finish=lambda totals: 2 * totals)]
    aggregates = chunks.pool_in_turns(lambda chunk: chunk, specs)
    result_df = chunks.apply(build_result, "total long, doubled long", *aggregates)
    assert set(row_multiset(result_df)) == {
        (n, 2 * n) for n in Counter(" ".join(texts).split()).values()
    }
