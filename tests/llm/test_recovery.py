"""Tests that results are unaffected by input partitioning and executor loss."""

from __future__ import annotations

import pytest

from quotelake.llm.boilerplate import remove_boilerplate
from quotelake.llm.jaccard_join import JaccardJoin
from quotelake.llm.packing import pack_documents
from quotelake.llm.substrings import remove_repeats
from quotelake.llm.suffix_tree import score_documents
from tests.llm.support import make_documents_df, random_text, row_multiset
from tests.support import simulate_executor_loss

JOBS = {
    "lines": lambda docs: remove_boilerplate(docs, min_sites=3),
    "classes": lambda docs: JaccardJoin(docs).classes(),
    "passages": lambda docs: remove_repeats(docs).drop("repeats"),
    "scores": score_documents,
    "packing": lambda docs: pack_documents(docs, length=50)
    .groupBy("doc_id")
    .sum("length"),
}


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_after_repeated_executor_loss(spark, monkeypatch, job):
    rows = [
        (n, f"{random_text(n % 20, 60)}\nown {n % 70}", f"site {n % 7}")
        for n in range(100)
    ]
    docs = make_documents_df(spark, rows)
    expected = row_multiset(JOBS[job](docs))

    def checkpoint_with_executor_loss(df, checkpoint=type(docs).checkpoint):
        checkpointed_df = checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(type(docs), "checkpoint", checkpoint_with_executor_loss)
    assert row_multiset(JOBS[job](docs.repartition(13))) == expected
