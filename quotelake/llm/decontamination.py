"""Benchmark decontamination: find test items in a corpus using a positional inverted index.

The index is partitioned by document, as in a search engine: each segment holds the posting lists
for a few megabytes of text. Building it needs no shuffle, and posting lists stay short even for
common terms. The index is an ordinary table that can be stored and reused across benchmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import BATCH_BYTES
from quotelake.llm.corpus import materialize, row_key, text_or_empty
from quotelake.llm.postings import (
    SEGMENT_SCHEMA,
    Phrases,
    build_segments,
    search_segments,
)
from quotelake.operators.lookup import Lookup
from quotelake.runtime import spread

# Target size of a block of benchmark items. Only one block is broadcast at a time.
BLOCK_BYTES = 1 << 20


def build_index(docs: DataFrame, segment_bytes: int = BATCH_BYTES) -> DataFrame:
    """Build an inverted index of `docs` in the shared directory, with one row per segment.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null
    texts have no words. A text larger than `segment_bytes` gets its own segment. Every row is
    indexed as a document, including duplicates and rows with null ids. Other columns are ignored.
    """
    segments = spread(docs.select(row_key(), text_or_empty())).mapInArrow(
        partial(build_segments, limit=segment_bytes), SEGMENT_SCHEMA
    )
    return materialize(segments.withColumn("segment", F.monotonically_increasing_id()))


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window: int = 13,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find in-order matches of `window` consecutive item words, with up to `slop` words between.

    `items` must have `item_id` and `text` columns. An item shorter than `window` is matched as a
    single phrase; items with no words are skipped. Returns word spans [`start`, `end`) with the
    `item_id` and an `is_exact` flag for spans made of exact phrase matches. Spans may overlap. The
    document is identified by `key`, which contains `doc_id`, and by its `segment` and its
    `ordinal` within that segment.
    """
    items = items.select("item_id", text_or_empty()).distinct()
    schema = (
        "segment long, ordinal int, key struct<doc_id: long, text_hash: long>, "
        f"item_id {dict(items.dtypes)['item_id']}, start long, end long, is_exact boolean"
    )

    def search_block(block: pa.Table) -> DataFrame:
        broadcast = index.sparkSession.sparkContext.broadcast(block)
        matches = materialize(
            index.mapInArrow(
                lambda batches: search_segments(
                    batches, Phrases.of(broadcast.value, window), slop
                ),
                schema,
            )
        )
        broadcast.unpersist()
        return matches

    return reduce(
        DataFrame.unionByName, map(search_block, _iter_item_blocks(items, block_bytes))
    )


def contamination(
    index: DataFrame, matches: DataFrame, max_words_per_hit: int = 20
) -> DataFrame:
    """Report how many words of each indexed document are covered by `matches`.

    Returns `doc_id`, `n_words`, `n_hit`, `items` (sorted ids of matched items), `contaminated` and
    `key`. A document is contaminated if at least `1 / max_words_per_hit` of its words are matched;
    documents with no words are never flagged. Item ids are deduplicated, and items with a null id
    count towards `n_hit` but are not listed. With no items, `n_hit` is zero. An empty index
    returns no rows.
    """
    join_keys = ["segment", "ordinal"]
    docs = index.select(
        "segment", F.posexplode(F.arrays_zip("keys", "lengths"))
    ).select(
        "segment",
        F.col("pos").alias("ordinal"),
        "col.keys",
        F.col("col.lengths").alias("n_words"),
    )
    hits = matches.groupBy(join_keys).agg(
        _count_covered_words(
            F.sort_array(F.collect_set(F.struct("start", "end")))
        ).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return docs.join(hits, join_keys, "left").select(
        "keys.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
        ((n_hit > 0) & (max_words_per_hit * n_hit >= F.col("n_words"))).alias(
            "contaminated"
        ),
        F.col("keys").alias("key"),
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, window: int = 13, slop: int = 0
) -> DataFrame:
    """Drop documents contaminated by `items`, preserving all columns."""
    index = build_index(docs)
    report = contamination(index, find_matches(index, items, window, slop))
    contaminated_keys = Lookup(
        report.filter("contaminated").groupBy("key").count(), ["key"], "count"
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), row_key())
    return contaminated_keys.attach(keyed_docs, "left_anti").select("row.*")


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    total_bytes = items.agg(F.sum(F.octet_length("text") + F.lit(8))).first()[0] or 0
    n_blocks = total_bytes // block_bytes + 1
    for block_id in range(n_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of `spans`, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        n_added = max_end - F.greatest(acc.reach, span.start)
        return F.struct((acc.words + n_added).alias("words"), max_end.alias("reach"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("words"), zero.alias("reach")), merge_span
    ).words
