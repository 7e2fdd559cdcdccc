"""Main text extraction from web pages, using a decision tree to classify text blocks.

See Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text Features" (2010).
Each page is flattened into text blocks. A block is classified using the word counts and link
densities of the block and its neighbours, plus any hints from the surrounding markup.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import list_array, lengths_to_offsets, rebatch_by_text_size
from quotelake.llm.corpus import long_id, text_or_empty
from quotelake.llm.decision_tree import DecisionTree, fit_tree
from quotelake.llm.labelled_pages import generate_seed_pages
from quotelake.llm.text_blocks import FEATURES, text_blocks
from quotelake.runtime import spread


def train_block_classifier(
    labelled_pages: DataFrame,
    max_blocks: int = 200_000,
    max_depth: int = 9,
    min_leaf: int = 20,
) -> DecisionTree:
    """Fit a decision tree on pages with `html` and ground-truth `main_text` (one block per line).

    Collects a hash-based sample of at most `max_blocks` blocks to the driver. Nulls are treated as
    empty strings. With no training blocks, the tree classifies everything as content.
    """
    blocks = labelled_pages.select(
        text_or_empty("html"), text_or_empty("main_text")
    ).mapInArrow(
        _label_blocks, "text string, features array<float>, is_content boolean"
    )
    hashed_blocks = blocks.select(
        F.xxhash64("text", "features").alias("lot"), "features", "is_content"
    )
    sample = hashed_blocks.orderBy("lot", "is_content").limit(max_blocks).toArrow()
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_tree(
        feature_matrix, sample["is_content"].to_numpy(), max_depth, min_leaf
    )


def extract_main_text(pages: DataFrame, tree: DecisionTree | None = None) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` and block counts (`n_blocks`, `n_kept`).

    Character references are decoded, whitespace within a block is collapsed, and content blocks are
    joined with newlines. If `tree` is omitted, one is trained on the seed pages.

    Null, empty or content-free `html` yields an empty string. There is no limit on page length or
    nesting depth, and malformed markup is parsed on a best-effort basis. Null ids and URLs,
    duplicate rows and empty tables pass through. Other columns are ignored.
    """
    tree = tree or train_block_classifier(generate_seed_pages(pages.sparkSession))
    input_df = pages.select(
        long_id("page_id"), F.col("url").cast("string"), text_or_empty("html")
    )
    return spread(input_df).mapInArrow(
        partial(_extract_batches, tree=tree),
        "page_id long, url string, text string, n_blocks long, n_kept long",
    )


def _label_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, "html"):
        pages, features = zip(*map(text_blocks, batch["html"].to_pylist()))
        content_lines = (
            set(text.split("\n")) for text in batch["main_text"].to_pylist()
        )
        labels = [
            block in lines
            for blocks, lines in zip(pages, content_lines)
            for block in blocks
        ]
        offsets = np.arange(len(labels) + 1) * len(FEATURES)
        yield pa.record_batch(
            {
                "text": pa.array(
                    [block for blocks in pages for block in blocks], pa.string()
                ),
                "features": list_array(np.concatenate(features).ravel(), offsets),
                "is_content": pa.array(labels, pa.bool_()),
            }
        )


def _extract_batches(
    batches: Iterable[pa.RecordBatch], tree: DecisionTree
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, "html"):
        pages, features = zip(*map(text_blocks, batch["html"].to_pylist()))
        block_counts = np.array([len(blocks) for blocks in pages])
        predictions = np.split(
            tree.predict(np.concatenate(features)),
            lengths_to_offsets(block_counts)[1:-1],
        )
        content_blocks = [
            list(compress(blocks, mask)) for blocks, mask in zip(pages, predictions)
        ]
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": ["\n".join(blocks) for blocks in content_blocks],
                "n_blocks": block_counts,
                "n_kept": [len(blocks) for blocks in content_blocks],
            }
        )
