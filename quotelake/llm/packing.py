"""Sequence packing: concatenate documents and split them into fixed-length training sequences.

The first pass tokenizes each partition and records each document's partition-local offset. A prefix
sum of the partition totals converts these to offsets in a global token stream, which the second
pass splits into sequences. Tokens are never shuffled, and only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import binary_array, rebatch_by_text_size
from quotelake.llm.corpus import long_id, materialize, text_or_empty
from quotelake.llm.tokens import Encoder, broadcast_tokenizer
from quotelake.runtime import spread

# Bytes per token id, stored as an unsigned little-endian integer.
ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    length: int = 1024,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize `docs`, append `end_id` to each, and pack them into sequences of `length` tokens.

    Returns one row per document segment: `doc_id`, the segment's `start` within the document, its
    `length` and `ids`, the document's token count `doc_tokens`, and the segment's `sequence_id` and
    `offset` within that sequence. Documents are packed in input order, and sequence ids start at 0.

    Null or empty text produces only the EOS token. Long texts span as many sequences as needed.
    Every row is packed, including duplicates and rows with null ids. Other columns are ignored, and
    empty input produces no rows.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    tokenized = spread(docs.select(long_id(), text_or_empty())).mapInArrow(
        lambda batches: _tokenize(batches, tokenizer.value, end_id),
        "doc_id long, local_start long, ids binary",
    )
    tokenized = materialize(tokenized.withColumn("part", F.spark_partition_id()))
    # The offsets table has one row per partition, so it is safe to broadcast.
    with_offsets = tokenized.join(
        F.broadcast(_partition_token_offsets(tokenized)), "part"
    )

    doc_start = F.col("part_start") + F.col("local_start")
    doc_tokens = (F.octet_length("ids") / ID_BYTES).cast("long")
    seq_id_range = [
        F.call_function("div", pos, F.lit(length))
        for pos in (doc_start, doc_start + doc_tokens - 1)
    ]
    seq_start = F.col("sequence_id") * length
    start = F.greatest(doc_start, seq_start)
    end = F.least(doc_start + doc_tokens, seq_start + length)
    ids = F.substring(
        "ids", (start - doc_start) * ID_BYTES + 1, (end - start) * ID_BYTES
    )
    return with_offsets.withColumn(
        "sequence_id", F.explode(F.sequence(*seq_id_range))
    ).select(
        "doc_id",
        (start - doc_start).alias("start"),
        (end - start).alias("length"),
        ids.alias("ids"),
        doc_tokens.alias("doc_tokens"),
        "sequence_id",
        (start - seq_start).alias("offset"),
    )


def assemble_sequences(
    segments: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, padded `ids`, `n_tokens` and `boundaries`.

    Each boundary holds a segment's `offset`, `length`, `doc_id` and `start`, for attention masks.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, segment: F.concat(acc, segment)
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            ids, length * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer_definition: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder, batch_offset = None, 0
    for batch in rebatch_by_text_size(batches):
        encoder = encoder or Encoder(tokenizer_definition)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        packed = binary_array(ids, offsets * ID_BYTES).cast(pa.binary())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "local_start": batch_offset + offsets[:-1],
                "ids": packed,
            }
        )
        batch_offset += len(ids)


def _partition_token_offsets(tokenized: DataFrame) -> DataFrame:
    """Compute each partition's global start offset as an exclusive prefix sum of token counts."""
    partition_sizes = sorted(
        tokenized.groupBy("part").agg(F.sum(F.octet_length("ids"))).collect()
    )
    offsets = accumulate(
        (n_bytes // ID_BYTES for _, n_bytes in partition_sizes), initial=0
    )
    table = pa.table(
        {
            "part": pa.array(
                [partition_id for partition_id, _ in partition_sizes], pa.int32()
            ),
            "part_start": pa.array(list(offsets)[:-1], pa.int64()),
        }
    )
    return tokenized.sparkSession.createDataFrame(table)
