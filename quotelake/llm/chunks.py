"""Corpus-wide aggregation by hashed key, with results routed back to the source documents.

Some operators need, for every word in the corpus, an aggregate over all other occurrences of the
surrounding phrase. Shuffling one row per word would move many times the size of the corpus.
Instead, documents are grouped into chunks of a few megabytes. Each chunk does a map-side combine
and sends its partial aggregates as packed arrays, one message per hash range. A key therefore
reaches its reducer at most once per chunk, regardless of its frequency. Replies preserve key
order, so they can omit the keys.

A large corpus has so many hash ranges that these arrays would be tiny. In that case they go through
intermediate reducers, as in a tree aggregation, which merge them and repartition them into
narrower ranges.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from quotelake.llm.arrays import (
    BATCH_BYTES,
    chain_hash,
    compress,
    decompress,
    lengths_to_offsets,
    reuse_freed_memory,
    run_starts,
    sort_hashes,
)
from quotelake.llm.corpus import materialize
from quotelake.runtime import session_settings, get_shuffle_partitions

# Maximum number of receivers per sender. One step handles 32 GB of text; two handle 128 TB.
FAN_OUT = 4096

_CHUNKS_PER_RANGE = 2
_CHUNKS_PER_TASK = 8
# Each round rescans every chunk, so cap the number of rounds one oversized chunk can trigger.
_MAX_ROUNDS = 8
# Shuffle size budget per round, as a multiple of the text size.
_ROUND_SIZE = 4 / 3
_REPLY_SCHEMA = "sender int, receiver int, topic int, size long, values binary"
_MESSAGE_SCHEMA = f"{_REPLY_SCHEMA}, keys binary, hashes binary"
# Array column in the output of `deliver` that holds all replies for one chunk.
_BUNDLE = "bundle"

# Reduces the values between the given start offsets, like `reduceat`. Must be associative.
MergeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Converts fully merged values into the integer results that are sent back to the chunks.
FinalizeFn = Callable[[np.ndarray], np.ndarray]


class PartialAggregate(NamedTuple):
    """The map-side aggregate of one chunk, with one value per distinct key.

    Each value is an integer or a row of three or more floats, serialized in single precision.
    `hashes` are 64-bit, sorted ascending, and determine the hash range. Within a range, values are
    grouped by `keys`.
    """

    hashes: np.ndarray
    keys: np.ndarray
    values: np.ndarray


class AggregateSpec(NamedTuple):
    """The functions that define one aggregate in a pass.

    `offer` builds a partial aggregate from a parsed chunk, `merge` combines values by key, and
    `finish` computes the final results.
    """

    offer: Callable[[Any], PartialAggregate]
    merge: MergeFn
    finish: FinalizeFn = np.asarray


class ChunkedCorpus:
    """A DataFrame with a `text` column, bucketed into chunks by a hash of all its columns.

    Chunk membership is deterministic, though row order is not, so a lost executor's work can be
    recomputed. Duplicate texts are spread across chunks by their ids.
    """

    def __init__(self, df: DataFrame, chunk_bytes: int = BATCH_BYTES):
        spark = df.sparkSession
        total_bytes = df.agg(F.sum(F.octet_length("text") + F.lit(16))).first()[0] or 0
        n_chunks = max(
            total_bytes // chunk_bytes + 1, spark.sparkContext.defaultParallelism
        )
        self._tasks = min(
            n_chunks, max(get_shuffle_partitions(spark), n_chunks // _CHUNKS_PER_TASK)
        )
        self._ranges = _range_counts_per_step(n_chunks // _CHUNKS_PER_RANGE + 1)
        chunk_id = F.pmod(F.xxhash64(*df.columns), F.lit(n_chunks)).cast("int")
        self._rows = self._dealt(df.withColumn("chunk", chunk_id), "chunk")
        self._first_rows = self._rows.filter("chunk = 0")
        self._chunk_bytes = chunk_bytes
        self._count = n_chunks

    def stored_as(
        self, convert: Callable[[pa.Table], pa.Table], schema: str
    ) -> ChunkedCorpus:
        """Convert each chunk once and materialize the result for reuse across passes.

        Partitioning is preserved, so later passes shuffle the replies rather than the chunks.
        """

        def convert_with_chunk_id(chunk):
            reuse_freed_memory()
            converted = convert(chunk)
            return converted.append_column(
                "chunk", pa.repeat(chunk["chunk"][0], len(converted))
            )

        converted = self._dealt(
            self.apply(convert_with_chunk_id, f"{schema}, chunk int"), "chunk"
        )
        materialized = self._with_rows(_store_partitioned(converted, "chunk"))
        materialized._first_rows = materialize(
            materialized._rows.filter("chunk = 0").repartition(1)
        )
        return materialized

    def deliver(self, replies: DataFrame) -> DataFrame:
        """Materialize a `pool` result, co-partitioned with the chunks.

        Use this for results read by many passes, so that they are shuffled only once.
        """
        # Give chunks that emitted no keys an empty bundle, so inner joins keep their other bundles.
        chunk_ids = replies.sparkSession.range(self._count)
        senders = chunk_ids.select(F.col("id").cast("int").alias("sender"))
        by_sender = replies.select(
            "sender", F.struct("receiver", "values").alias("reply")
        )
        by_sender = self._grouped(
            by_sender.unionByName(senders, allowMissingColumns=True), "sender"
        )
        return _store_partitioned(
            by_sender.agg(F.collect_list("reply").alias(_BUNDLE)), "sender"
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *replies: DataFrame
    ) -> DataFrame:
        """Apply `func` to each chunk, passing one array for each `pool` result in `replies`.

        Either all or none of `replies` must come from `deliver`.
        """
        # All passes in a query reuse the same shuffle output or materialized rows.
        chunks = self._rows.groupBy("chunk")
        if not replies:
            return chunks.applyInArrow(lambda chunk: func(chunk), schema)
        if _BUNDLE in replies[0].columns:
            return _apply_with_bundles(chunks, func, schema, replies)
        indices = range(len(replies))
        tagged_replies = [
            reply.withColumn("number", F.lit(i)) for i, reply in zip(indices, replies)
        ]

        def process_chunk(chunk, chunk_replies):
            reuse_freed_memory()
            tags = chunk_replies["number"].to_numpy()
            return func(
                chunk,
                *(_assemble_results(chunk_replies.filter(tags == i)) for i in indices),
            )

        grouped_replies = self._grouped(
            reduce(DataFrame.unionByName, tagged_replies), "sender"
        )
        return chunks.cogroup(grouped_replies).applyInArrow(process_chunk, schema)

    def pool(
        self,
        build_partial: Callable[..., PartialAggregate],
        merge: MergeFn,
        *replies: DataFrame,
        finish: FinalizeFn = np.asarray,
    ) -> DataFrame:
        """Merge partial aggregates by key across all chunks and return each chunk's results."""
        specs = [AggregateSpec(lambda partial_agg: partial_agg, merge, finish)]
        return self._reply_to(
            self._send(build_partial, specs, replies), specs, self._ranges[1:]
        )

    def pool_in_turns(
        self,
        read_chunk: Callable[..., Any],
        specs: Sequence[AggregateSpec],
        *replies: DataFrame,
    ) -> list[DataFrame]:
        """Materialize a `pool` result per spec, for partial aggregates that may exceed the text size.

        Specs share one pass, and one `read_chunk` call, if the shuffle stays close to the size of
        the text. Otherwise they run in separate rounds, with large aggregates split further by hash
        range, and each round's shuffle files are freed before the next. The number of rounds is
        estimated from the first chunk.
        """
        sample = self._with_rows(self._first_rows.repartitionById(1, "chunk"))
        sample._tasks = 1
        sample_messages = sample._send(
            read_chunk, specs, [reply.filter("sender = 0") for reply in replies]
        )
        budget_ratio = F.sum(F.length("keys") + F.length("values")) / (
            self._chunk_bytes * _ROUND_SIZE
        )
        budget_ratios = dict(
            sample_messages.groupBy("topic").agg(budget_ratio).collect()
        )

        def run_round(
            round_specs: Sequence[AggregateSpec], round_id: int = 0, n_rounds: int = 1
        ) -> DataFrame:
            in_round = F.col("receiver") % self._ranges[0] % n_rounds == round_id
            messages = self._send(read_chunk, round_specs, replies).filter(in_round)
            return materialize(self._reply_to(messages, round_specs, self._ranges[1:]))

        def aggregate_separately(spec_id: int) -> DataFrame:
            n_rounds = min(
                int(budget_ratios.get(spec_id, 0)) + 1, self._ranges[0], _MAX_ROUNDS
            )
            results = [
                run_round([specs[spec_id]], i, n_rounds) for i in range(n_rounds)
            ]
            return reduce(DataFrame.unionByName, results)

        if sum(budget_ratios.values()) >= 1:
            return [aggregate_separately(spec_id) for spec_id in range(len(specs))]
        combined = run_round(specs)
        return [
            combined.filter(F.col("topic") == spec_id) for spec_id in range(len(specs))
        ]

    def _with_rows(self, df: DataFrame) -> ChunkedCorpus:
        clone = copy.copy(self)
        clone._rows = df
        return clone

    def _send(
        self,
        read_chunk: Callable[..., Any],
        specs: Sequence[AggregateSpec],
        replies: Sequence[DataFrame],
    ) -> DataFrame:
        range_counts = self._ranges

        def build_messages(chunk, *prior_results):
            sender = chunk["chunk"][0].as_py()
            parsed = read_chunk(chunk, *prior_results)
            return pa.concat_tables(
                _partition_partial_aggregate(
                    sender, spec_id, spec.offer(parsed), range_counts
                )
                for spec_id, spec in enumerate(specs)
            )

        return self.apply(build_messages, _MESSAGE_SCHEMA, *replies)

    def _reply_to(
        self,
        messages: DataFrame,
        specs: Sequence[AggregateSpec],
        range_counts: Sequence[int],
    ) -> DataFrame:
        """Reduce messages into replies, recursing through any steps left in `range_counts`."""

        def reduce_final(group):
            return pa.concat_tables(
                inputs.replies(
                    specs[spec_id].finish(inputs.merged_values(specs[spec_id].merge))
                )
                for spec_id, inputs in _group_messages_by_aggregate(group)
            )

        def reduce_intermediate(group):
            sender = group["receiver"][0].as_py()
            return pa.concat_tables(
                _partition_partial_aggregate(
                    sender, spec_id, inputs.merged(specs[spec_id].merge), range_counts
                )
                for spec_id, inputs in _group_messages_by_aggregate(group)
            )

        def route_replies(group, replies):
            return pa.concat_tables(
                inputs.replies(
                    _assemble_results(
                        replies.filter(replies["topic"].to_numpy() == spec_id)
                    )
                )
                for spec_id, inputs in _group_messages_by_aggregate(group)
            )

        by_receiver = self._grouped(messages, "receiver")
        if not range_counts:
            return by_receiver.applyInArrow(reduce_final, _REPLY_SCHEMA)
        next_messages = by_receiver.applyInArrow(reduce_intermediate, _MESSAGE_SCHEMA)
        next_replies = self._reply_to(next_messages, specs, range_counts[1:])
        return by_receiver.cogroup(self._grouped(next_replies, "sender")).applyInArrow(
            route_replies, _REPLY_SCHEMA
        )

    def _grouped(self, df: DataFrame, id_col: str) -> GroupedData:
        return self._dealt(df, id_col).groupBy(id_col)

    def _dealt(self, df: DataFrame, id_col: str) -> DataFrame:
        """Repartition by id rather than by hash, since ids are dense and groups similar in size."""
        return df.repartitionById(self._tasks, id_col)


class _ReducerInput:
    """The messages received by one reducer, with a sort order that makes equal keys adjacent."""

    def __init__(self, messages: pa.Table):
        self.parcels = messages
        self.keys = _unpack(messages, "keys")
        if messages["hashes"].null_count:
            # The final step accepts any order. Hashed keys sort fastest and cannot collide here.
            self.order, hashed_keys = sort_hashes(
                chain_hash(np.uint64(0), self.keys.view(np.uint64))
            )
            self.hashes = self.keys
            self.starts = run_starts(hashed_keys)
        else:
            self.hashes = _unpack(messages, "hashes").view(np.uint64)
            self.order = np.lexsort((self.keys, self.hashes))
            self.starts = run_starts(self.hashes[self.order], self.keys[self.order])

    def merged_values(self, merge: MergeFn) -> np.ndarray:
        """Return the merged value for each distinct key."""
        return merge(
            _unpack(self.parcels, "values").take(self.order, axis=0), self.starts
        )

    def merged(self, merge: MergeFn) -> PartialAggregate:
        """Merge the messages by key into a single partial aggregate."""
        first = self.order[self.starts]
        return PartialAggregate(
            self.hashes[first], _downcast(self.keys[first]), self.merged_values(merge)
        )

    def replies(self, results: np.ndarray) -> pa.Table:
        """Build one reply per message from `results`, which has one entry per distinct key."""
        results = _downcast(results)
        reply_values = np.empty(len(self.keys), results.dtype)
        reply_values[self.order] = np.repeat(
            results, np.diff(self.starts, append=len(self.keys))
        )
        packed = _pack(
            reply_values, lengths_to_offsets(self.parcels["size"].to_numpy())
        )
        headers = self.parcels.select(["sender", "receiver", "topic", "size"])
        return headers.append_column("values", packed)


def _store_partitioned(df: DataFrame, id_col: str) -> DataFrame:
    """Materialize `df` so that grouping or joining on `id_col` needs no shuffle or sort."""
    # Disable AQE, since checkpointing an adaptive plan loses its partitioning and sort order.
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(df.sortWithinPartitions(id_col))


def _apply_with_bundles(
    chunks: GroupedData,
    func: Callable[..., pa.Table],
    schema: str,
    bundle_dfs: Sequence[DataFrame],
) -> DataFrame:
    """Implement `ChunkedCorpus.apply` for `deliver` outputs.

    They are joined rather than unioned to preserve their partitioning.
    """
    bundle_cols = [f"{_BUNDLE}_{i}" for i in range(len(bundle_dfs))]

    def process_chunk(chunk, bundles):
        # Every chunk id has bundles, even if no documents were assigned to it.
        if not len(chunk):
            return pa.table({})
        reuse_freed_memory()
        replies = (
            pa.Table.from_struct_array(bundles[name][0].values) for name in bundle_cols
        )
        return func(chunk, *map(_assemble_results, replies))

    renamed = [
        df.withColumnRenamed(_BUNDLE, name) for df, name in zip(bundle_dfs, bundle_cols)
    ]
    joined = reduce(
        lambda left, right: left.join(right.hint("merge"), "sender"), renamed
    )
    return chunks.cogroup(joined.groupBy("sender")).applyInArrow(process_chunk, schema)


def _group_messages_by_aggregate(
    messages: pa.Table,
) -> Iterator[tuple[int, _ReducerInput]]:
    """Yield each aggregate's spec id (the `topic` column) with its reducer input."""
    spec_ids = messages["topic"].to_numpy()
    for spec_id in np.unique(spec_ids).tolist():
        mask = spec_ids == spec_id
        yield spec_id, _ReducerInput(messages if mask.all() else messages.filter(mask))


def _range_counts_per_step(target_count: int) -> list[int]:
    """Return the number of hash ranges after each aggregation step, ending near `target_count`."""
    n_steps = max(math.ceil(math.log(target_count, FAN_OUT)), 1)
    return [
        math.ceil(target_count ** (1 / n_steps)) ** step
        for step in range(1, n_steps + 1)
    ]


def _partition_partial_aggregate(
    sender: int,
    spec_id: int,
    partial_agg: PartialAggregate,
    range_counts: Sequence[int],
) -> pa.Table:
    """Split a partial aggregate into one message per hash range.

    Before the final step, only senders with neighbouring ids share receivers.
    """
    n_ranges = range_counts[0]
    is_last = len(range_counts) == 1
    shift = np.uint64(32)
    range_ids = (partial_agg.hashes >> shift) * np.uint64(n_ranges) >> shift
    starts = run_starts(range_ids)
    offsets = np.append(starts, len(range_ids))
    first_receiver = 0 if is_last else sender - sender % n_ranges
    hashes = (
        pa.nulls(len(starts), pa.binary())
        if is_last
        else _pack(partial_agg.hashes, offsets)
    )
    return pa.table(
        {
            "sender": np.full(len(starts), sender, np.int32),
            "receiver": first_receiver + range_ids[starts].astype(np.int32),
            "topic": np.full(len(starts), spec_id, np.int32),
            "size": np.diff(offsets),
            "values": _pack(_downcast(partial_agg.values), offsets),
            "keys": _pack(partial_agg.keys, offsets),
            "hashes": hashes,
        }
    )


def _assemble_results(replies: pa.Table) -> np.ndarray:
    """Return one sender's results in the key order of its partial aggregate."""
    return _unpack(replies.sort_by("receiver"), "values")


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest signed dtype that fits, and 2-D arrays to float32."""
    if values.ndim > 1:
        return values.astype(np.float32, copy=False)
    signed_bound = min(int(values.min(initial=0)), -1 - int(values.max(initial=0)))
    return values.astype(np.min_scalar_type(signed_bound))


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [compress(values[start:end]) for start, end in pairwise(offsets)], pa.binary()
    )


def _unpack(messages: pa.Table, col_name: str) -> np.ndarray:
    """Decompress and concatenate a packed column into 64-bit integers or rows of floats."""
    parts = [decompress(data) for data in messages[col_name].to_pylist()]
    if parts and parts[0].ndim > 1:
        return np.vstack(parts)
    return np.concatenate([np.zeros(0, np.int64), *parts])
