"""Chat training examples from multi-party dialogues, one per participant.

Each example assigns the assistant role to one participant and renders the others as named users.
Loss is computed only on assistant messages, so every non-system turn is a training target exactly
once across a dialogue's examples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm.arrays import (
    span_mask,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from quotelake.llm.corpus import long_id, text_or_empty
from quotelake.llm.tokens import Encoder, broadcast_tokenizer
from quotelake.operators.lookup import Lookup

# ChatML special tokens that delimit a message.
START, END = "<|im_start|>", "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"

_EXCERPT_KEYS = ["dialogue", "part"]


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speaker: str = "system",
    max_turns: int = 512,
    context_turns: int = 4,
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as the assistant.

    `turns` must have `conv_id`, an integer `turn`, `text` and the column named by `speaker_col`.
    `system_speaker` keeps the system role and is not a participant. Returns `conv_id`, `block`,
    `part`, `assistant`, `messages` (`role`, `name`, `content`), `n_context` (the number of leading
    context-only messages), the ChatML `text`, and `loss_spans` (code point ranges of the assistant's
    non-context message contents, including their end tokens).

    Only dialogues longer than `max_turns` are split, into parts of `max_turns` turns (approximately,
    if turn numbers tie). No turns are dropped, and each part is rendered for its own speakers.
    Later parts are prefixed with context: the system messages from the first and the most recent
    earlier parts that have any, plus the last `context_turns` turns of the previous part.

    Ties are broken by speaker and text, and duplicate rows are removed. Numbered turns go in block
    0; unnumbered turns cannot be ordered among them and form a separate dialogue with a null block.
    Null ids also form a dialogue. Null or blank speakers become `unknown`, null text becomes empty,
    and texts are never truncated. Special tokens in a text are escaped by inserting a space. Other
    columns are ignored. Empty or system-only input produces no rows.
    """
    speaker = F.coalesce(
        F.nullif(F.trim(text_or_empty(speaker_col)), F.lit("")), F.lit(UNKNOWN_SPEAKER)
    )
    df = turns.select(
        "conv_id", long_id("turn"), speaker.alias("speaker"), text_or_empty()
    )
    turn_struct = F.struct(
        "turn", "speaker", _escape_special_tokens(F.col("text")).alias("content")
    )
    sorted_turns = F.sort_array(F.collect_set(turn_struct)).alias("turns")
    df = _split_into_excerpts(df, max_turns)
    excerpts, split_excerpts = (
        subset.groupBy(_EXCERPT_KEYS).agg(sorted_turns)
        for subset in (df, df.filter("is_cut"))
    )
    excerpts = excerpts.join(
        _contexts(split_excerpts, system_speaker, context_turns), _EXCERPT_KEYS, "left"
    )
    participants = F.array_remove(F.array_distinct("turns.speaker"), system_speaker)
    examples = excerpts.withColumn("assistant", F.explode(participants))

    def to_message(turn: Column) -> Column:
        non_user_role = F.when(turn.speaker == system_speaker, "system").when(
            turn.speaker == F.col("assistant"), "assistant"
        )
        return F.struct(
            F.coalesce(non_user_role, F.lit("user")).alias("role"),
            F.when(non_user_role.isNull(), turn.speaker).alias("name"),
            turn.content.alias("content"),
        )

    context = _array_or_empty(F.col("context"))
    examples = examples.select(
        *["dialogue.conv_id", "dialogue.block", "part", "assistant"],
        F.transform(F.concat(context, "turns"), to_message).alias("messages"),
        F.size(context).alias("n_context"),
    )
    messages = F.col("messages")
    text = F.array_join(F.transform(messages, _render_message), "")
    spans = _loss_spans(messages, F.col("n_context"))
    return examples.withColumns({"text": text, "loss_spans": spans})


def with_token_masks(
    examples: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize rendered examples, adding `input_ids` and a `loss_mask` that is true for targets.

    The start and end tokens take the first two ids after the tokenizer's vocabulary. Headers and
    contents are tokenized separately, so no token straddles a mask boundary.
    """
    tokenizer = broadcast_tokenizer(examples.sparkSession, tokenizer_path)
    input_schema = examples.schema.toNullable().toDDL()
    output_schema = f"{input_schema}, input_ids array<int>, loss_mask array<boolean>"
    with_headers = examples.withColumn(
        "_headers", F.transform("messages", _render_header)
    )
    return with_headers.mapInArrow(
        lambda batches: _tokenize(batches, tokenizer.value), output_schema
    )


def _split_into_excerpts(df: DataFrame, max_turns: int) -> DataFrame:
    """Add each turn's `dialogue` key, `part` index and `is_cut` flag (true for split dialogues).

    Turns are first counted per turn-number bucket, so no single task sorts an entire long dialogue.
    """
    block = F.when(F.col("turn").isNotNull(), F.lit(0).cast("long")).alias("block")
    df = df.withColumn("dialogue", F.struct("conv_id", block))
    df = df.withColumn("slot", F.struct("dialogue", "turn"))
    bucket_id = F.call_function("div", F.col("slot.turn"), F.lit(max_turns)).alias(
        "number"
    )
    turn_hash = F.xxhash64("speaker", "text")
    distinct_turns = df.groupBy("slot", turn_hash).count()
    turn_counts = distinct_turns.groupBy("slot").agg(
        F.count("*").alias("ties"), F.sum("count").alias("rows")
    )
    turn_counts = turn_counts.withColumn(
        "stretch", F.struct("slot.dialogue", bucket_id)
    )
    dialogue_window = Window.partitionBy("stretch.dialogue")
    bucket_offset = F.sum("size").over(
        dialogue_window.orderBy("stretch.number")
    ) - F.col("size")
    buckets = (
        turn_counts.groupBy("stretch")
        .agg(F.sum("ties").alias("size"))
        .withColumns(
            {"before": bucket_offset, "total": F.sum("size").over(dialogue_window)}
        )
        .filter(F.col("total") > max_turns)
    )
    bucket_running_count = F.sum("ties").over(
        Window.partitionBy("stretch").orderBy("slot.turn")
    )
    running_count = (F.col("before") + bucket_running_count).alias("so_far")
    turn_positions = turn_counts.join(buckets, "stretch").select(
        "slot", "ties", "rows", running_count
    )
    position = F.col("so_far") - 1 - F.pmod(turn_hash, F.col("ties"))
    part = F.coalesce(F.floor(position / max_turns), F.lit(0))
    df = Lookup(turn_positions, ["slot"], weight="rows").attach(df, "left")
    return df.withColumns({"part": part, "is_cut": F.col("so_far").isNotNull()})


def _contexts(
    excerpts: DataFrame, system_speaker: str, context_turns: int
) -> DataFrame:
    """Return the earlier turns to prepend to each excerpt as its `context`."""
    tail_length = F.least(F.size("turns"), F.lit(context_turns))
    system_turns = F.filter("turns", lambda turn: turn.speaker == system_speaker)
    carryover = excerpts.select(
        *_EXCERPT_KEYS,
        F.when(F.size(system_turns) > 0, system_turns).alias("instructions"),
        F.slice("turns", F.size("turns") - tail_length + 1, tail_length).alias(
            "ending"
        ),
    )
    dialogue_window = Window.partitionBy("dialogue").orderBy("part")
    preceding_window = dialogue_window.rowsBetween(Window.unboundedPreceding, -1)
    context_exprs = [
        F.first("instructions", True),
        F.last("instructions", True),
        F.last("ending"),
    ]
    context = F.concat(
        *(_array_or_empty(expr.over(preceding_window)) for expr in context_exprs)
    )
    return carryover.select(
        *_EXCERPT_KEYS, F.sort_array(F.array_distinct(context)).alias("context")
    )


def _array_or_empty(turns: Column) -> Column:
    return F.coalesce(turns, F.array())


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _render_header(message: Column) -> Column:
    name = F.regexp_replace(_escape_special_tokens(message["name"]), r"\s", "_")
    return F.concat(F.concat_ws(" name=", message.role, name), F.lit("\n"))


def _render_message(message: Column) -> Column:
    return F.concat(
        F.lit(START), _render_header(message), message.content, F.lit(END + "\n")
    )


def _loss_spans(messages: Column, n_context: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.at + len(START) + F.length(_render_header(message))
        end = start + F.length(message.content) + len(END)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        is_target = (message.role == "assistant") & (acc.n >= n_context)
        spans = F.when(is_target, extended_spans).otherwise(acc.spans)
        return F.struct(
            (acc.n + 1).alias("n"), (end + 1).alias("at"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    initial_state = F.struct(
        F.lit(0).alias("n"),
        F.lit(0).cast("long").alias("at"),
        empty_spans.alias("spans"),
    )
    return F.aggregate(messages, initial_state, accumulate_spans).spans


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer_definition: str
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in rebatch_by_text_size(batches):
        encoder = encoder or Encoder(tokenizer_definition)
        messages = batch["messages"].flatten()
        n_messages = len(messages)
        start_id = encoder.vocabulary_size
        segments = [
            (np.full(n_messages, start_id), np.arange(n_messages + 1)),
            encoder.encode(batch["_headers"].flatten()),
            encoder.encode(messages.field("content")),
            (np.full(n_messages, start_id + 1), np.arange(n_messages + 1)),
            encoder.encode(pa.repeat("\n", n_messages)),
        ]
        lengths = np.column_stack([np.diff(offsets) for _, offsets in segments])
        segment_offsets = lengths_to_offsets(lengths.ravel())
        starts = segment_offsets[:-1].reshape(lengths.shape)
        ids = np.empty(segment_offsets[-1], np.int32)
        for column, (values, _) in enumerate(segments):
            ids[concat_ranges(starts[:, column], lengths[:, column])] = values
        is_target = messages.field("role").to_numpy(zero_copy_only=False) == "assistant"
        message_offsets = lengths_to_offsets(
            batch["messages"].value_lengths().to_numpy()
        )
        is_target[
            concat_ranges(message_offsets[:-1], batch["n_context"].to_numpy())
        ] = False
        _, _, span_starts, _, span_ends = starts[is_target].T
        offsets = segment_offsets[message_offsets * len(segments)]
        batch = batch.drop_columns("_headers").append_column(
            "input_ids", list_array(ids, offsets)
        )
        mask = span_mask(span_starts, span_ends, len(ids))
        yield batch.append_column("loss_mask", list_array(mask, offsets))
