"""Reconstruct reply threads from quoted text and convert them to dialogues with the quotes removed.

Messages have a ``conv_id`` (a thread, list or mailbox), an integer ``turn`` that increases over time, a
``role`` and a ``text``. Quoted passages are joined by hash to the message they originated in, which identifies
each message's parent. The resulting trees are traversed locally within small chunks of turns, and pointer
doubling connects the chunks, so no single task has to process the whole of a very long conversation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    floor,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    try_add,
    when,
    xxhash64,
)

from tillwatch.functions import as_column, alias_columns, get_unique_column_name
from tillwatch.llm.batches import lengths_to_offsets, make_text_udf
from tillwatch.llm.frames import LookupTable
from tillwatch.llm.quotations import own_text, passages
from tillwatch.sources.scratch import ScratchTable

# Number of consecutive turns of a conversation whose ancestors are resolved within a single task.
_TURNS_PER_CHUNK = 1024

_POSITION_FIELDS = ("parent_turn", "quote_level", "thread", "branch", "depth")
_KEY_BYTES = 24


def _message_key(turn: Column | str = "turn") -> Column:
    return struct("conv_id", as_column(turn).alias("turn"))


def _hash_passages(texts: pa.Array) -> dict:
    passages_by_text = list(map(passages, texts.to_pylist()))
    groups = [group for by_level in passages_by_text for group in by_level.items()]
    all_passages = [passage for _, group in groups for passage in group]
    fields = {
        "level": np.repeat(
            np.array([level for level, _ in groups], np.int32),
            [len(group) for _, group in groups],
        ),
        "digest": hash_array(np.array(all_passages, object), categorize=False).view(
            np.int64
        ),
        "chars": np.fromiter(map(len, all_passages), np.int32),
    }
    offsets = lengths_to_offsets(
        [sum(map(len, by_level.values())) for by_level in passages_by_text]
    )
    return {
        "passages": pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )
    }


def _extract_passages(messages: DataFrame) -> ScratchTable:
    """Return one row per passage, with its quote ``level`` and the hash and length of its normalised text."""
    parsed = make_text_udf(
        _hash_passages, "passages array<struct<level: int, digest: long, chars: int>>"
    )("text")
    return ScratchTable(
        messages.select("conv_id", "turn", inline(parsed["passages"])), "passages"
    )


def _find_quoted_parents(messages: DataFrame) -> ScratchTable:
    """For each message with a matched quote, find the most-quoted source message at the lowest quote level."""
    passage_key = xxhash64("conv_id", "digest")
    with _extract_passages(messages) as passage_table:
        unquoted_by_passage = passage_table.rows.where("level = 0").groupBy(
            passage_key.alias("passage")
        )
        with LookupTable(
            unquoted_by_passage.agg(F.min("turn").alias("turn")), "origins"
        ) as origins:
            quotes = origins.attach(
                passage_table.rows.where("level > 0"),
                passage_key,
                "origin",
                spread_by="turn",
            )
            candidates = quotes.withColumn("parent_turn", col("origin.turn")).where(
                "parent_turn < turn"
            )
            scores = candidates.groupBy("conv_id", "turn", "parent_turn", "level").agg(
                F.sum("chars").alias("chars")
            )
            best_parent = max_by(
                "parent_turn", struct(-col("level"), "chars", "parent_turn")
            )
            parents = scores.groupBy("conv_id", "turn").agg(
                *alias_columns(
                    {"parent_turn": best_parent, "quote_level": F.min("level")}
                )
            )
            return ScratchTable(parents, "quoted-parents")


def _build_parent_links(messages: DataFrame) -> ScratchTable:
    """Set each message's ``parent_turn`` to the turn it quotes, falling back to the previous turn, then null."""
    turns = messages.select("conv_id", "turn").distinct()
    previous_turns = turns.select(
        "conv_id", try_add("turn", lit(1)).alias("turn"), col("turn").alias("before")
    )
    with _find_quoted_parents(messages) as quoted:
        joined = turns.join(quoted.rows, ["conv_id", "turn"], "left").join(
            previous_turns, ["conv_id", "turn"], "left"
        )
        return ScratchTable(
            joined.withColumn("parent_turn", coalesce("parent_turn", "before")), "links"
        )


def _materialize_positions(df: DataFrame, **updates: Column) -> LookupTable:
    positions = df.withColumns(updates).select(
        _message_key().alias("message"), *_POSITION_FIELDS, "at_root"
    )
    return LookupTable(
        positions, "places", _KEY_BYTES, climbing=count_if(~col("at_root"))
    )


def _compress_paths_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply path compression so each message skips the ancestors that precede it in the same batch."""
    for batch in batches:
        seen = {}
        for row in batch.to_pylist():
            if parent := seen.get((row["conv_id"], row["thread"])):
                branch = parent["branch"] if row["branch"] is None else row["branch"]
                row.update(
                    thread=parent["thread"],
                    branch=branch,
                    depth=parent["depth"] + 1,
                    at_root=parent["at_root"],
                )
            seen[row["conv_id"], row["turn"]] = row
        yield pa.RecordBatch.from_pylist(list(seen.values()), batch.schema)


def _resolve_local_positions(links: DataFrame) -> DataFrame:
    """Resolve tree positions within each chunk of turns. Only long conversations need further resolution."""
    parent, turn = col("parent_turn"), col("turn")
    replies = (
        links.where(parent.isNotNull())
        .groupBy("conv_id", "parent_turn")
        .agg(F.min("turn").alias("turn"))
    )
    first_replies = replies.select("conv_id", "turn", lit(True).alias("is_first_reply"))
    initial_position = {
        "thread": coalesce(parent, turn),
        "branch": when(col("is_first_reply").isNull(), turn),
        "depth": parent.isNotNull().cast("long"),
        "at_root": parent.isNull(),
    }
    joined = links.join(first_replies, ["conv_id", "turn"], "left")
    positions = joined.select(
        "conv_id",
        "turn",
        "parent_turn",
        "quote_level",
        *alias_columns(initial_position),
    )
    chunks = positions.repartition(
        "conv_id", floor(turn / _TURNS_PER_CHUNK)
    ).sortWithinPartitions("conv_id", "turn")
    return chunks.mapInArrow(_compress_paths_in_batches, positions.schema)


def _resolve_tree_positions(links: DataFrame) -> LookupTable:
    """Resolve each message's tree position by pointer doubling on ``thread`` until it reaches the root."""
    positions = _materialize_positions(_resolve_local_positions(links))
    while positions.measured["climbing"]:
        with positions as current:
            positions = _materialize_positions(
                current.attach(
                    current.rows.select("*", "message.*"),
                    _message_key("thread"),
                    "above",
                    "turn",
                ),
                thread=col("above.thread"),
                branch=coalesce("branch", "above.branch"),
                depth=col("depth") + col("above.depth"),
                at_root=col("above.at_root"),
            )
    return positions


def link_replies(messages: DataFrame) -> DataFrame:
    """Return ``messages`` with each message's unquoted text and its position in the reply tree.

    - ``content``: the full text without quotes and their "... wrote:" lines; empty for a null text.
    - ``parent_turn``: the earlier message quoted at the lowest level, with ties broken by most quoted text,
      then by latest turn. If no quote matches an earlier message, the previous turn, if it exists.
    - ``quote_level``: the level of that quote; null if no quote matched.
    - ``thread`` and ``depth``: the turn at the root of the tree, and the distance from it in replies.
    - ``branch``: the turn that starts its chain of first replies. Each later sibling starts a new branch.

    Rows with the same ``conv_id`` and ``turn`` are treated as one message and get the same position. Rows
    where either is null get a null position and are never selected as a parent.
    """

    def strip_quotes(texts: pa.Array) -> dict:
        return {"content": list(map(own_text, texts.to_pylist()))}

    with _build_parent_links(
        messages.select("conv_id", "turn", "text").dropna(subset=["conv_id", "turn"])
    ) as links:
        positions = _resolve_tree_positions(links.rows)
    position_col = get_unique_column_name(messages, "place")
    stripped = messages.withColumn(
        "content", make_text_udf(strip_quotes, "content string")("text")["content"]
    )
    joined = positions.attach(
        stripped, _message_key(), position_col, spread_by="content"
    )
    return joined.withColumns(
        {field: col(position_col)[field] for field in _POSITION_FIELDS}
    ).drop(position_col)


def build_dialogues(linked_messages: DataFrame, max_messages: int = 256) -> DataFrame:
    """Group the output of ``link_replies`` into one row per branch, where each message replies to the previous one.

    ``messages`` holds each message's ``turn``, ``parent_turn``, ``quote_level``, ``role`` and ``content``. A
    branch is split into a new ``part`` every ``max_messages`` levels of depth. Duplicate rows are removed. A
    message with no tree position becomes its own dialogue, with a null thread, branch and part.
    """
    fields = ("turn", "parent_turn", "quote_level", "role", "content")
    orphan_key = when(col("depth").isNull(), struct(*fields)).alias("alone")
    part = floor(col("depth") / max_messages).alias("part")
    sorted_messages = sort_array(collect_set(struct(*fields))).alias("messages")
    dialogues = linked_messages.groupBy(
        "conv_id", "thread", "branch", part, orphan_key
    ).agg(sorted_messages)
    return dialogues.drop("alone").withColumn("n_messages", size("messages"))
