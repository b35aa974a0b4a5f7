"""Format chat conversations as prefix trees, so that shared leading turns are emitted once.

Conversations with the same first turn form a tree, whose tokens are flattened depth-first into one
stream. Each turn is owned by the smallest ``conv_id`` that shares it, so a conversation owns a
suffix of its turns, which is contiguous in the stream. The output is therefore one row (a *branch*)
per conversation, and no tree is ever collected in one place, regardless of its size. The layout is
computed from digests and token counts only, so text is shuffled once and tokens are never shuffled.

Rows are ordered by ``turn`` (nulls last), then by role and the MD5 of the text. Null roles and
texts are treated as empty strings. Duplicate rows are kept as repeated turns. Rows with a null
``conv_id`` are dropped. Nothing is truncated, so each conversation, like each document, must fit in
a single task. Extra columns are ignored regardless of name. Empty input produces no branches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wingbeat.llm import chat_template
from wingbeat.llm.tasks import ColumnBatch, decode_texts, map_batches
from wingbeat.llm.vocabularies import byte_level_encoding, broadcast_vocabulary
from wingbeat.operators.ordering import SortedRows
from wingbeat.operators.skew import lookup_join
from wingbeat.workspace import materialize_with_count, materialize

TRAINED_ROLE = "assistant"
_TURN_SORT_KEY_SQL = "struct(turn IS NULL AS last, bigint(turn) AS turn, role, unhex(md5(text)) AS digest)"
_TURN_SIZE_SCHEMA = "conv_id long, key struct<last: boolean, turn: long, role: string, digest: binary>, size int"
_BRANCH_SCHEMA = (
    "conv_id long, tree_id long, offset long, token_ids array<int>, position_ids array<int>,"
    " loss_mask array<boolean>, ancestors array<struct<start: long, end: long>>"
)
# For broadcast size estimates, this many tokens plus their mask count as one narrow row.
_TOKENS_PER_ROW = 16
# The tokenizer's regex overflows its stack on about a million consecutive spaces.
_CHARS_PER_BATCH = 1 << 18
_DECODED_SCHEMA = (
    "conv_id long, formatted string, turns array<struct<role: string, text: string>>,"
    " loss_text string"
)


def format_as_trees(turns_df: DataFrame, rank_file: str) -> DataFrame:
    """Tokenize turns (``conv_id``, ``turn``, ``role``, ``text``) into prefix tree branches.

    ``rank_file`` is a ``.tiktoken`` vocabulary. Each output row contains:

    - ``conv_id`` and ``tree_id``: the conversation ID and the smallest ``conv_id`` in its tree;
    - ``token_ids``: the tokens starting at ``offset`` in the tree's stream, empty if the
      conversation is a prefix or duplicate of an earlier one;
    - ``position_ids``: the token positions within the conversation;
    - ``loss_mask``: true for the text of assistant turns;
    - ``ancestors``: the stream spans that hold the conversation's shared prefix. Each token
      attends to these spans and to its own branch, up to and including itself.
    """
    vocabulary = broadcast_vocabulary(turns_df.sparkSession, rank_file)
    turns_df = (
        turns_df.filter("conv_id IS NOT NULL")
        .selectExpr(
            "conv_id",
            "turn",
            "coalesce(role, '') AS role",
            "coalesce(text, '') AS text",
        )
        .selectExpr(
            "bigint(conv_id) AS conv_id", f"{_TURN_SORT_KEY_SQL} AS key", "text"
        )
    )
    layout_df = materialize(
        _assign_depth_first_offsets(
            _build_conversation_paths(_build_prefix_nodes(turns_df, vocabulary))
        )
    )
    owned_turns_df = (
        turns_df.groupBy("conv_id")
        .agg(F.expr("sort_array(collect_list(struct(key, text))) AS turns"))
        .join(layout_df, "conv_id")
        .join(_collect_ancestor_spans(layout_df), "conv_id", "left")
        .withColumn("turns", F.expr("slice(turns, n_shared_turns + 1, size(turns))"))
        .selectExpr(
            "conv_id",
            "tree_id",
            "offset",
            "n_shared",
            "coalesce(ancestors, array()) AS ancestors",
            "turns.key.role AS roles",
            "turns.text AS texts",
        )
    )

    def encode_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        encoding = byte_level_encoding(vocabulary.value)
        rows = zip(batch["roles"], batch["texts"], batch["n_shared"].to_pylist())
        ids, positions, masks = map(
            list, zip(*(_encode_branch(encoding, *row) for row in rows))
        )
        passthrough = {
            name: batch[name] for name in ("conv_id", "tree_id", "offset", "ancestors")
        }
        yield passthrough | {
            "token_ids": ids,
            "position_ids": positions,
            "loss_mask": masks,
        }

    return map_batches(owned_turns_df, encode_batch, _BRANCH_SCHEMA)


def read_conversations(branches_df: DataFrame, rank_file: str) -> DataFrame:
    """Reconstruct each conversation by decoding its ancestor and branch tokens.

    Returns ``conv_id``, the ``formatted`` text, the ``turns`` parsed from it, and ``loss_text``,
    the unescaped text selected by the loss mask. Persist ``branches_df``: it is read three times.
    """
    vocabulary = broadcast_vocabulary(branches_df.sparkSession, rank_file)
    contexts_df = materialize(_build_contexts(branches_df))
    n_tokens = contexts_df.selectExpr("coalesce(sum(size(earlier_ids)), 0)").first()[0]
    keyed_df = branches_df.select("conv_id", "token_ids", "loss_mask", _context_key())
    joined_df = lookup_join(
        keyed_df, contexts_df, ["context"], "left", n_tokens // _TOKENS_PER_ROW
    )
    conversations_df = joined_df.selectExpr(
        "conv_id",
        "coalesce(concat(earlier_ids, token_ids), token_ids) AS ids",
        "coalesce(concat(earlier_mask, loss_mask), loss_mask) AS mask",
    )

    def decode_batch(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        encoding = byte_level_encoding(vocabulary.value)
        formatted = []
        loss_texts = []
        for ids, mask in zip(batch["ids"], batch["mask"]):
            formatted.append(encoding.decode(ids.values.to_numpy().tolist()))
            escaped_loss_text = encoding.decode(
                ids.values.filter(mask.values).to_numpy().tolist()
            )
            loss_texts.append(chat_template.unescape(escaped_loss_text))
        yield {
            "conv_id": batch["conv_id"],
            "formatted": formatted,
            "turns": [list(chat_template.parse(text)) for text in formatted],
            "loss_text": loss_texts,
        }

    return map_batches(conversations_df, decode_batch, _DECODED_SCHEMA)


def _context_key() -> Column:
    """Build a key that identifies a prefix by tree and end offset, or null without ancestors."""
    end_sql = "try_element_at(ancestors, -1).end"
    return F.expr(
        f"IF({end_sql} IS NULL, NULL, struct(tree_id, {end_sql} AS end)) AS context"
    )


def _build_contexts(branches_df: DataFrame) -> DataFrame:
    """Return the token IDs and loss mask of each distinct ``context`` (shared prefix)."""
    span = F.inline("ancestors").alias("offset", "end")
    spans_df, n_spans = materialize_with_count(
        branches_df.select(_context_key(), "tree_id", span).distinct()
    )
    # Every ancestor span starts at the offset of a non-empty branch.
    join_keys = ["tree_id", "offset"]
    length_sql = "int(end - offset)"
    owners_df = branches_df.filter("size(token_ids) > 0").select(
        *join_keys, "token_ids", "loss_mask"
    )
    owners_df = lookup_join(
        owners_df,
        spans_df.select(join_keys).distinct(),
        join_keys,
        "left_semi",
        n_spans,
    )
    part_sql = f"struct(offset, slice(token_ids, 1, {length_sql}) ids, slice(loss_mask, 1, {length_sql}) mask)"
    return (
        lookup_join(spans_df, owners_df, join_keys)
        .groupBy("context")
        .agg(F.expr(f"sort_array(collect_list({part_sql})) AS parts"))
        .selectExpr(
            "context",
            "flatten(parts.ids) earlier_ids",
            "flatten(parts.mask) earlier_mask",
        )
    )


def _encode_branch(
    encoding: tiktoken.Encoding,
    roles: pa.ListScalar,
    texts: pa.ListScalar,
    first_position: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, sizes, loss_flags = [], [], []
    for role, text in zip(decode_texts(roles.values), decode_texts(texts.values)):
        for segment, is_text in zip(
            _encode_turn(encoding, role, text), (False, True, False)
        ):
            ids += segment
            sizes.append(len(segment))
            loss_flags.append(is_text and role == TRAINED_ROLE)
    positions = np.arange(first_position, first_position + len(ids), dtype=np.int32)
    return np.array(ids, np.int32), positions, np.array(loss_flags, bool).repeat(sizes)


def _encode_turn(
    encoding: tiktoken.Encoding, role: str, text: str
) -> tuple[list[int], ...]:
    """Tokenize header, body and footer separately so the loss mask aligns exactly with the body."""
    escaped, body_ids = chat_template.escape(text), []
    for start in range(0, len(escaped), _CHARS_PER_BATCH):
        body_ids += encoding.encode_ordinary(escaped[start : start + _CHARS_PER_BATCH])
    header_ids = _encode_marker(encoding, chat_template.format_header(role))
    return header_ids, body_ids, _encode_marker(encoding, chat_template.FOOTER)


@lru_cache(maxsize=64)
def _encode_marker(encoding: tiktoken.Encoding, marker: str) -> list[int]:
    return encoding.encode_ordinary(marker)


def _build_prefix_nodes(turns_df: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Compute each turn's token span and ``node``, a 128-bit hash of the prefix ending there."""

    def count_tokens(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        encoding = byte_level_encoding(vocabulary.value)
        rows = zip(
            decode_texts(batch["key"].field("role")), decode_texts(batch["text"])
        )
        sizes = [sum(map(len, _encode_turn(encoding, *row))) for row in rows]
        yield {"conv_id": batch["conv_id"], "key": batch["key"], "size": sizes}

    prefix_window = Window.partitionBy("conv_id").orderBy("number")
    turn_hashes = [
        F.xxhash64(F.lit(seed), "number", "key.role", "key.digest") for seed in (0, 1)
    ]
    return (
        map_batches(turns_df, count_tokens, _TURN_SIZE_SCHEMA)
        .withColumn(
            "number", F.row_number().over(Window.partitionBy("conv_id").orderBy("key"))
        )
        .select(
            "conv_id",
            (F.sum("size").over(prefix_window) - F.col("size")).alias("start"),
            F.sum("size").over(prefix_window).alias("end"),
            F.struct(*(F.bit_xor(h).over(prefix_window) for h in turn_hashes)).alias(
                "node"
            ),
        )
    )


def _build_conversation_paths(nodes_df: DataFrame) -> DataFrame:
    """Build each conversation's ``path``: its ordered token spans, one per ``owner``."""
    nodes_df = materialize(nodes_df)
    shared_nodes_df, n_shared = materialize_with_count(
        nodes_df.groupBy("node")
        .agg(F.expr("min(conv_id) AS owner"), F.expr("count(*) AS n_conversations"))
        .filter("n_conversations > 1")
        .select("node", "owner")
    )
    return (
        lookup_join(nodes_df, shared_nodes_df, ["node"], "left", n_shared)
        .groupBy("conv_id", F.coalesce("owner", "conv_id").alias("owner"))
        .agg(
            *map(
                F.expr,
                ["min(start) AS start", "max(end) AS end", "count(*) AS n_turns"],
            )
        )
        .groupBy("conv_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, end, owner, n_turns))) AS path"
            )
        )
    )


def _assign_depth_first_offsets(paths_df: DataFrame) -> DataFrame:
    """Assign each branch an ``offset``. Children follow their parent, deepest fork first."""
    branches_df = paths_df.selectExpr(
        "conv_id",
        "path[0].owner AS tree_id",
        "transform(path, step -> struct(-step.start AS height, step.owner AS owner)) AS place",
        "filter(path, step -> step.owner != conv_id) AS inherited",
        "coalesce(array_max(inherited.end), 0) AS n_shared",
        "aggregate(inherited.n_turns, 0, (total, n) -> total + int(n)) AS n_shared_turns",
        "array_max(path.end) - n_shared AS n_own",
    )
    sorted_branches = SortedRows(branches_df, ["tree_id"], ["place", "conv_id"])
    return sorted_branches.with_offsets("n_own").drop("place")


def _collect_ancestor_spans(layout_df: DataFrame) -> DataFrame:
    inherited_df = layout_df.selectExpr("conv_id", "inline(inherited)")
    span_sql = "struct(offset AS start, offset + end - start AS end)"
    return (
        lookup_join(
            inherited_df, layout_df.selectExpr("conv_id AS owner", "offset"), ["owner"]
        )
        .groupBy("conv_id")
        .agg(F.expr(f"sort_array(collect_list({span_sql})) AS ancestors"))
    )
