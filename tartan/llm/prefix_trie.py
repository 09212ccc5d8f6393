"""Build a conversation trie to find shared prefixes and measure the training cost saved by computing them once.

Each turn is hashed to a 128-bit digest before any shuffle, and a conversation's *path* is its sequence of digests.
Distinct paths are sorted and split into equal-sized shards, so a prefix shared by most conversations is spread across
most shards, regardless of its length. Each shard is loaded into a double-array trie and traversed to emit its nodes.

Sorted shards overlap only in *shared* nodes (`is_upper`): those on the common prefix of one shard's last path and the
next shard's first. Each shard receives its two neighbouring paths to determine which nodes an earlier shard already
counts and which continue in a later one. Partial aggregates for shared nodes can then be summed across shards.

To avoid loading a long conversation into one task, paths are split into fixed-length *segments* (`leg`), each prefixed
with the id of its root node (`top`). A full segment ends at a *boundary* node, which is the root of the next, possibly
empty, segment. Subtree totals are propagated to each boundary node, so two passes handle conversations of any length.
"""

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tartan.errors import InvalidSettings
from tartan.llm.corpus import (
    ScratchStorage,
    scratch_tables,
    get_shuffle_partitions,
    with_row_numbers,
)
from tartan.llm.double_array import DoubleArrayTrie
from tartan.llm.text import lengths_to_offsets, owners, text_bytes
from tartan.storage import stage

DIGEST_BYTES = 16
ROOT_ID = hashlib.sha256().digest()[:DIGEST_BYTES]
# Turns per segment. Not configurable, because the ids of nodes deeper than this depend on it.
LEG_TURNS = 1024
BEFORE, INSIDE, AFTER = -1, 0, 1
SUBTREE_TOTAL_COLUMNS = ("n_leaves", "saved_size")
TOTAL_COLUMNS = ("n_convs", "n_ends", "n_children", *SUBTREE_TOTAL_COLUMNS)
SHARD_SCHEMA = (
    "shard bigint, node_id binary, parent_id binary, depth bigint, conv_id bigint, parent_conv_id bigint, size bigint, "
    f"{', '.join(f'{name} bigint' for name in TOTAL_COLUMNS)}, is_upper boolean, has_upper_parent boolean"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as tables. Each node represents a prefix of turns and the conversations that start with it.

    `nodes` has node_id (a digest of the prefix, stable across corpora) and parent_id; depth; conv_id and
    parent_conv_id (the minimum conv_id of the node and of its parent); the `size` of the last turn; n_convs, of which
    n_ends end at this node; n_children; and two subtree totals that include the node itself: n_leaves and saved_size,
    the sum of (n_convs - 1) * size. `endings` maps each conv_id to its terminal node_id.
    """

    nodes: DataFrame
    endings: DataFrame
    turns: DataFrame

    def node_turns(self) -> DataFrame:
        """Return non-root nodes with their last turn's `role` and `text`: the corpus with prefixes deduplicated."""
        numbered = with_row_numbers(self.turns, "conv_id", ["turn", "digest"], "depth")
        return self.nodes.join(
            numbered.select("conv_id", "depth", "role", "text"), ["conv_id", "depth"]
        )


def _digest(value: Column) -> Column:
    return F.substring(F.unhex(F.sha2(value, 256)), 1, DIGEST_BYTES)


def _descendant_id(segment_root: bytes, path_digest: bytes) -> bytes:
    """Return the id of the node reached from `segment_root` via the segment prefix with digest `path_digest`."""
    return hashlib.sha256(segment_root + path_digest[:DIGEST_BYTES]).digest()[
        :DIGEST_BYTES
    ]


def _compute_next_segment_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the id of each full segment's last node as `top`. Input must be sorted by conversation and segment."""
    segment_root = ROOT_ID
    for batch in batches:
        next_roots = []
        for segment_idx, digest in zip(
            batch["leg"].to_pylist(), batch["digest"].to_pylist()
        ):
            segment_root = _descendant_id(
                segment_root if segment_idx else ROOT_ID, digest
            )
            next_roots.append(segment_root)
        yield batch.drop_columns("digest").append_column(
            "top", pa.array(next_roots, pa.binary())
        )


def _split_into_segments(
    turns: DataFrame, conversations: DataFrame | None, scratch: ScratchStorage
) -> DataFrame:
    """Split conversations into segments with a 0-based index (`leg`), root id (`top`), `path` and turn `sizes`."""
    steps = scratch.stage(turns.select("conv_id", "turn", "digest", "size"), "steps")
    steps = with_row_numbers(steps, "conv_id", ["turn", "digest"], "depth").selectExpr(
        "conv_id",
        f"(depth - 1) DIV {LEG_TURNS} AS leg",
        "struct(depth, digest, size) AS step",
    )
    if conversations is not None:
        placeholders = (
            conversations.selectExpr("bigint(conv_id) AS conv_id", "0L AS leg")
            .dropna()
            .distinct()
        )
        steps = steps.unionByName(placeholders, allowMissingColumns=True)
    grouped = steps.groupBy("conv_id", "leg").agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    path = F.unhex(F.array_join(F.transform("steps.digest", F.hex), ""))
    segments = stage(
        grouped.select(
            "conv_id", "leg", path.alias("path"), F.col("steps.size").alias("sizes")
        ),
        "trie-legs",
    )

    first_segments = segments.filter("leg = 0").withColumn("top", F.lit(ROOT_ID))
    full_segments = segments.filter(F.size("sizes") == LEG_TURNS).select(
        "conv_id", "leg", _digest(F.col("path")).alias("digest")
    )
    if full_segments.isEmpty():
        return first_segments
    sorted_segments = full_segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "leg"
    )
    roots = stage(
        sorted_segments.mapInArrow(
            _compute_next_segment_roots, "conv_id bigint, leg bigint, top binary"
        ),
        "trie-tops",
    )
    later_segments = roots.withColumn("leg", F.col("leg") + 1).join(
        segments.filter("leg > 0"), ["conv_id", "leg"], "left"
    )
    coalesced_columns = {
        "path": F.coalesce("path", F.lit(b"")),
        "sizes": F.coalesce("sizes", F.array()),
    }
    return first_segments.unionByName(later_segments.withColumns(coalesced_columns))


def _find_terminal_nodes(segments: DataFrame) -> DataFrame:
    """Return each conv_id's terminal node_id, computed from its only non-full segment."""
    descendant_id = _digest(F.concat("top", _digest(F.col("path"))))
    node_id = F.when(F.size("sizes") == 0, F.col("top")).otherwise(descendant_id)
    return segments.filter(F.size("sizes") < LEG_TURNS).select(
        "conv_id", node_id.alias("node_id")
    )


def _assign_shard_ids(
    batches: Iterator[pa.RecordBatch], shard_turns: int
) -> Iterator[pa.RecordBatch]:
    """Add a `shard` id that increases with the partition id and, within a partition, every `shard_turns` turns."""
    first_shard = TaskContext.get().partitionId() << 32
    turn_offset = 0
    for batch in batches:
        offsets = turn_offset + lengths_to_offsets(
            batch["sizes"].value_lengths().to_numpy()
        )
        yield batch.append_column(
            "shard", pa.array(first_shard + offsets[:-1] // shard_turns)
        )
        turn_offset = offsets[-1]


def _shards(
    segments: DataFrame, shard_turns: int, scratch: ScratchStorage
) -> DataFrame:
    """Deduplicate and shard the root-prefixed paths, adding each shard's neighbouring paths tagged by `side`."""
    prefixed = segments.withColumns(
        {"path": F.concat("top", "path"), "sizes": F.array_prepend("sizes", 0)}
    )
    distinct_paths = prefixed.groupBy(
        "path", "sizes", (F.col("leg") * LEG_TURNS).alias("top_depth")
    ).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if(F.size("sizes") <= LEG_TURNS).alias("n_ends"),
        *(F.sum(name).alias(name) for name in SUBTREE_TOTAL_COLUMNS),
    )
    sorted_paths = distinct_paths.repartitionByRange("path").sortWithinPartitions(
        "path"
    )
    schema = f"{distinct_paths.schema.toDDL()}, shard bigint"
    sharded = scratch.stage(
        sorted_paths.mapInArrow(
            partial(_assign_shard_ids, shard_turns=shard_turns), schema
        ),
        "shards",
    )
    bounds = sharded.groupBy("shard").agg(
        F.min("path").alias("first"), F.max("path").alias("last")
    )
    adjacent_bounds = bounds.selectExpr(
        "shard",
        "lag(last) OVER (ORDER BY shard) AS a",
        "lead(first) OVER (ORDER BY shard) AS b",
    )
    neighbours = adjacent_bounds.selectExpr(
        "shard", f"stack(2, {BEFORE}, a, {AFTER}, b) AS (side, path)"
    ).dropna()
    return sharded.withColumn("side", F.lit(INSIDE)).unionByName(
        neighbours, allowMissingColumns=True
    )


def _node_ids(
    paths: list[bytes], offsets: np.ndarray, visited: np.ndarray, n_slots: int
) -> pa.Array:
    """Return node ids indexed by trie slot. Slot 0 is a virtual parent of the segment roots and has no id."""
    ids, visited = [None] * n_slots, visited.tolist()
    for path, path_offset in zip(paths, offsets.tolist()):
        segment_root = path[:DIGEST_BYTES]
        hasher = hashlib.sha256()
        ids[visited[path_offset]] = segment_root
        for position, start in enumerate(
            range(DIGEST_BYTES, len(path), DIGEST_BYTES), path_offset + 1
        ):
            hasher.update(path[start : start + DIGEST_BYTES])
            ids[visited[position]] = ids[visited[position]] or _descendant_id(
                segment_root, hasher.digest()
            )
    return pa.array(ids, pa.binary())


def _build_shard_nodes(rows: pa.Table) -> pa.Table:
    """Build the trie nodes for one shard. For shared nodes, the totals and conv_id are partial aggregates."""
    sides = rows["side"].to_numpy()
    shard_rows = (
        rows.filter(sides == INSIDE).sort_by("path").combine_chunks().to_batches()[0]
    )
    paths, (data, byte_offsets) = shard_rows["path"].to_pylist(), text_bytes(
        shard_rows["path"]
    )
    offsets = byte_offsets // DIGEST_BYTES
    path_indices = owners(offsets)
    step_depths = np.arange(len(path_indices)) - offsets[path_indices] + 1
    # Dictionary-encode turns in level order so that siblings get adjacent codes and pack densely in the double array.
    level_order = np.argsort(step_depths, kind="stable")
    codes = np.empty(len(path_indices), dtype=np.int64)
    digests = pa.Array.from_buffers(
        pa.binary(DIGEST_BYTES), len(path_indices), [None, pa.py_buffer(data)]
    )
    codes[level_order] = digests.take(level_order).dictionary_encode().indices

    trie = DoubleArrayTrie(codes, offsets)
    visited = trie.walk(codes, offsets)
    n_slots = len(trie.check)
    convs_per_path = shard_rows["n_convs"].to_numpy()
    min_conv_ids = shard_rows["conv_id"].to_numpy()
    levels, depths, sizes, n_convs, n_ends = np.zeros((5, n_slots), dtype=np.int64)
    conv_ids = np.full(n_slots, min_conv_ids.max())
    end_slots = visited[offsets[1:] - 1]
    levels[visited], sizes[visited], n_ends[end_slots] = (
        step_depths,
        shard_rows["sizes"].flatten(),
        shard_rows["n_ends"],
    )
    depths[visited] = shard_rows["top_depth"].to_numpy()[path_indices] + step_depths - 1
    np.add.at(n_convs, visited, convs_per_path[path_indices])
    np.minimum.at(conv_ids, visited, min_conv_ids[path_indices])

    def get_shared_mask(side: int, path_idx: int) -> np.ndarray:
        mask = np.zeros(n_slots, dtype=bool)
        for neighbour in rows["path"].filter(sides == side).to_pylist():
            prefix_length = (
                len(os.path.commonprefix([neighbour, paths[path_idx]])) // DIGEST_BYTES
            )
            mask[visited[offsets[path_idx] : offsets[path_idx] + prefix_length]] = True
        return mask

    in_prev_shard = get_shared_mask(BEFORE, 0)
    in_next_shard = get_shared_mask(AFTER, len(paths) - 1)
    nodes = np.flatnonzero(n_convs)
    is_shared = in_prev_shard | in_next_shard
    parents = trie.check[nodes]
    is_leaf = (n_convs > 0) & (n_ends == n_convs) & ~in_next_shard
    node_totals = np.column_stack([is_leaf, (n_convs - 1 + in_prev_shard) * sizes])
    node_totals[end_slots] += np.column_stack(
        [shard_rows[name] for name in SUBTREE_TOTAL_COLUMNS]
    )
    subtree_totals = trie.subtree_sums(node_totals, levels)[nodes]
    node_ids = _node_ids(paths, offsets, visited, n_slots)
    parent_slots = pa.array(parents, mask=parents == 0)
    return pa.table(
        {
            "shard": pa.repeat(rows["shard"][0], len(nodes)),
            "node_id": node_ids.take(nodes),
            "parent_id": node_ids.take(parent_slots),
            "depth": depths[nodes],
            "conv_id": conv_ids[nodes],
            "parent_conv_id": pa.array(conv_ids).take(parent_slots),
            "size": sizes[nodes],
            "n_convs": n_convs[nodes],
            "n_ends": n_ends[nodes],
            "n_children": np.bincount(
                parents[~in_prev_shard[nodes]], minlength=n_slots
            )[nodes],
            "n_leaves": subtree_totals[:, 0],
            "saved_size": subtree_totals[:, 1],
            "is_upper": is_shared[nodes],
            "has_upper_parent": is_shared[parents],
        }
    )


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the partial aggregates of shared nodes and set their children's parent_conv_id to the global minimum.

    The join key includes the shard to avoid skew: otherwise all of the root's children would land in one task.
    """
    shared_partials = partial_nodes.filter("is_upper")
    local_nodes = partial_nodes.filter("NOT is_upper")
    shared_nodes = shared_partials.groupBy(
        "node_id", "parent_id", "depth", "size", "has_upper_parent"
    ).agg(
        F.min("shard").alias("shard"),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
    )
    parents = shared_partials.selectExpr(
        "shard",
        "node_id AS parent_id",
        "min(conv_id) OVER (PARTITION BY node_id) AS parent_conv_id",
    ).distinct()
    children = (
        local_nodes.filter("has_upper_parent")
        .select(shared_nodes.columns)
        .union(shared_nodes)
    )
    updated_children = children.join(
        parents.hint("shuffle_hash"), ["shard", "parent_id"], "left"
    )
    columns = [
        "node_id",
        "parent_id",
        "depth",
        "conv_id",
        "parent_conv_id",
        "size",
        *TOTAL_COLUMNS,
    ]
    return (
        local_nodes.filter("NOT has_upper_parent")
        .select(columns)
        .union(updated_children.select(columns))
    )


def _build_partial_nodes(
    segments: DataFrame, shard_turns: int, scratch: ScratchStorage
) -> DataFrame:
    """Build the nodes of every shard. Each segment must already have the subtree totals below its last node."""
    shards = _shards(segments, shard_turns, scratch).repartition(
        get_shuffle_partitions(segments.sparkSession), "shard"
    )
    return shards.groupBy("shard").applyInArrow(_build_shard_nodes, SHARD_SCHEMA)


def _with_subtree_totals(
    segments: DataFrame, shard_turns: int, scratch: ScratchStorage
) -> DataFrame:
    """Add to each full segment its conversation's contribution to the subtree totals below its boundary node.

    Totals for segments with the same root are attributed to that root's minimum conv_id. Summing over the later
    segments of all conversations through a boundary node then counts each of its descendants exactly once.
    """
    later_nodes = _merge_partial_nodes(
        scratch.stage(
            _build_partial_nodes(segments.filter("leg > 0"), shard_turns, scratch),
            "later-nodes",
        )
    )
    roots = later_nodes.filter("parent_id IS NULL")
    root_totals = roots.selectExpr(
        "conv_id", f"depth DIV {LEG_TURNS} - 1 AS leg", *SUBTREE_TOTAL_COLUMNS
    )
    is_full = F.size("sizes") == LEG_TURNS
    join_keys = ["conv_id", "leg"]
    full_segments = segments.filter(is_full).drop(*SUBTREE_TOTAL_COLUMNS)
    reverse_window = Window.partitionBy("conv_id").orderBy(F.desc("leg"))
    contributions = (
        full_segments.select(join_keys).join(root_totals, join_keys, "left").fillna(0)
    )
    subtree_totals = contributions.withColumns(
        {name: F.sum(name).over(reverse_window) for name in SUBTREE_TOTAL_COLUMNS}
    )
    return segments.filter(~is_full).unionByName(
        full_segments.join(scratch.stage(subtree_totals, "totals-below"), join_keys)
    )


def _merge_boundary_nodes(nodes: DataFrame) -> DataFrame:
    """Merge each full segment's last node with the next segment's root, which supplies n_ends and n_children."""
    is_boundary = F.expr(f"depth > 0 AND depth % {LEG_TURNS} = 0")
    segment_roots = nodes.filter(is_boundary & F.isnull("parent_id")).select(
        "node_id", "n_ends", "n_children"
    )
    segment_ends = nodes.filter(is_boundary & F.isnotnull("parent_id")).drop(
        "n_ends", "n_children"
    )
    return nodes.filter(~is_boundary).unionByName(
        segment_ends.join(segment_roots, "node_id")
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    shard_turns: int = 65_536,
) -> PrefixTrie:
    """Build a trie from `turns` (conv_id, turn, role, text). Pass `conversations` to include conv_ids with no turns.

    Turns are compared by role and text. `size` is an expression over those columns and defaults to the text length in
    code points. Text is never shuffled, regardless of length. A task holds `shard_turns` turns plus one segment at a
    time, at a few hundred bytes per turn; this setting does not affect results. Duplicate conversations are aggregated
    before sorting, and a very long conversation streams only one digest per segment through a single task.

    A null role or text is treated as empty, a null turn sorts first, and rows with a null conv_id are dropped.
    Duplicate rows count as separate turns, and ties on turn number are broken by digest. Other columns are ignored.
    If there are no conversations, the trie has no nodes, not even a root.
    """
    if shard_turns < 1:
        raise InvalidSettings("a shard must hold a turn or more")
    spark = turns.sparkSession
    coalesced_columns = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turns = turns.select(
        F.col("conv_id").cast("long"), "turn", *coalesced_columns
    ).filter("conv_id IS NOT NULL")
    size = F.coalesce(
        (F.length("text") if size is None else size).cast("long"), F.lit(0)
    )
    turns = turns.withColumns(
        {
            "digest": _digest(F.expr("octet_length(role) || ':' || role || text")),
            "size": size,
        }
    )
    with scratch_tables(spark, "prefix-trie") as scratch:
        segments = _split_into_segments(turns, conversations, scratch)
        segments_with_totals = segments.withColumns(
            dict.fromkeys(SUBTREE_TOTAL_COLUMNS, F.lit(0).cast("long"))
        )
        if has_boundary_nodes := not segments.filter("leg > 0").isEmpty():
            segments_with_totals = _with_subtree_totals(
                segments_with_totals, shard_turns, scratch
            )
        nodes = _merge_partial_nodes(
            stage(
                _build_partial_nodes(segments_with_totals, shard_turns, scratch),
                "trie-nodes",
            )
        )
    return PrefixTrie(
        _merge_boundary_nodes(nodes) if has_boundary_nodes else nodes,
        _find_terminal_nodes(segments),
        turns,
    )
