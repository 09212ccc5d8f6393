"""Exact Jaccard similarity self-join and near-duplicate clustering of documents, using parity sketches.

1. *Prefilter.* A document with too many unique segments cannot match any other and is pruned. This removes most.
2. *Pigeonhole join.* The remaining distinct texts are joined on their rarest segments. Texts that share a segment form
   a bucket, and buckets with the same most central text, the *pivot*, are merged into a *cell*.
3. *Hamming filter.* Cells are split into tiles of bounded size, and each tile's pairs are pruned by their bit sketches.
4. *Verify.* The remaining candidate pairs are checked against their exact shingle sets.

No step produces false negatives. For clustering, each text is first compared with two pivots, and texts assigned to
the same pivot are never compared with each other, so a large cluster costs one or two comparisons per member. Clusters
are then merged in passes that verify only each text's nearest candidates, until none remain. Bloom filters on ids keep
the texts pruned by the prefilter out of every shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tartan.llm.bloom import BloomFilter
from tartan.llm.components import connected_components, relabel
from tartan.llm.corpus import (
    ScratchStorage,
    one_row_per_key,
    row_key,
    scratch_tables,
    unique_column_name,
    spread_join,
    select_keyed_texts,
)
from tartan.llm.parity_sketch import SimilaritySettings, bit_sketch, hamming_distances
from tartan.llm.text import text_bytes
from tartan.storage import stage

# Approximate row and sketch-size limits for one side of a tile. The stricter limit applies.
TILE_ROWS, TILE_BYTES = 512, 4 << 20
# Candidates verified per text in the first merge pass. Each later pass multiplies the limit by this value.
MAX_PARTNERS = 8
CELL_KEY_COLUMNS = ["pivot", "band"]
PAIRS_SCHEMA = "nodes array<bigint>, labels array<bigint>, distance bigint"
BAND_SKETCH_TYPE = pa.struct(
    {
        "band": pa.int32(),
        "segments": pa.list_(pa.int64()),
        "spare": pa.int64(),
        "bits": pa.binary(),
    }
)
SKETCHES_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "bands": pa.list_(BAND_SKETCH_TYPE)}
)


def _compute_sketches(similarity: SimilaritySettings, whole: bool) -> Column:
    """Compute the shingle count of `text` and, per band, its segments and `spare` count beyond the required k + 1.

    If `whole` is true, include all segments and the bit sketch. Otherwise include only the leading segments.
    """

    def sketch_band(hashes: np.ndarray, band: int) -> tuple:
        required = similarity.most_differences(len(hashes)) + 1
        segments = (
            similarity.segments(hashes, band, required)
            if whole
            else similarity.leading_segments(hashes, band)
        )
        return (
            band,
            segments,
            len(segments) - required,
            bit_sketch(hashes, band) if whole else None,
        )

    def sketch_texts(texts: pa.Array) -> pa.Array:
        hash_sets = similarity.hashed_sets(texts)
        sketches = [
            (
                len(hashes),
                [sketch_band(hashes, band) for band in similarity.bands(len(hashes))],
            )
            for hashes in hash_sets
        ]
        return pa.array(sketches, SKETCHES_TYPE)

    return F.arrow_udf(sketch_texts, from_arrow_type(SKETCHES_TYPE))("text").alias(
        "sketches"
    )


def _filter_candidates(rows: DataFrame) -> DataFrame:
    """Keep rows whose number of shared leading segments exceeds `spare` in at least one band."""
    bands = rows.select("node", F.inline("bands"))
    node_band_key = F.col("node") * 64 + F.col("band")
    segments = bands.select(
        node_band_key.alias("owner"), F.explode("segments").alias("segment")
    )
    segment_counts = segments.groupBy("segment").agg(
        F.min("owner").alias("owner"), F.count("*").alias("n_holders")
    )
    unique_counts = segment_counts.where("n_holders = 1").groupBy("owner").count()
    band_sizes = bands.select(
        "node",
        node_band_key.alias("owner"),
        F.size("segments").alias("n_segments"),
        "spare",
    )
    candidates = band_sizes.join(unique_counts, "owner", "left").where(
        "n_segments - coalesce(count, 0) > spare"
    )
    return rows.drop("bands").join(candidates, "node", "left_semi")


def _assign_cells(sketches: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Return each node's cells and the `reach` of their pivots. Any two matching texts share at least one cell.

    Each text drops its `spare` most frequent segments to avoid joining on boilerplate. All texts use the same order,
    so matching texts still share a segment. A text's `reach` is the total frequency of its retained segments, and its
    `votes` for a cell is the number of those segments that map to the cell.
    """
    segments = sketches.select(
        "node", "band", "spare", F.explode("segments").alias("segment")
    )
    shared_counts = scratch.stage(
        segments.groupBy("segment").count().where("count > 1"), "shared-segments"
    )
    by_text = spread_join(
        segments, shared_counts, ["segment"], counts=shared_counts
    ).groupBy("node", "band", "spare")
    rarest = by_text.agg(
        F.sort_array(F.collect_list(F.struct("count", "segment"))).alias("kept")
    ).selectExpr(
        "node", "band", "slice(kept, 1, int(greatest(size(kept) - spare, 0))) AS kept"
    )
    scored = rarest.withColumn(
        "reach", F.expr("aggregate(kept, 0L, (total, one) -> total + one.count)")
    )
    keys = scratch.stage(
        scored.select(
            "node", "band", "reach", F.explode("kept.segment").alias("segment")
        ),
        "keys",
    )
    buckets = keys.groupBy("segment").agg(
        F.max(F.struct("reach", "node")).alias("top"), F.count("*").alias("count")
    )
    buckets = scratch.stage(buckets.where("count > 1"), "buckets")
    members = spread_join(keys.drop("reach"), buckets, ["segment"], counts=buckets)
    votes = F.count("*").alias("votes")
    return members.groupBy(
        "node", "band", F.col("top.node").alias("pivot"), "top.reach"
    ).agg(votes)


def _find_unresolved_cells(members: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Return multi-label cells with their member `count`, most frequent label (`main`) and estimated pairs (`work`)."""
    label_counts = (
        members.groupBy(*CELL_KEY_COLUMNS, "label").count().groupBy(*CELL_KEY_COLUMNS)
    )
    cells = label_counts.agg(
        F.max(F.struct("count", "label")).alias("main"), F.sum("count").alias("count")
    )
    estimated_pairs = F.expr("(pow(count, 2) - pow(main.count, 2)) / 2")
    return scratch.stage(
        cells.where("main.count < count").withColumn("work", estimated_pairs),
        "open-cells",
    )


def _merge_hot_cells(
    members: DataFrame, hot_cells: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Merge `hot_cells` that share a leader pivot when doing so reduces the number of pairs to compare.

    Texts generated from one template share hundreds of cells and would otherwise be compared again in each.
    """
    hot_members = scratch.stage(
        spread_join(members, hot_cells.select(*CELL_KEY_COLUMNS), CELL_KEY_COLUMNS),
        "crowded-members",
    )
    top_pivots = hot_members.groupBy("node", "band").agg(
        F.max(F.struct("reach", "pivot")).alias("top")
    )
    leaders = (
        hot_members.join(top_pivots, ["node", "band"])
        .groupBy(*CELL_KEY_COLUMNS)
        .agg(F.max("top")["pivot"].alias("leader"))
    )
    leaders = scratch.stage(leaders.join(hot_cells, CELL_KEY_COLUMNS), "leaders")
    with_leader = spread_join(
        hot_members,
        leaders.select(*CELL_KEY_COLUMNS, "leader"),
        CELL_KEY_COLUMNS,
        counts=hot_cells,
    )
    merged_cells = _find_unresolved_cells(
        with_leader.selectExpr("leader AS pivot", "band", "node", "label").distinct(),
        scratch,
    )
    unmerged_costs = leaders.groupBy(F.col("leader").alias("pivot"), "band").agg(
        F.sum("work").alias("work_apart")
    )
    merge_targets = (
        merged_cells.join(unmerged_costs, CELL_KEY_COLUMNS)
        .where("work < work_apart")
        .selectExpr("pivot AS leader", "band")
    )
    reassigned = spread_join(
        members,
        leaders.join(merge_targets, ["leader", "band"]).select(
            *CELL_KEY_COLUMNS, "leader"
        ),
        CELL_KEY_COLUMNS,
        how="left",
    )
    # Node ids are non-negative, so a merged cell's negative key cannot collide with an existing cell's key.
    return reassigned.selectExpr(
        "coalesce(-1 - leader, pivot) AS pivot", "band", "node", "label"
    ).distinct()


def _assign_tiles(
    members: DataFrame, sketches: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Assign each cell's labelled members and their sketches to tiles that cover all pairs with different labels.

    Members are hash-partitioned into blocks, and a tile is a pair of blocks. Members with the cell's most frequent
    label get dedicated blocks, which are never paired with each other.
    """
    cells = _find_unresolved_cells(members, scratch)
    if not (hot_cells := cells.where(F.col("work") > TILE_ROWS**2 / 2)).isEmpty():
        members = scratch.stage(
            _merge_hot_cells(members, hot_cells, scratch), "merged-members"
        )
        cells = _find_unresolved_cells(members, scratch)
    rows = spread_join(
        members.drop("reach", "votes"),
        cells.drop("work"),
        CELL_KEY_COLUMNS,
        counts=cells,
    )
    rows = rows.join(
        sketches.select("node", "band", "n_shingles", "bits"), ["node", "band"]
    )
    block_rows = F.greatest(
        F.lit(1), F.least(F.lit(TILE_ROWS), TILE_BYTES / F.length("bits"))
    )
    n_main, n_other = (
        F.ceil(F.expr(count) / block_rows)
        for count in ("main.count", "count - main.count")
    )
    is_main = F.col("label") == F.col("main.label")
    node_hash = F.xxhash64("node")
    block = F.when(is_main, n_other + F.pmod(node_hash, n_main)).otherwise(
        F.pmod(node_hash, n_other)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_main, n_other).otherwise(n_other + n_main) - 1
    )
    return rows.withColumns(
        {"block": block, "partner": F.explode(partner_blocks)}
    ).drop("main", "count")


@dataclass(frozen=True)
class _Candidates:
    """Staged tables from candidate generation.

    `rows` covers all input rows, `classes` holds the exact-duplicate classes that passed the prefilter, `sketches`
    holds their sketches, and `members` holds their cell assignments.
    """

    similarity: SimilaritySettings
    scratch: ScratchStorage
    rows: DataFrame
    classes: DataFrame
    sketches: DataFrame
    members: DataFrame

    @classmethod
    def find(
        cls,
        documents: DataFrame,
        similarity: SimilaritySettings,
        scratch: ScratchStorage,
    ) -> "_Candidates":
        texts = select_keyed_texts(documents)
        node = F.monotonically_increasing_id().alias("node")
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        rows = texts.select(
            "row_key", digest, _compute_sketches(similarity, whole=False)
        )
        rows = scratch.stage(
            rows.select(node, "row_key", "digest", "sketches.*"), "rows"
        )

        first = F.min(
            F.struct(
                F.col("row_key.doc_id").isNull().alias("nameless"), "row_key", "node"
            )
        ).alias("first")
        classes = scratch.stage(
            _filter_candidates(rows)
            .groupBy("digest")
            .agg(first, F.count("*").alias("count")),
            "passed",
        )
        candidate_texts = BloomFilter(
            classes.select("first.row_key.doc_id"), "doc_id"
        ).possible(texts)
        classes = one_row_per_key(
            candidate_texts,
            classes.select("*", "first.row_key", "first.node"),
            "row_key",
        )
        classes = scratch.stage(classes.drop("row_key", "doc_id"), "classes")

        sketches = classes.select(
            "node", _compute_sketches(similarity, whole=True)
        ).select("node", "sketches.*")
        sketches = scratch.stage(
            sketches.select("node", "n_shingles", F.inline_outer("bands")), "sketches"
        )
        members = scratch.stage(_assign_cells(sketches, scratch), "members")
        return cls(similarity, scratch, rows.drop("bands"), classes, sketches, members)

    def close_pairs(
        self, labelled_members: DataFrame, top_k: int | None = None
    ) -> DataFrame:
        """Return pairs of `nodes` with different `labels` that share a cell and pass the Hamming filter.

        If `top_k` is set, keep at most that many pairs per second node, with a `rank` by ascending distance.
        """
        similarity = self.similarity

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node").combine_chunks()
            nodes, labels, sizes, blocks, partner_blocks = (
                tile[name].to_numpy()
                for name in ("node", "label", "n_shingles", "block", "partner")
            )
            bits = (
                text_bytes(tile["bits"].chunk(0))[0]
                .view(np.uint64)
                .reshape(len(tile), -1)
            )
            pairs, pair_distances = [], []
            for row in range(1, len(tile)):
                candidates = np.flatnonzero(
                    (blocks[:row] == partner_blocks[row])
                    & (labels[:row] != labels[row])
                )
                distances = hamming_distances(bits[row], bits[candidates])
                nearest = np.flatnonzero(
                    similarity.may_link(distances, sizes[row] + sizes[candidates])
                )
                nearest = nearest[np.argsort(distances[nearest], kind="stable")[:top_k]]
                pairs += [
                    [candidate, row] for candidate in candidates[nearest].tolist()
                ]
                pair_distances += distances[nearest].tolist()
            columns = [
                pa.array([values[pair] for pair in pairs], pa.list_(pa.int64()))
                for values in (nodes, labels)
            ]
            return pa.table(
                [*columns, pa.array(pair_distances, pa.int64())],
                names=["nodes", "labels", "distance"],
            )

        tiles = _assign_tiles(labelled_members, self.sketches, self.scratch)
        tiles = tiles.withColumn(
            "tile", F.sort_array(F.array("block", "partner"))
        ).groupBy(*CELL_KEY_COLUMNS, "tile")
        tile_pairs = tiles.applyInArrow(compare_tile, PAIRS_SCHEMA)
        pairs = tile_pairs.groupBy("nodes", "labels").agg(
            F.min("distance").alias("distance")
        )
        if top_k is None:
            return pairs
        rank = F.expr(
            "row_number() OVER (PARTITION BY nodes[1] ORDER BY distance, nodes[0])"
        )
        return pairs.withColumn("rank", rank).where(F.col("rank") <= top_k)

    def links_among(self, pairs: DataFrame) -> DataFrame:
        """Return the `pairs` whose `nodes` meet the similarity threshold, with their exact `jaccard` index."""
        similarity = self.similarity

        def count_overlap(left: set, right: set) -> list[int]:
            n_common = len(left & right)
            return [n_common, len(left) + len(right) - n_common]

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Pairs are sorted by their second node, so its shingle set is always among the three most recently used.
            shingles = lru_cache(maxsize=3)(similarity.shingles)
            for batch in batches:
                n_common, n_union = np.array(
                    [
                        count_overlap(*map(shingles, texts.as_py()))
                        for texts in batch["texts"]
                    ]
                ).T
                scored = batch.drop_columns("texts").append_column(
                    "jaccard", pa.array(n_common / n_union)
                )
                yield scored.filter(100 * n_common >= similarity.percent * n_union)

        pairs = self.scratch.stage(pairs, "pairs")
        endpoints = spread_join(
            pairs.withColumn("node", F.explode("nodes")),
            self.classes.select("node", "text"),
            ["node"],
        )
        pair_texts = endpoints.groupBy(pairs.columns).agg(
            F.collect_list(F.col("text").cast("binary")).alias("texts")
        )
        pair_texts = pair_texts.sortWithinPartitions(F.col("nodes")[1])
        return pair_texts.mapInArrow(
            verify_pairs, pairs.withColumn("jaccard", F.lit(None).cast("double")).schema
        )


def _stars(candidates: _Candidates) -> DataFrame:
    """Set each class's `label` to a pivot that it matches, falling back to its own node id.

    The most central pivot is preferred, which keeps a large cluster under one label. That pivot may belong to another
    cluster with the same boilerplate, so the pivot with the most votes in the text's highest band is also checked.
    """
    sort_keys = (
        F.struct("reach", "pivot"),
        F.struct("band", "votes", "reach", "pivot"),
    )
    choices = F.array_distinct(
        F.array(*(F.max(sort_key)["pivot"] for sort_key in sort_keys))
    ).alias("choices")
    pivots = (
        candidates.members.groupBy("node")
        .agg(choices)
        .selectExpr("node", "posexplode(choices) AS (choice, pivot)")
    )
    links = candidates.links_among(
        pivots.where("node != pivot").selectExpr(
            "array(node, pivot) AS nodes", "choice"
        )
    )
    labels = links.groupBy(F.expr("nodes[0] AS node")).agg(
        F.expr("min_by(nodes[1], choice) AS label")
    )
    labelled = candidates.classes.drop("text").join(labels, "node", "left")
    return candidates.scratch.stage(
        labelled.withColumn("label", F.coalesce("label", "node")), "stars"
    )


def _merge_linked_classes(candidates: _Candidates, classes: DataFrame) -> DataFrame:
    """Relabel `classes` so that each connected component has a single label.

    One match is enough to merge two clusters, so each pass verifies only the top k pairs per text. Iteration stops
    when no text reaches that limit, which means that every remaining candidate pair has been verified.
    """
    scratch, top_k = candidates.scratch, MAX_PARTNERS
    while True:
        # Materialise the join: members of hot cells are read many times, and each read would recompute it.
        labelled = scratch.stage(
            candidates.members.join(classes.select("node", "label"), "node"),
            "labelled-members",
        )
        pairs = scratch.stage(candidates.close_pairs(labelled, top_k), "close-pairs")
        if pairs.isEmpty():
            return classes
        edges = candidates.links_among(pairs).selectExpr(
            "labels[0] AS a", "labels[1] AS b"
        )
        classes = scratch.stage(
            relabel(classes, connected_components(edges, scratch)), "labelled"
        )
        if pairs.where(F.col("rank") == top_k).isEmpty():
            return classes
        top_k *= MAX_PARTNERS


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per input row: doc_id, n_shingles, component_id, component_size, is_first and row_key.
    component_id is the smallest doc_id in the component, and is_first marks that single row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields one shingle
    of all its words. A null or blank text has no shingles and matches nothing. Repeated rows are treated like any
    other duplicates. Null ids sort last, so component_id is null only if the component has no other id.

    Each task holds the shingles of its longest text in memory. Other columns are ignored, and empty input gives empty
    output.
    """
    with scratch_tables(documents.sparkSession, "jaccard-join") as scratch:
        candidates = _Candidates.find(documents, similarity, scratch)
        classes = _merge_linked_classes(candidates, _stars(candidates))
        groups = classes.groupBy("label").agg(
            F.min("first").alias("leader"),
            F.sum("count").alias("size"),
            F.count("*").alias("count"),
        )
        groups = scratch.stage(groups, "groups")
        class_groups = spread_join(
            classes.select("digest", "label"), groups, ["label"], counts=groups
        )
        rows = spread_join(
            candidates.rows, class_groups, ["digest"], counts=classes, how="left"
        ).selectExpr(
            "row_key.doc_id",
            "n_shingles",
            "IF(leader IS NULL, row_key.doc_id, leader.row_key.doc_id) AS component_id",
            "coalesce(size, 1) AS component_size",
            "coalesce(leader.node = node, true) AS is_first",
            "row_key",
        )
        return stage(rows, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the first row of each group from `near_duplicate_groups`, preserving all columns.

    Only rows whose id may belong to a duplicate are shuffled. A Bloom filter lets the rest bypass the shuffle.
    """
    key = unique_column_name(documents, "key")
    groups = near_duplicate_groups(documents, similarity)
    duplicate_filter = BloomFilter(
        groups.where("NOT is_first").select(F.col("doc_id").alias(key)), key
    )
    keyed_docs = documents.withColumn(key, F.col("doc_id").cast("long"))
    first_keys = (
        groups.where("is_first").select(F.col("row_key").alias(key)).hint("merge")
    )
    deduplicated = one_row_per_key(
        duplicate_filter.possible(keyed_docs).withColumn(key, row_key()),
        first_keys,
        key,
        "left_semi",
    )
    return duplicate_filter.absent(keyed_docs).drop(key).union(deduplicated.drop(key))


def find_similar_pairs(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and each row's membership in an exact-duplicate class.

    Pairs are (doc_id, other_id, jaccard), using the smallest id of each class. Membership is (doc_id, class_id,
    n_links), where n_links counts the other rows that a row matches, including its exact duplicates. A cluster of n
    near duplicates has up to n(n - 1)/2 pairs; `near_duplicate_groups` avoids listing them and documents edge cases.
    """
    with scratch_tables(documents.sparkSession, "jaccard-join") as scratch:
        candidates = _Candidates.find(documents, similarity, scratch)
        links = candidates.links_among(
            candidates.close_pairs(
                candidates.members.withColumn("label", F.col("node"))
            ).select("nodes")
        )
        endpoints = scratch.stage(links.withColumn("node", F.explode("nodes")), "ends")
        classes = candidates.classes.selectExpr(
            "node", "digest", "first.row_key.doc_id AS class_id", "count AS size"
        )
        class_pair = F.sort_array(
            F.collect_list(F.struct("class_id", "node", "size"))
        ).alias("ends")
        links = scratch.stage(
            spread_join(endpoints, classes, ["node"])
            .groupBy("nodes", "jaccard")
            .agg(class_pair),
            "links",
        )

        neighbours = links.selectExpr(
            "stack(2, ends[0].node, ends[1].size, ends[1].node, ends[0].size) AS (node, size)"
        )
        classes = classes.join(
            neighbours.groupBy("node").agg(F.sum("size").alias("n_others")),
            "node",
            "left",
        )
        membership = spread_join(
            candidates.rows,
            classes.drop("node"),
            ["digest"],
            counts=candidates.classes,
            how="left",
        ).selectExpr(
            "row_key.doc_id",
            "coalesce(class_id, row_key.doc_id) AS class_id",
            "coalesce(size - 1, 0) + coalesce(n_others, 0) AS n_links",
        )
        doc_pairs = links.selectExpr(
            "ends[0].class_id AS doc_id", "ends[1].class_id AS other_id", "jaccard"
        )
        return stage(doc_pairs, "links"), stage(membership, "membership")
