"""Mix corpus sources according to target weights and produce shuffled shards of equal size.

Each source is treated as a stream of words: its documents in a seeded order, repeated until its target is reached.
The stream is split into blocks, a splitting tree allocates each source's blocks to shards, and documents are shuffled
within each shard. Documents are never split: each is assigned to the block that contains its midpoint.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tartan.errors import InvalidSettings
from tartan.llm.corpus import (
    has_skewed_doc_id,
    row_key,
    unique_column_name,
    spread_join,
    text_or_empty,
)
from tartan.llm.splitting_tree import split_quotas
from tartan.storage import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The sources table is broadcast (without source names), and each splitting tree node stores one count per source.
MAX_SOURCES = 50_000
MIN_SHARDS, MAX_PARTITIONS = 8, 100_000
# A prime larger than any quota, so modular multiplication by it permutes a source's block numbers.
BLOCK_MULTIPLIER = (1 << 61) - 1


@dataclass(frozen=True)
class MixSettings:
    """Mix settings: target `volume` times the corpus word count, sampling each document at most `max_repeats` times."""

    volume: float = 1.0
    max_repeats: int = 3
    block_words: int = 2048
    shard_words: int = 1 << 20
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.volume < math.inf
            and min(self.max_repeats, self.block_words, self.shard_words) >= 1
        ):
            raise InvalidSettings(
                "the volume must be finite and not negative, and repeats and sizes at least 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. `sources` has each source's size and target, and `placements` has one row per sampled copy."""

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    placements: DataFrame
    n_shards: int

    def usage(self) -> DataFrame:
        """Return per input row: doc_id, size, source_size, target, taken (words, including repeats), source, shards."""
        shards_by_row = self.placements.groupBy("row").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        shards = F.coalesce("shards", F.array().cast("array<bigint>"))
        usage_df = _with_sources(self.sizes, self.sources).join(
            shards_by_row, "row", "left"
        )
        sampled_words = (F.col("size") * F.size(shards)).alias("taken")
        return usage_df.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            shards.alias("shards"),
        )

    def mixed_documents(self) -> DataFrame:
        """Return each input row once per sampled copy, ordered by shard and shuffled within each shard.

        Partition k holds shard k. With more than `MAX_PARTITIONS` shards, a partition may hold several, in order.
        """
        key_col, shard_col, sort_col = (
            unique_column_name(self.documents, base_name)
            for base_name in ("key", "shard", "turn")
        )
        deduplicated = self.documents.withColumn(key_col, _mix_key()).dropDuplicates(
            [key_col]
        )
        copies = self.placements.select("key", "shard", "turn").toDF(
            key_col, shard_col, sort_col
        )
        if has_skewed_doc_id(self.sizes.select("key.doc_id")):
            sampled = spread_join(
                copies,
                deduplicated,
                [key_col],
                counts=self.sizes.groupBy(F.col("key").alias(key_col)).count(),
            )
        else:
            sampled = deduplicated.join(copies, key_col)
        n_partitions = min(self.n_shards, MAX_PARTITIONS)
        partitioned = sampled.repartitionById(
            n_partitions,
            F.expr(f"int({shard_col} * {n_partitions} DIV {self.n_shards})"),
        )
        return partitioned.sortWithinPartitions(shard_col, sort_col).drop(
            key_col, shard_col, sort_col
        )


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Build a `mix_sources` weight expression from weights by source name. Unlisted sources are excluded."""
    map_args = [
        F.lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]
    lookup = F.create_map(*map_args).cast("map<string, double>")
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        F.try_element_at(lookup, "source")
    )


def _source_key() -> Column:
    return F.coalesce(F.md5(F.col("source").cast("string")), F.lit(""))


def _mix_key() -> Column:
    key = row_key().withField("source_key", _source_key())
    return key.cast("struct<doc_id: bigint, version: bigint, source_key: string>")


def _with_sources(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    keyed = sizes.withColumn("source_key", F.col("key.source_key"))
    return keyed.join(F.broadcast(sources.drop("source")), "source_key")


def _compute_source_targets(
    totals: DataFrame, weight: Column, n_words: float, settings: MixSettings
) -> DataFrame:
    """Allocate `n_words` by weight, capping each source and redistributing the excess (water-filling).

    Sources reach their caps in order of cap-to-weight ratio. For each source, assuming all earlier ones are capped
    gives a lower bound on the words per unit of weight. One of these bounds is tight, so their maximum is exact.
    """
    cap_ratio_window = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source_rank"
    )
    preceding_caps = F.sum("cap").over(cap_ratio_window) - F.col("cap")
    remaining_weight = (
        F.sum("weight").over(Window.partitionBy())
        - F.sum("weight").over(cap_ratio_window)
        + F.col("weight")
    )
    words_per_weight = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    return (
        totals.withColumn(
            "source_rank",
            F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1,
        )
        .withColumn(
            "weight", F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
        )
        .withColumn("cap", F.col("source_size") * settings.max_repeats)
        .withColumn(
            "level",
            F.when(F.col("weight") > 0, (n_words - preceding_caps) / remaining_weight),
        )
        .withColumn(
            "target",
            F.least(F.col("cap").cast("double"), words_per_weight * F.col("weight")),
        )
        .withColumns(
            {
                "n_blocks": F.ceil(F.col("target") / settings.block_words),
                "source_key": _source_key(),
            }
        )
        .drop("cap", "level")
    )


def _assign_copies_to_blocks(
    sizes: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row per sampled copy, with its block number in the source's stream.

    The cumulative word count is computed in two steps, within and across hash buckets (`stripe`), so that no task
    processes a whole source. A source with n documents has about sqrt(n) buckets.
    """
    sort_key = F.xxhash64(F.lit(settings.seed), "key")
    bucketed = _with_sources(sizes.filter("size > 0"), sources).withColumns(
        {"order": sort_key, "stripe": F.pmod(sort_key, F.ceil(F.sqrt("n_documents")))}
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source_rank").orderBy("stripe")
    )
    buckets = bucketed.groupBy("source_rank", "stripe").agg(
        F.sum("size").alias("words")
    )
    buckets = buckets.withColumn("stripe_start", cumulative_words - F.col("words"))
    bucket_running_total = F.sum("size").over(
        Window.partitionBy("source_rank", "stripe").orderBy("order", "row")
    )
    position = F.col("epoch") * F.col("source_size") + F.col("middle")
    return (
        bucketed.join(buckets, ["source_rank", "stripe"])
        .withColumn(
            "middle", F.col("stripe_start") + bucket_running_total - F.col("size") / 2
        )
        .withColumn(
            "epoch",
            F.explode(
                F.sequence(F.lit(0), F.floor(F.col("target") / F.col("source_size")))
            ),
        )
        .filter(position < F.col("target"))
        .select(
            "row",
            "key",
            "source_rank",
            position.alias("place"),
            F.floor(position / settings.block_words).alias("block"),
        )
    )


def _assign_blocks_to_shards(sources: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign blocks to shards. The splitting tree gives each shard a slot range; a permutation maps slots to blocks."""
    slots = split_quotas(sources, n_shards, seed).selectExpr(
        "shard",
        "source_rank",
        "explode(sequence(first_slot, first_slot + n_blocks - 1)) AS slot",
    )
    permuted_slot = F.col("slot").cast(
        "decimal(17, 0)"
    ) * BLOCK_MULTIPLIER + F.xxhash64(F.lit(seed), "source_rank")
    return slots.join(
        F.broadcast(sources.select("source_rank", "n_blocks")), "source_rank"
    ).select(
        "source_rank",
        F.pmod(permuted_slot, F.col("n_blocks")).cast("long").alias("block"),
        "shard",
    )


def mix_sources(
    documents: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of `documents` by `source`. The same rows and seed give the same mix, regardless of partitioning.

    `weight` is an expression over source, source_size (word count) and source_rank (0-based, in code point order,
    nulls last). Sources with a null, NaN or non-positive weight are excluded. A source's sampled word count is within
    half a document of its target, and no document is repeated until all documents in its source have been sampled.

    A null source is treated as a separate source. Null text has no words, and text without words is never sampled.
    Rows with null or duplicate ids are treated as ordinary documents. Empty input produces an empty mix.
    Long texts are never split across shards. Other columns pass through `mixed_documents`, regardless of their names.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    sizes = stage(
        documents.select(
            row_id, _mix_key().alias("key"), F.col("source").cast("string"), word_count
        ),
        "mix-sizes",
    )
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    n_sources, corpus_words = totals.agg(F.count("*"), F.sum("source_size")).first()
    if n_sources > MAX_SOURCES:
        raise InvalidSettings(
            f"there are {n_sources} sources; group them into at most {MAX_SOURCES}"
        )
    n_words = float(settings.volume * (corpus_words or 0))
    sources = stage(
        _compute_source_targets(totals, weight, n_words, settings), "mix-sources"
    )

    n_shards = max(MIN_SHARDS, math.ceil(n_words / settings.shard_words))
    block_shards = _assign_blocks_to_shards(sources, n_shards, settings.seed)
    # Force a sort-merge join: this table has one row per block, but Spark would estimate its size from the small
    # sources table and broadcast it.
    placements = _assign_copies_to_blocks(sizes, sources, settings).join(
        block_shards.hint("merge"), ["source_rank", "block"]
    )
    sort_key = F.xxhash64(F.lit(settings.seed), "source_rank", "place").alias("turn")
    return MixPlan(
        documents,
        sizes,
        sources,
        placements.select("row", "key", "source_rank", "block", "shard", sort_key),
        n_shards,
    )
