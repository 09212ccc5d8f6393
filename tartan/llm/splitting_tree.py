"""Allocation of exact block quotas to shards with a tree of multivariate hypergeometric draws, in SQL expressions.

Per-shard counts have the same distribution as if all blocks were shuffled globally and then partitioned. Only counts
are sampled, so the cost is proportional to shards times sources and no global sort is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tartan.llm.corpus import let, get_shuffle_partitions

# Outcomes more than this many standard deviations from the mean have negligible probability in double precision.
TAIL_DEVIATIONS = 9
LEVELS_PER_SHUFFLE = 3
# Each draw copies the accumulated counts, so sources are sampled in bundles of this size.
BUNDLE_SOURCES = 128


def _named_struct(**fields: Column) -> Column:
    return F.named_struct(
        *(arg for name, value in fields.items() for arg in (F.lit(name), value))
    )


def _gumbel_noise(*key: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(*key), 12) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of the `successes` in `population` appear in `draws` without replacement, seeded by `key`.

    Log weights are accumulated from the probability ratio of consecutive outcomes, and the Gumbel-max trick selects
    the result. This avoids both factorials and a normalising constant.
    """
    p = successes / population
    mean = draws * p
    radius = TAIL_DEVIATIONS * (F.sqrt(draws * p * (1 - p)) + 2)
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - radius)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + radius))

    def update_argmax(acc: Column, k: Column) -> Column:
        ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        candidate = _named_struct(
            score=acc["log_weight"] + _gumbel_noise(key, k), outcome=k
        )
        return _named_struct(
            log_weight=acc["log_weight"] + F.log(ratio),
            best=F.greatest(acc["best"], candidate),
        )

    initial = _named_struct(
        log_weight=F.lit(0.0),
        best=_named_struct(score=F.lit(float("-inf")), outcome=lower_bound),
    )
    return F.aggregate(F.sequence(lower_bound, upper_bound), initial, update_argmax)[
        "best"
    ]["outcome"]


def _sample_multivariate_hypergeometric(
    categories: Column, draws: Column, key: Column
) -> Column:
    """Sample the block count of each category (source_rank, n_blocks) in `draws`, with one conditional draw each."""

    def sample_category(acc: Column, category: Column) -> Column:
        return let(
            sample_hypergeometric(
                acc["population"],
                category["n_blocks"],
                acc["draws"],
                F.xxhash64(key, category["source_rank"]),
            ),
            lambda n_drawn: _named_struct(
                population=acc["population"] - category["n_blocks"],
                draws=acc["draws"] - n_drawn,
                counts=F.array_append(acc["counts"], n_drawn),
            ),
        )

    initial = _named_struct(
        population=_total_blocks(categories),
        draws=draws,
        counts=F.array().cast("array<bigint>"),
    )
    return F.aggregate(categories, initial, sample_category)["counts"]


def _total_blocks(categories: Column) -> Column:
    return F.aggregate(
        categories,
        F.lit(0).cast("long"),
        lambda acc, category: acc + category["n_blocks"],
    )


def _sample_left_counts(seed: int) -> Column:
    """Sample the per-source block counts of a node's left child, first across `bundles` and then within each."""
    key = F.xxhash64(F.lit(seed), "shard", "n_shards")
    draws = F.expr("total * (n_shards DIV 2) DIV n_shards")
    totals = F.transform(
        "bundles",
        lambda bundle: _named_struct(
            source_rank=-1 - bundle[0]["source_rank"], n_blocks=_total_blocks(bundle)
        ),
    )
    return F.flatten(
        F.zip_with(
            "bundles",
            _sample_multivariate_hypergeometric(totals, draws, key),
            lambda bundle, n: _sample_multivariate_hypergeometric(bundle, n, key),
        )
    )


SOURCE_BUNDLES_SQL = f"""transform(
    filter(quotas, (q, i) -> i % {BUNDLE_SOURCES} = 0),
    (q, i) -> slice(quotas, 1 + i * {BUNDLE_SOURCES}, {BUNDLE_SOURCES})
)"""
SPLIT_NODE_SQL = """inline(array(
    named_struct('shard', shard, 'n_shards', n_shards DIV 2, 'quotas', zip_with(quotas, left_counts, (q, n) ->
        named_struct('source_rank', q.source_rank, 'first_slot', q.first_slot, 'n_blocks', n))),
    named_struct('shard', shard + n_shards DIV 2, 'n_shards', n_shards - n_shards DIV 2, 'quotas',
        zip_with(quotas, left_counts, (q, n) ->
        named_struct('source_rank', q.source_rank, 'first_slot', q.first_slot + n, 'n_blocks', q.n_blocks - n)))
))"""


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Distribute each source's `n_blocks` across shards so that shard totals differ by at most one block.

    `quotas` has one row per `source_rank` and must fit in a single array. Returns shard, source_rank, first_slot and
    n_blocks. A source's slot ranges are disjoint and together cover [0, quota).
    """
    quota = F.struct(
        "source_rank", F.lit(0).cast("long").alias("first_slot"), "n_blocks"
    )
    nodes = quotas.agg(F.sort_array(F.collect_list(quota)).alias("quotas")).withColumns(
        {"shard": F.lit(0).cast("long"), "n_shards": F.lit(n_shards).cast("long")}
    )
    left_counts = _sample_left_counts(seed)
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.selectExpr(
            "shard",
            "n_shards",
            "filter(quotas, q -> q.n_blocks > 0) AS quotas",
            "aggregate(quotas, 0L, (total, q) -> total + q.n_blocks) AS total",
        )
        nodes = nodes.withColumn("bundles", F.expr(SOURCE_BUNDLES_SQL)).withColumn(
            "left_counts", left_counts
        )
        nodes = nodes.selectExpr(SPLIT_NODE_SQL).filter("n_shards > 0")
        if level % LEVELS_PER_SHUFFLE == 2:
            nodes = nodes.repartition(
                min(1 << level, get_shuffle_partitions(quotas.sparkSession))
            )
    return nodes.select("shard", F.inline("quotas")).filter("n_blocks > 0")
