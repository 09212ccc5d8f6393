"""End-to-end jobs on stored tables. Each writes its results under `output` and returns them as read back from there."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tartan.functions.vectors import constant_array, lookup
from tartan.plans.matrix_jobs import cocluster_matrix
from tartan.plans.releases import release_model
from tartan.plans.segments import segment_map
from tartan.plans.standardized import cocluster_standardized, score_unscaled
from tartan.plans.text_blocks import cocluster_texts, read_cluster_members
from tartan.queries import sql
from tartan.queries.loading import VARIABLES
from tartan.queries.tables import (
    WIDTH,
    read_observations,
    read_table,
    load_catalog_map,
    load_catalog_model,
)
from tartan.storage import resolve_output_folder
from tartan.training.settings import (
    DEFAULT_SEED,
    DEFAULT_SHAPE,
    TOPOLOGICAL_SETTINGS,
    FitSettings,
)


def map_segments_job(
    spark: SparkSession, data_dir: str, output: str | None = None, n_segments: int = 10
) -> DataFrame:
    """Segment the 'main' map and return each observation's unit, segment and squared distance to the segment centroid."""
    observations_df = read_observations(spark, data_dir)
    unit_map = load_catalog_map(spark, data_dir, "main")
    return segment_map(
        observations_df,
        unit_map,
        resolve_output_folder(spark, output, "segments"),
        n_segments,
        WIDTH,
    )


_SQ_DISTANCE_TEMPLATE = (
    "list_sum(list_transform(range(1, 41), lambda c: pow({} - {}, 2)))"
)
MAP_SEGMENTS_SQL = f"""{sql.unit_map_cte("main").replace("WITH", "WITH RECURSIVE", 1)},
segments(n_left, segment_id, n, sums, members) AS (
    SELECT count(*) OVER (), unit_id, max(n), list(total ORDER BY c), [unit_id]
    FROM (SELECT unit_id, c, count(*) AS n, sum(features[c]) AS total FROM placed, range(1, 41) cs(c) GROUP BY ALL)
    GROUP BY unit_id
    UNION ALL
    SELECT n_left - 1, segment_id, IF(segment_id = kept, n + added_n, n),
        IF(segment_id = kept, list_transform(range(1, 41), lambda c: sums[c] + added_sums[c]), sums),
        IF(segment_id = kept, members || added, members)
    FROM segments, (
        SELECT a.segment_id AS kept, b.segment_id AS absorbed, b.n AS added_n, b.sums AS added_sums, b.members AS added,
            a.n * b.n / (a.n + b.n) * {_SQ_DISTANCE_TEMPLATE.format("a.sums[c] / a.n", "b.sums[c] / b.n")} AS cost
        FROM segments a JOIN segments b ON a.segment_id < b.segment_id
        QUALIFY cost <= min(cost) OVER () * (1 + 1e-9) ORDER BY kept, absorbed LIMIT 1)
    WHERE n_left > 10 AND segment_id <> absorbed)
SELECT row_id, unit_id, segment_id, {sql.zero_if_below(_SQ_DISTANCE_TEMPLATE.format("features[c]", "sums[c] / n"), 1e-9)} AS sq_dist
FROM placed JOIN (SELECT segment_id, n, sums, unnest(members) AS unit_id FROM segments WHERE n_left <= 10)
USING (unit_id)"""


def standardized_cocluster_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train 10x4 double k-means on eight standardised variables, then score the raw rows with the saved model."""
    raw_df = read_table(spark, data_dir, "typed_rows")
    model_dir = resolve_output_folder(spark, output, "scaled-model")
    model, _ = cocluster_standardized(raw_df, VARIABLES, model_dir, 10, 4, seed)
    col_clusters = constant_array(model.blocks.col_clusters, "int").alias(
        "col_clusters"
    )
    scored_df = score_unscaled(raw_df, model_dir).filter("scaled IS NOT NULL")
    return scored_df.select(
        "row_id", "scaled", col_clusters, "row_cluster", "prototypes", "fitted"
    )


def stored_matrix_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    map_size: tuple[int, int] = DEFAULT_SHAPE,
    iterations: int = 10,
    seed: int = DEFAULT_SEED,
    settings: FitSettings = TOPOLOGICAL_SETTINGS,
) -> DataFrame:
    """Co-cluster the wide matrix, inferring its width, and write it reordered with values truncated to integers."""
    wide_df = read_table(spark, data_dir, "wide_rows")
    output_dir = resolve_output_folder(spark, output, "coclustered")
    settings = replace(settings, iterations=iterations)
    reordered_df, fit = cocluster_matrix(
        wide_df, output_dir, map_size, settings, seed, truncate=True
    )
    return reordered_df.select(
        "row_id",
        "row_cluster",
        lookup(fit.model.prototypes, "array<double>", "row_cluster").alias(
            "prototypes"
        ),
        constant_array(fit.model.col_clusters, "int").alias("col_clusters"),
        "row_pos",
        F.col("features").alias("whole_values"),
    )


def model_release_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain from 'cold' on the corrected observations and, if better, replace 'base' while keeping cluster IDs stable."""
    live_model, initial_model = (
        load_catalog_model(spark, data_dir, name) for name in ("base", "cold")
    )
    observations_df = read_observations(spark, data_dir)
    feed_df = read_table(spark, data_dir, "row_arrivals")
    return release_model(
        observations_df,
        feed_df,
        live_model,
        initial_model,
        resolve_output_folder(spark, output, "releases"),
        width=WIDTH,
    )[0]


def document_word_blocks_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Co-cluster documents and words into ten clusters each; return each member's cluster and that cluster's block means."""
    output_dir = resolve_output_folder(spark, output, "text-blocks")
    cocluster_texts(read_table(spark, data_dir, "documents"), output_dir, seed=seed)
    return read_cluster_members(spark, output_dir)
