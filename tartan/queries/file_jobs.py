"""End-to-end jobs that read text input, apply or train a model, and write text output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tartan.functions.vectors import constant_array
from tartan.operators.assignment import assign_units
from tartan.operators.ordering import reorganize_lines
from tartan.plans.csv_jobs import apply_model_to_csv, cocluster_csv
from tartan.plans.labeled_jobs import export_labeled, train_and_export_labeled
from tartan.queries import sql
from tartan.queries.tables import (
    LABELED_WIDTH,
    WIDTH,
    read_observations,
    read_table,
    load_catalog_map,
    load_catalog_model,
)
from tartan.sources.sinks import (
    build_attribute_exprs,
    read_assignment_json,
    read_ordered_csv,
    write_assignment_json,
    write_ordered_csv,
)
from tartan.storage import resolve_output_folder
from tartan.training.coclustering import BlockFit
from tartan.training.settings import (
    DOUBLE_KMEANS_SETTINGS,
    INVERSE_KERNEL_SETTINGS,
    TOPOLOGICAL_SETTINGS,
)

EXPORT_LABEL_EXPRS = ("CAST(cls AS string) AS cls", "unit_id AS cluster_id")


def _run_csv_coclustering(
    spark: SparkSession, data_dir: str, output: str | None, **options
) -> tuple[DataFrame, BlockFit]:
    lines = read_table(spark, data_dir, "csv_lines")
    return cocluster_csv(
        spark,
        lines,
        resolve_output_folder(spark, output, "csv-cocluster"),
        width=WIDTH,
        **options,
    )


def csv_cocluster_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the 10x100 'grid' model on the CSV lines, weighting distant blocks most, and write the reordered lines."""
    return _run_csv_coclustering(
        spark,
        data_dir,
        output,
        start=load_catalog_model(spark, data_dir, "grid"),
        settings=INVERSE_KERNEL_SETTINGS,
    )[0]


def csv_topological_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the 'cold' model on the CSV lines with a shrinking neighbourhood, and write the reordered lines."""
    return _run_csv_coclustering(
        spark,
        data_dir,
        output,
        start=load_catalog_model(spark, data_dir, "cold"),
        settings=TOPOLOGICAL_SETTINGS,
    )[0]


def csv_double_kmeans_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train 100x100 double k-means on the CSV lines with random initialization, and write the reordered lines."""
    lines, fit = _run_csv_coclustering(
        spark,
        data_dir,
        output,
        n_row_clusters=100,
        n_col_clusters=100,
        settings=DOUBLE_KMEANS_SETTINGS,
    )
    col_clusters = constant_array(fit.model.col_clusters, "int").alias("col_clusters")
    return lines.select("line_id", "row_cluster", col_clusters, "row_pos", "out_line")


def csv_apply_model_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the CSV lines reordered by the 'base' model, without training."""
    lines = read_table(spark, data_dir, "csv_lines")
    model = load_catalog_model(spark, data_dir, "base")
    return apply_model_to_csv(
        spark,
        lines,
        resolve_output_folder(spark, output, "csv-apply"),
        model,
        width=WIDTH,
    )


REORDERED_CSV_SQL = f"""{sql.block_model_cte("base", sql.CSV_ROWS, "line_id")}
SELECT line_id, row_cluster, row_number() OVER (ORDER BY row_cluster, line_id) - 1 AS row_pos,
    string_agg({sql.truncate_to_int("cell_value")}, ',' ORDER BY col_pos) AS out_line
FROM cells GROUP BY line_id, row_cluster"""


def labeled_export_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the labeled lines as JSON, each with its attributes, class and nearest unit of the 'probe' map."""
    lines = read_table(spark, data_dir, "labeled_lines")
    probe_map = load_catalog_map(spark, data_dir, "probe", LABELED_WIDTH)
    exported_df = export_labeled(
        spark, lines, resolve_output_folder(spark, output, "labeled-export"), probe_map
    )
    return exported_df.selectExpr(
        "line_id", *build_attribute_exprs(LABELED_WIDTH), *EXPORT_LABEL_EXPRS
    )


LABELED_EXPORT_SQL = f"""{sql.unit_map_cte("probe", f"SELECT * FROM ({sql.LABELED_ROWS}) WHERE len(features) = 8", "line_id")}
SELECT line_id, {", ".join(f"features[{i + 1}] AS attr{i}" for i in range(8))}, cls::TEXT AS cls, unit_id AS cluster_id
FROM placed"""


def labeled_map_training_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the 'probe' map on the labeled lines until it converges, and export each line's class and unit."""
    lines = read_table(spark, data_dir, "labeled_lines")
    probe_map = load_catalog_map(spark, data_dir, "probe", LABELED_WIDTH)
    output = resolve_output_folder(spark, output, "labeled-training")
    exported_df, fit = train_and_export_labeled(
        spark, lines, output, probe_map, width=LABELED_WIDTH
    )
    return exported_df.selectExpr(
        "line_id", *EXPORT_LABEL_EXPRS, f"{len(fit.history)} AS iterations"
    )


def matrix_csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the observations, reordered by 'base', as CSV without truncating values, and read the files back."""
    path = resolve_output_folder(spark, output, "matrix-csv")
    model = load_catalog_model(spark, data_dir, "base")
    write_ordered_csv(
        reorganize_lines(read_observations(spark, data_dir), model, truncate=False),
        path,
    )
    return read_ordered_csv(spark, path, WIDTH)


REORDERED_MATRIX_SQL = f"""{sql.block_model_cte("base")}
SELECT row_number() OVER (ORDER BY row_cluster, row_id) - 1 AS row_pos, list(cell_value ORDER BY col_pos) AS features
FROM cells GROUP BY row_id, row_cluster"""


def assignment_json_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the observations and their assigned units in the 'main' map as JSON; return the files' control totals."""
    path = resolve_output_folder(spark, output, "assignment-json")
    main_map = load_catalog_map(spark, data_dir, "main")
    write_assignment_json(
        assign_units(read_observations(spark, data_dir), main_map), WIDTH, path
    )
    agg_exprs = F.expr("count(*) AS n_rows"), F.expr(
        "sum(aggregate(features, 0D, (a, b) -> a + b)) AS cell_sum"
    )
    return (
        read_assignment_json(spark, path, WIDTH)
        .groupBy("unit_id", "cls")
        .agg(*agg_exprs)
    )


EXPORT_TOTALS_SQL = f"""{sql.unit_map_cte("main")}
SELECT unit_id, cls, count(*) AS n_rows, sum(list_sum(features)) AS cell_sum FROM placed GROUP BY ALL"""
