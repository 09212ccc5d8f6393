"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from tartan.errors import TartanError
from tartan.functions.batches import TIE_TOLERANCE
from tartan.operators.matrix import infer_matrix_width
from tartan.plans.csv_jobs import apply_model_to_csv, cocluster_csv, load_csv
from tartan.plans.indexed_maps import index_map
from tartan.plans.labeled_jobs import export_labeled, train_and_export_labeled
from tartan.plans.matrix_jobs import cocluster_matrix
from tartan.plans.releases import ReleaseRegistry, release_model
from tartan.plans.scoring import (
    store_assignments,
    store_unit_assignments,
    store_reorganized,
)
from tartan.plans.segments import segment_map
from tartan.plans.standardized import cocluster_standardized, score_unscaled
from tartan.plans.text_blocks import cocluster_texts
from tartan.session import create_session
from tartan.sources.delimited import SEMICOLONS_OR_SPACES, common_width, validate_csv
from tartan.sources.model_store import (
    load_map,
    load_map_or_index,
    load_model,
    save_model,
)
from tartan.storage import read_json, write_table
from tartan.streaming.csv_folder import CsvFolderCounts, watch_folder
from tartan.training.coclustering import BlockFit
from tartan.training.history import summarize_history
from tartan.training.maps import CONVERGENCE_SCHEDULE, MapFit
from tartan.training.resumable import fit_with_checkpoints
from tartan.training.settings import (
    DEFAULT_SEED,
    DEFAULT_SHAPE,
    DOUBLE_KMEANS_SETTINGS,
    INVERSE_KERNEL_SETTINGS,
    KERNELS,
    STEP_ORDERS,
    TOPOLOGICAL_SETTINGS,
    Schedule,
    map_size_to_shape,
)
from tartan.training.starts import random_model

METHODS = {
    "topological": TOPOLOGICAL_SETTINGS,
    "double-kmeans": DOUBLE_KMEANS_SETTINGS,
    "far-weighted": INVERSE_KERNEL_SETTINGS,
}


def _settings(defaults: Schedule, args: argparse.Namespace) -> Schedule:
    overrides = {field.name: getattr(args, field.name) for field in fields(defaults)}
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _get_cluster_shape(args: argparse.Namespace) -> tuple[int, int]:
    """Return the row and column cluster counts. A far-weighted model is sized as a map, 10 by 10 by default."""
    map_size = args.map_size or (
        DEFAULT_SHAPE if args.method == "far-weighted" else None
    )
    defaults = map_size_to_shape(*map_size) if map_size else DEFAULT_SHAPE
    overrides = args.row_clusters, args.col_clusters
    return tuple(
        default if count is None else count
        for count, default in zip(overrides, defaults)
    )


def _get_input_width(spark: SparkSession, args: argparse.Namespace) -> int:
    if "separator" in args:
        return common_width(spark, args.input, args.separator)
    if "has_class" in args:
        return common_width(spark, args.input, has_class=args.has_class)
    return infer_matrix_width(spark.read.parquet(args.input))


def _summarize_fit(fit: BlockFit | MapFit) -> dict:
    return {
        **summarize_history(fit.history),
        "n_rows": fit.totals.n_rows,
        "squared_error": fit.totals.squared_error,
    }


def _validate(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Report per CSV file how many lines would load and why the others would not."""
    report_df = validate_csv(spark, args.input, args.width, args.has_class)
    saved_df = write_table(report_df, f"{args.output}/validation")
    return (
        saved_df.selectExpr(
            *(f"sum({name}) AS {name}" for name in saved_df.columns[1:])
        )
        .first()
        .asDict()
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Turn CSV files into a Parquet matrix."""
    return {
        "n_rows": load_csv(
            spark, args.input, args.output, width=args.width, has_class=args.has_class
        ).count()
    }


def _cocluster(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Train on CSV files and write them back with rows and columns reordered."""
    n_row_clusters, n_col_clusters = _get_cluster_shape(args)
    _, fit = cocluster_csv(
        spark,
        args.input,
        args.output,
        width=args.width,
        n_row_clusters=n_row_clusters,
        n_col_clusters=n_col_clusters,
        settings=_settings(METHODS[args.method], args),
        start=args.start and load_model(spark, args.start),
        seed=args.seed,
        has_class=args.has_class,
        truncate=args.truncate,
    )
    return _summarize_fit(fit)


def _apply(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Reorder CSV files with a saved model."""
    options = {
        "width": args.width,
        "has_class": args.has_class,
        "truncate": args.truncate,
        "tolerance": TIE_TOLERANCE,
    }
    lines_df = apply_model_to_csv(
        spark, args.input, args.output, load_model(spark, args.model), **options
    )
    return {"n_rows": lines_df.count()}


def _watch(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Keep cluster counts for the CSV files that appear in a folder."""
    model = load_model(spark, args.model).require_width(args.width)
    job = CsvFolderCounts(spark, args.output, model, args.has_class, args.compressed)
    job.start(watch_folder(spark, args.input), args.interval).awaitTermination()
    return (
        job.counts()
        .selectExpr("count(DISTINCT file_path) AS n_files", "sum(n_rows) AS n_rows")
        .first()
        .asDict()
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Train on a Parquet matrix (row_id, features). Run again, it resumes after its last saved iteration."""
    df = spark.read.parquet(args.input)
    settings = _settings(METHODS[args.method], args)
    if args.start:
        initial_model = load_model(spark, args.start).require_width(args.width)
    else:
        initial_model = random_model(
            df, args.width, *_get_cluster_shape(args), args.seed
        )
    fit = fit_with_checkpoints(df, f"{args.output}/progress", settings, initial_model)
    save_model(spark, f"{args.output}/model", fit.model, fit.report())
    return _summarize_fit(fit) | {"n_left_out": fit.n_left_out}


def _assign(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Store the best and second-best row cluster of every row of a Parquet matrix."""
    df = spark.read.parquet(args.input)
    model = load_model(spark, args.model)
    return {
        "n_rows": store_assignments(
            df, args.width, model, args.output, TIE_TOLERANCE
        ).count()
    }


def _reorganize(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Store a Parquet matrix with rows and columns reordered by a saved model."""
    df = spark.read.parquet(args.input)
    model = load_model(spark, args.model)
    return {
        "n_rows": store_reorganized(
            df, args.width, model, args.output, args.truncate, TIE_TOLERANCE
        ).count()
    }


def _cocluster_matrix(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Train on a Parquet matrix and store it with rows and columns reordered, together with its model."""
    df = spark.read.parquet(args.input)
    settings = replace(METHODS[args.method], iterations=args.iterations)
    options = {"width": args.width, "truncate": args.truncate, "n_starts": args.starts}
    _, fit = cocluster_matrix(
        df, args.output, tuple(args.map_size), settings, args.seed, **options
    )
    return _summarize_fit(fit) | {"width": args.width, "n_left_out": fit.n_left_out}


def _cocluster_texts(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Group Parquet documents (doc_id, text) and all their words."""
    return cocluster_texts(
        spark.read.parquet(args.input), args.output, *args.clusters, args.seed
    )


def _train_scaled(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Standardise some variables of a Parquet table with a row_id, train on them, and save scaling and model."""
    df = spark.read.parquet(args.input)
    _, fit = cocluster_standardized(
        df, args.variables.split(","), args.output, *args.clusters, args.seed
    )
    return _summarize_fit(fit) | {"n_left_out": fit.n_left_out}


def _write_scores(scored_df: DataFrame, output_dir: str) -> dict:
    count_exprs = (
        "count(row_cluster) AS n_rows",
        "count_if(row_cluster IS NULL) AS n_left_out",
    )
    return (
        write_table(scored_df, f"{output_dir}/table")
        .selectExpr(*count_exprs)
        .first()
        .asDict()
    )


def _assign_scaled(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Score a Parquet table of raw variables with the folder that train-scaled wrote."""
    return _write_scores(
        score_unscaled(spark.read.parquet(args.input), args.model), args.output
    )


def _release(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Retrain on a Parquet matrix and its feed, and release the model under stable numbers if it fits better."""
    df, feed_df = map(spark.read.parquet, (args.input, args.feed))
    live_model = args.live and load_model(spark, args.live)
    initial_model = load_model(spark, args.start)
    return release_model(
        df, feed_df, live_model, initial_model, args.output, width=args.width
    )[1]


def _assign_released(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Score a Parquet matrix with the live version of a release folder."""
    scored_df = (
        ReleaseRegistry(spark, args.model).load().score(spark.read.parquet(args.input))
    )
    return _write_scores(scored_df.drop("features"), args.output)


def _segment(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Merge the units of a saved map into segments, and tag every row of a Parquet matrix with its segment."""
    segment_map(
        spark.read.parquet(args.input),
        load_map(spark, args.model),
        args.output,
        args.segments,
        args.width,
    )
    return read_json(spark, f"{args.output}/report.json")


def _index_map(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Index a large saved map for rows like those of a Parquet matrix, and prove its recall on all of them."""
    df = spark.read.parquet(args.input)
    unit_map = load_map(spark, args.model)
    return index_map(df, unit_map, args.output, args.recall, args.seed, args.width)


def _place(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Store the unit of every row of a Parquet matrix, by a saved map or by the folder that index-map wrote."""
    store_unit_assignments(
        spark.read.parquet(args.input),
        args.width,
        load_map_or_index(spark, args.model),
        args.output,
    )
    return read_json(spark, f"{args.output}/report.json")


def _train_map(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Train a self-organizing map on labelled text files, and export every row with its unit as JSON."""
    init = load_map(spark, args.start) if args.start else tuple(args.grid)
    options = {
        "width": args.width,
        "schedule": _settings(CONVERGENCE_SCHEDULE, args),
        "separator": args.separator,
    }
    return _summarize_fit(
        train_and_export_labeled(
            spark, args.input, args.output, init, seed=args.seed, **options
        )[1]
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Export labelled text files as JSON, every row with its nearest unit of a saved map."""
    export_labeled(
        spark, args.input, args.output, load_map(spark, args.model), args.separator
    )
    return {"n_rows": spark.read.text(f"{args.output}/assignments").count()}


def _build_parser() -> argparse.ArgumentParser:
    width, model, csv, text, decimals, truncation, training, blocks, grid, streaming = (
        argparse.ArgumentParser(add_help=False) for _ in range(10)
    )
    width.add_argument(
        "--width",
        type=int,
        help="number of columns without the class; by default the most common",
    )
    model.add_argument("--model", required=True, help="folder of a saved model")
    csv.add_argument(
        "--no-class",
        dest="has_class",
        action="store_false",
        help="lines do not end in a class",
    )
    text.add_argument(
        "--separator",
        default=SEMICOLONS_OR_SPACES,
        help="pattern between fields (%(default)s)",
    )
    decimals.add_argument(
        "--keep-decimals",
        dest="truncate",
        action="store_false",
        help="do not cut to whole numbers",
    )
    truncation.add_argument(
        "--truncate", action="store_true", help="cut values to whole numbers"
    )
    training.add_argument(
        "--start",
        help="folder of a saved model to go on from, instead of a random start",
    )
    training.add_argument("--iterations", type=int, help="most iterations to run")
    training.add_argument(
        "--tolerance", type=float, help="stop once convergence is at most this"
    )
    training.add_argument(
        "--t-max", type=float, help="temperature of the first iteration"
    )
    training.add_argument(
        "--t-min", type=float, help="temperature that training cools towards"
    )
    blocks.add_argument("--row-clusters", type=int, help="number of row clusters (10)")
    blocks.add_argument(
        "--col-clusters",
        type=int,
        help="number of column clusters (10; 100 if far-weighted)",
    )
    blocks.add_argument(
        "--map-size",
        type=int,
        nargs=2,
        metavar=("A", "B"),
        help="A row and A * B column clusters",
    )
    blocks.add_argument(
        "--method",
        choices=METHODS,
        default="topological",
        help="preset settings (%(default)s)",
    )
    blocks.add_argument(
        "--kernel", choices=KERNELS, help="overrides the method's neighbourhood"
    )
    blocks.add_argument(
        "--step-order",
        choices=STEP_ORDERS,
        help="overrides the method's order of steps",
    )
    grid.add_argument(
        "--grid",
        type=int,
        nargs=2,
        default=(10, 10),
        metavar=("ROWS", "COLS"),
        help="size of the map",
    )
    streaming.add_argument(
        "--interval",
        help="keep watching, every '1 minute' for example; otherwise catch up and stop",
    )
    streaming.add_argument(
        "--compressed",
        action="store_true",
        help="spread the lines of each file over all cores",
    )
    seed, clusters, matrix, scaling, release, segments = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    shape_opts = {"type": int, "nargs": 2, "default": DEFAULT_SHAPE}
    seed.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="seed of the random start (%(default)s)",
    )
    clusters.add_argument(
        "--clusters",
        **shape_opts,
        metavar=("ROWS", "COLS"),
        help="numbers of clusters %(default)s",
    )
    matrix.add_argument(
        "--map-size",
        **shape_opts,
        metavar=("A", "B"),
        help="A row and A * B column clusters %(default)s",
    )
    matrix.add_argument(
        "--method",
        choices=METHODS,
        default="topological",
        help="kind of training (%(default)s)",
    )
    matrix.add_argument(
        "--iterations", type=int, default=10, help="iterations to run (%(default)s)"
    )
    matrix.add_argument(
        "--starts",
        type=int,
        default=1,
        help="random starts to keep the best of (%(default)s)",
    )
    scaling.add_argument(
        "--variables",
        required=True,
        help="names of the columns to use, separated by commas",
    )
    release.add_argument(
        "--feed",
        required=True,
        help="Parquet table of messages that add, correct and withdraw rows",
    )
    release.add_argument(
        "--start", required=True, help="folder of the saved model to train from"
    )
    release.add_argument(
        "--live",
        help="folder of the model in use, needed until the output has a version",
    )
    segments.add_argument(
        "--segments", type=int, default=10, help="number of segments (%(default)s)"
    )
    recall = argparse.ArgumentParser(add_help=False)
    recall.add_argument(
        "--recall",
        type=float,
        default=0.99,
        help="share of rows to place exactly (%(default)s)",
    )

    parser = argparse.ArgumentParser(
        prog="tartan", description="Co-cluster large numeric tables on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one given to spark-submit, or local",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, handler, parent_parsers in (
        ("validate", _validate, [width, csv]),
        ("load", _load, [width, csv]),
        ("cocluster", _cocluster, [width, csv, decimals, blocks, training, seed]),
        ("apply", _apply, [width, model, csv, decimals]),
        ("watch", _watch, [width, model, csv, streaming]),
        ("train", _train, [width, blocks, training, seed]),
        ("assign", _assign, [width, model]),
        ("reorganize", _reorganize, [width, model, truncation]),
        ("cocluster-matrix", _cocluster_matrix, [width, truncation, matrix, seed]),
        ("cocluster-texts", _cocluster_texts, [clusters, seed]),
        ("train-scaled", _train_scaled, [scaling, clusters, seed]),
        ("assign-scaled", _assign_scaled, [model]),
        ("release", _release, [width, release]),
        ("assign-released", _assign_released, [model]),
        ("segment", _segment, [width, model, segments]),
        ("index-map", _index_map, [width, model, recall, seed]),
        ("place", _place, [width, model]),
        ("train-map", _train_map, [width, text, grid, training, seed]),
        ("export", _export, [model, text]),
    ):
        command = subparsers.add_parser(
            name,
            parents=parent_parsers,
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.add_argument("input", help="file, folder or glob to read")
        command.add_argument("output", help="folder to write under")
        command.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its result as a line of JSON, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tartan").setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or create_session(args.master)
        if "width" in args and args.width is None:
            args.width = _get_input_width(spark, args)
        print(json.dumps(args.run(spark, args)))
    except TartanError as error:
        print(f"tartan: {error}", file=sys.stderr)
        return 1
    return 0
