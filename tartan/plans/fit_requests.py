"""Batch execution of a table of training requests against one matrix."""

import logging
from itertools import islice
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tartan.errors import InvalidModel, TartanError
from tartan.frames import collect_bounded, dataframe_from_rows
from tartan.models import BlockModel
from tartan.sources.model_store import collect_models, save_model
from tartan.storage import write_json
from tartan.training.coclustering import train_together
from tartan.training.passes import cached_matrix
from tartan.training.settings import FitSettings

log = logging.getLogger(__name__)

MAX_REQUESTS = 10_000
MAX_RUNS_PER_PASS = 32
SETTING_COLUMNS = ("kernel", "step_order", "iterations", "t_max", "t_min")
OUTCOME_SCHEMA = (
    "request_name string, status string, reason string,"
    " squared_error double, used_row_clusters int, used_col_clusters int"
)


def get_request_folder(output: str, request_name: str) -> str:
    """Return the folder for a request's model. The name is URL-encoded to prevent path traversal out of `output`."""
    return f"{output}/request={quote(request_name, safe='')}"


def _validate_request(
    request: Row, models: dict[str, BlockModel], width: int
) -> tuple[str, FitSettings]:
    if request.model_name not in models:
        raise InvalidModel(f"there is no model named {request.model_name!r}")
    models[request.model_name].require_width(width)
    overrides = {
        name: request[name] for name in SETTING_COLUMNS if request[name] is not None
    }
    return request.model_name, FitSettings(**overrides)


def run_requests(
    requests_df: DataFrame,
    catalog_df: DataFrame,
    matrix_df: DataFrame,
    width: int,
    output: str,
) -> DataFrame:
    """Validate every request, train the valid ones, and return one outcome per request.

    Each request names an initial model in `catalog_df`; null settings use the defaults. An invalid request
    is marked 'rejected' with a `reason` and does not stop the others. Requests share passes over `matrix_df`,
    and duplicate requests are trained once. Models and `rejected.json` are written to `output`.
    """
    spark = matrix_df.sparkSession
    requests = collect_bounded(requests_df, MAX_REQUESTS, "requests")
    models = collect_models(
        catalog_df.filter(
            F.col("model_name").isin({request.model_name for request in requests})
        )
    )
    names_by_run, rejected = {}, {}
    for request in requests:
        try:
            names_by_run.setdefault(
                _validate_request(request, models, width), []
            ).append(request.request_name)
        except TartanError as error:
            rejected[request.request_name] = str(error)
            log.info("request %r is rejected: %s", request.request_name, error)
    write_json(spark, f"{output}/rejected.json", rejected)

    outcomes = [
        (name, "rejected", reason, None, None, None)
        for name, reason in rejected.items()
    ]
    pending_runs = iter(names_by_run)
    with cached_matrix(matrix_df, width) as matrix:
        while batch := list(islice(pending_runs, MAX_RUNS_PER_PASS)):
            fits = train_together(
                matrix,
                [(models[model_name], settings) for model_name, settings in batch],
            )
            for run, fit in zip(batch, fits):
                fit.n_left_out = matrix.n_left_out
                used_cluster_counts = np.count_nonzero(
                    fit.totals.sizes
                ), np.count_nonzero(fit.model.column_counts)
                for name in names_by_run[run]:
                    save_model(
                        spark, get_request_folder(output, name), fit.model, fit.report()
                    )
                    outcomes.append(
                        (
                            name,
                            "done",
                            None,
                            fit.totals.squared_error,
                            *used_cluster_counts,
                        )
                    )
    return dataframe_from_rows(spark, OUTCOME_SCHEMA, outcomes)
