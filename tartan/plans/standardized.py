"""Co-cluster a table whose variables have different scales, and score raw rows with the saved model."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tartan.errors import InvalidSettings, TooFewRows
from tartan.frames import cached
from tartan.functions.batches import TIE_TOLERANCE
from tartan.functions.distances import prevent_recomputation, nearest_centre
from tartan.functions.vectors import lookup
from tartan.models import ScaledModel
from tartan.operators.assignment import with_match_columns
from tartan.operators.matrix import assemble_features
from tartan.operators.scaling import compute_column_moments, standardize_features
from tartan.sources.model_store import load_with_details, save_model
from tartan.training.coclustering import BlockFit
from tartan.training.search import fit_random_starts
from tartan.training.settings import DEFAULT_SEED, DOUBLE_KMEANS_SETTINGS, FitSettings

log = logging.getLogger(__name__)


def _assemble_variables(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    if not variables or len(set(variables)) < len(variables):
        raise InvalidSettings("name one variable or more, each once")
    if missing := [name for name in variables if name not in df.columns]:
        raise InvalidSettings(f"the table has no column {', '.join(missing)}")
    return assemble_features(df, variables)


def cocluster_standardized(
    df: DataFrame,
    variables: Sequence[str],
    model_folder: str,
    n_row_clusters: int = 10,
    n_col_clusters: int = 4,
    seed: int = DEFAULT_SEED,
    settings: FitSettings = DOUBLE_KMEANS_SETTINGS,
    n_starts: int = 8,
) -> tuple[ScaledModel, BlockFit]:
    """Standardise the `variables`, train on them, and save the variable names, scaling and model together.

    `df` must have a row_id. Rows with a value that is missing or not a finite number are excluded and counted. The
    clusters are invariant to shifting a variable or scaling it by a positive factor. With few columns, random
    initialisation often leaves a column cluster permanently empty, so `n_starts` runs share passes over the data, and
    the first with the lowest error is kept.
    """
    if n_starts < 1:
        raise InvalidSettings(f"there must be a start or more, not {n_starts}")
    with cached(
        _assemble_variables(df, variables).select("row_id", "features")
    ) as assembled_df:
        n_rows, n_used = assembled_df.agg(F.count("*"), F.count("features")).first()
        if n_used < n_row_clusters:
            raise TooFewRows(
                f"{n_row_clusters} clusters need as many usable rows, but there are {n_used}"
                f" ({n_rows - n_used} more were left out)"
            )
        valid_df = assembled_df.filter("features IS NOT NULL")
        moments = compute_column_moments(valid_df, len(variables))
        scaled_df = valid_df.withColumn(
            "features", standardize_features(F.col("features"), *moments)
        )
        fits = fit_random_starts(
            scaled_df,
            len(variables),
            [(n_row_clusters, n_col_clusters)] * n_starts,
            settings,
            seed,
        )
    # Two runs may converge to the same model with permuted clusters. Rounding error must not break the tie.
    error_threshold = min(fit.totals.squared_error for fit in fits) * (
        1 + TIE_TOLERANCE
    )
    fit = next(fit for fit in fits if fit.totals.squared_error <= error_threshold)
    model, fit.n_left_out = ScaledModel(variables, *moments, fit.model), n_rows - n_used
    save_model(df.sparkSession, model_folder, model, fit.report())
    log.info(
        "%s: %d input rows were used and %d left out",
        model_folder,
        n_used,
        fit.n_left_out,
    )
    return model, fit


def score_unscaled(df: DataFrame, model_folder: str) -> DataFrame:
    """Score a batch or streaming DataFrame of raw variables, using only the model and scaling saved by training.

    Adds `scaled`, `row_cluster`, `sq_dist`, the cluster's `prototypes`, and `fitted`, its prediction in the original
    units. All are null for a row with an invalid value, and `first_bad` names the offending variable.
    """
    model = load_with_details(df.sparkSession, model_folder, ScaledModel)[0]
    features = F.col("features")
    scaled = F.when(
        features.isNotNull(),
        standardize_features(features, model.means, model.deviations),
    )
    scaled_df = (
        _assemble_variables(df, model.variables)
        .withColumn("scaled", prevent_recomputation(scaled))
        .drop("features")
    )
    scored_df = with_match_columns(
        scaled_df,
        nearest_centre(model.blocks.centres, TIE_TOLERANCE, columns=[F.col("scaled")]),
    )
    lookups = {"prototypes": model.blocks.prototypes, "fitted": model.centres}
    return scored_df.withColumns(
        {
            name: lookup(values, "array<double>", "row_cluster")
            for name, values in lookups.items()
        }
    )
