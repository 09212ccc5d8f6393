"""Classification with a self-organizing map: each unit is labelled with the majority class of its training rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tartan.frames import cached
from tartan.functions.vectors import lookup
from tartan.operators.assignment import assign_units
from tartan.storage import checkpoint
from tartan.training.maps import MapFit, fit_map
from tartan.training.settings import DEFAULT_SEED, Schedule
from tartan.training.starts import random_map

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MapClassifier:
    """The fitted map, each unit's class, every row's prediction, and the accuracy on labelled holdout rows."""

    fit: MapFit
    unit_classes: list[int | None]
    predictions: DataFrame
    holdout_accuracy: float | None


def classify_by_map(
    df: DataFrame,
    is_train: Column,
    width: int,
    grid_shape: tuple[int, int] = (10, 10),
    schedule: Schedule = Schedule(),
    seed: int = DEFAULT_SEED,
) -> MapClassifier:
    """Fit a map and label its units using only the `is_train` rows, then predict `cls` for all rows.

    Ties go to the lowest class, and a unit without votes falls back to the overall majority class.
    """
    df = df.withColumn("is_train", is_train.eqNullSafe(True))
    train_df = df.filter("is_train")
    fit = fit_map(train_df, random_map(train_df, width, *grid_shape, seed), schedule)
    assigned_df = checkpoint(
        assign_units(df, fit.model).select("row_id", "is_train", "cls", "unit_no")
    )

    with cached(
        assigned_df.filter("cls IS NOT NULL")
        .groupBy("is_train", "unit_no", "cls")
        .count()
    ) as counts_df:
        votes = counts_df.filter("is_train").groupingSets(
            [("unit_no", "cls"), ("cls",)], "unit_no", "cls"
        )
        top_class = F.expr("min_by(cls, (-n_votes, cls))")
        class_by_unit = dict(
            votes.agg(F.expr("sum(count) AS n_votes"))
            .groupBy("unit_no")
            .agg(top_class)
            .collect()
        )
        unit_classes = [
            class_by_unit.get(unit_no, class_by_unit.get(None))
            for unit_no in range(fit.model.n_units)
        ]
        predicted_class = lookup(unit_classes, "int", "unit_no")
        holdout_df = counts_df.filter("NOT is_train").withColumn(
            "predicted_cls", predicted_class
        )
        [[accuracy]] = holdout_df.selectExpr(
            "sum(IF(cls = predicted_cls, count, 0)) / sum(count)"
        ).collect()
    log.info("held-out accuracy: %s", accuracy)
    return MapClassifier(
        fit,
        unit_classes,
        assigned_df.withColumn("predicted_cls", predicted_class),
        accuracy,
    )
