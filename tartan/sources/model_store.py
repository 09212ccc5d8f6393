"""Model persistence: one folder per trained model, or catalog tables that hold multiple models."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tartan.errors import InvalidModel, StateConflict
from tartan.frames import collect_bounded
from tartan.models import BlockModel, Model, UnitIndex, UnitMap
from tartan.storage import exists, read_json, write_json

MODEL_FILE = "model.json"
MAX_LOADED_MODELS, MAX_LOADED_UNITS = 256, 100_000


def save_model(
    spark: SparkSession, folder: str, model: Model, details: dict | None = None
) -> None:
    """Atomically save a model and its optional training `details`. All values round-trip exactly."""
    document = {
        "kind": type(model).__name__,
        "model": model.to_dict(),
        "details": details or {},
    }
    write_json(spark, f"{folder}/{MODEL_FILE}", document)


def has_model(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a fully saved model."""
    return exists(spark, f"{folder}/{MODEL_FILE}")


def load_with_details(
    spark: SparkSession, folder: str, model_type: type = BlockModel, *other_types: type
) -> tuple[Model, dict]:
    """Load the model in `folder` and its saved details. Its type must be `model_type` or one of `other_types`."""
    if not has_model(spark, folder):
        raise InvalidModel(f"no model is saved in {folder}")
    try:
        document = read_json(spark, f"{folder}/{MODEL_FILE}")
    except ValueError as error:
        raise InvalidModel(f"the model in {folder} is incomplete") from error
    allowed_types = {cls.__name__: cls for cls in (model_type, *other_types)}
    if document.get("kind") not in allowed_types:
        raise InvalidModel(
            f"{folder} holds a {document.get('kind')}, not a {' or '.join(allowed_types)}"
        )
    return allowed_types[document["kind"]](**document["model"]), document["details"]


def load_model(spark: SparkSession, folder: str) -> BlockModel:
    """Load the block model saved in `folder`."""
    return load_with_details(spark, folder)[0]


def load_map(spark: SparkSession, folder: str) -> UnitMap:
    """Load the unit map saved in `folder`."""
    return load_with_details(spark, folder, UnitMap)[0]


def load_map_or_index(spark: SparkSession, folder: str) -> UnitMap | UnitIndex:
    """Load the unit map, or the index that wraps one, saved in `folder`."""
    return load_with_details(spark, folder, UnitMap, UnitIndex)[0]


def pin_model(
    spark: SparkSession, folder: str, model: BlockModel, settings: dict | None = None
) -> None:
    """Record the model and settings used to build persisted state. Raise `StateConflict` if they later differ."""
    if not has_model(spark, folder):
        save_model(spark, folder, model, settings)
        return
    pinned_model, pinned_settings = load_with_details(spark, folder)
    if pinned_settings != (settings or {}):
        raise StateConflict(
            f"{folder} was begun with the settings {pinned_settings}, not {settings}"
        )
    if pinned_model != model:
        raise StateConflict(f"{folder} was begun with another model")


def collect_models(catalog: DataFrame) -> dict[str, BlockModel]:
    """Collect all models from a catalog table (model_name, prototypes, col_clusters), keyed by name."""
    rows = collect_bounded(
        catalog.select("model_name", "prototypes", "col_clusters"),
        MAX_LOADED_MODELS,
        "models",
    )
    return {
        name: BlockModel(*fields)
        for name, *fields in sorted(rows, key=lambda row: row.model_name)
    }


def collect_maps(catalog: DataFrame) -> dict[str, UnitMap]:
    """Collect all maps from a table of units (map_name, unit_id, grid_row, grid_col, point), keyed by name."""
    units_by_map = defaultdict(list)
    units_df = catalog.select("map_name", "unit_id", "grid_row", "grid_col", "point")
    for name, *unit in collect_bounded(units_df, MAX_LOADED_UNITS, "map units"):
        units_by_map[name].append(unit)
    return {name: UnitMap(*zip(*units_by_map[name])) for name in sorted(units_by_map)}


def get_model_by_name(catalog: DataFrame, name: str) -> BlockModel:
    """Look up a model by name in a catalog table."""
    return _get_or_raise(
        collect_models(catalog.filter(F.col("model_name") == name)), name
    )


def get_map_by_name(catalog: DataFrame, name: str) -> UnitMap:
    """Look up a map by name in a catalog table."""
    return _get_or_raise(collect_maps(catalog.filter(F.col("map_name") == name)), name)


def _get_or_raise(entries: dict, name: str):
    if name not in entries:
        raise InvalidModel(f"the catalog has no entry named {name!r}")
    return entries[name]
