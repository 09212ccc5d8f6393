"""`pyspark.ml` estimators for use in pipelines and hyperparameter tuning.

Features may be numeric arrays or ML vectors. A fitted model's `transform` keeps every row and adds its
predicted cluster, which is null for invalid rows. It is a plain projection, so it also supports streaming.
"""

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
    HasTol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tartan.errors import TooFewRows
from tartan.functions.batches import TIE_TOLERANCE, DenseRows, IncompleteRows, Layout
from tartan.functions.distances import prevent_recomputation, nearest_centre
from tartan.functions.vectors import constant_array
from tartan.models import BlockModel, UnitMap
from tartan.operators.matrix import profile_matrix
from tartan.operators.ordering import reorganize_rows
from tartan.sources.model_store import load_with_details, save_model
from tartan.storage import checkpoint
from tartan.training.coclustering import fit_blocks
from tartan.training.maps import fit_map
from tartan.training.settings import (
    DEFAULT_SEED,
    DEFAULT_SHAPE,
    DOUBLE_KMEANS_SETTINGS,
    INVERSE_KERNEL_SETTINGS,
    TOPOLOGICAL_SETTINGS,
    FitSettings,
    Schedule,
    map_size_to_shape,
)
from tartan.training.starts import random_map, random_model


def _make_param(name: str, doc: str, converter=None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _TrainingParams(HasFeaturesCol, HasPredictionCol, HasMaxIter, HasTol, HasSeed):
    idCol = _make_param(
        "idCol",
        "unique id of a row, which seeds the random start",
        TypeConverters.toString,
    )
    distanceCol = _make_param(
        "distanceCol",
        "if set, output column for the squared distance",
        TypeConverters.toString,
    )
    width = _make_param(
        "width",
        "number of columns; if unset, the most common one is taken",
        TypeConverters.toInt,
    )
    tMax = _make_param(
        "tMax", "temperature of the first iteration", TypeConverters.toFloat
    )
    tMin = _make_param(
        "tMin", "temperature that training cools towards", TypeConverters.toFloat
    )

    def _configure(self, schedule: Schedule, params: dict, **defaults) -> None:
        self._setDefault(idCol="row_id", seed=DEFAULT_SEED, **defaults)
        self._setDefault(
            maxIter=schedule.iterations, tMax=schedule.t_max, tMin=schedule.t_min
        )
        self._set(**params)

    def _optional(self, param: Param):
        return self.getOrDefault(param) if self.isDefined(param) else None

    def _schedule(self) -> dict:
        return {
            "iterations": self.getMaxIter(),
            "t_max": self.getOrDefault(self.tMax),
            "t_min": self.getOrDefault(self.tMin),
            "tolerance": self._optional(self.tol),
        }

    def _features(self, dataset: DataFrame) -> Column:
        col_name = self.getFeaturesCol()
        is_vector = isinstance(dataset.schema[col_name].dataType, VectorUDT)
        return (
            vector_to_array(dataset[col_name])
            if is_vector
            else dataset[col_name].cast("array<double>")
        )

    def _has_ids(self, dataset: DataFrame) -> bool:
        return self.getOrDefault(self.idCol) in dataset.columns or self.isSet(
            self.idCol
        )

    def _matrix(self, dataset: DataFrame) -> DataFrame:
        """Select (row_id, features). Without an id column, a hash of the features seeds random initialization."""
        features = self._features(dataset)
        row_id = (
            dataset[self.getOrDefault(self.idCol)]
            if self._has_ids(dataset)
            else F.xxhash64(features)
        )
        return dataset.select(row_id.alias("row_id"), features.alias("features"))

    def _width(self, matrix_df: DataFrame) -> int:
        width = (
            self._optional(self.width) or profile_matrix(matrix_df).first().common_width
        )
        if not width:
            raise TooFewRows("the dataset has no feature vectors")
        return width

    def _with_prediction(
        self, dataset: DataFrame, match: Column, prediction: Column
    ) -> DataFrame:
        output_cols = {self.getPredictionCol(): prediction}
        if self.isDefined(self.distanceCol):
            output_cols[self.getOrDefault(self.distanceCol)] = F.col("_match.sq_dist")
        return (
            dataset.withColumn("_match", prevent_recomputation(match))
            .withColumns(output_cols)
            .drop("_match")
        )


class _CoClusteringParams(_TrainingParams):
    numRowClusters = _make_param(
        "numRowClusters", "number of row clusters", TypeConverters.toInt
    )
    numColClusters = _make_param(
        "numColClusters", "number of column clusters", TypeConverters.toInt
    )
    kernel = _make_param(
        "kernel",
        "'exponential', 'inverse', 'hard' or a function of (distance, iteration, iterations)",
    )
    stepOrder = _make_param(
        "stepOrder", "'four_step' or 'columns_first'", TypeConverters.toString
    )
    skipMissing = _make_param(
        "skipMissing",
        "skip null and NaN cells rather than their rows",
        TypeConverters.toBoolean,
    )

    def _layout(self) -> Layout:
        return IncompleteRows if self._optional(self.skipMissing) else DenseRows


class _MapParams(_TrainingParams):
    gridRows = _make_param(
        "gridRows", "number of rows of the map", TypeConverters.toInt
    )
    gridCols = _make_param(
        "gridCols", "number of columns of the map", TypeConverters.toInt
    )


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        # Skip custom kernel functions: they only affect training and are not JSON-serializable.
        params = {
            param.name: value
            for param, value in self.instance._paramMap.items()
            if not callable(value)
        }
        self.saveMetadata(self.instance, path, self.sparkSession, paramMap=params)
        save_model(self.sparkSession, path, self.instance.state, self.instance.summary)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str):
        model = super().load(path)
        model.state, model.summary = load_with_details(
            self.sparkSession, path, model.STATE_TYPE
        )
        return model


class _FittedModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Holds the trained `state`, which all of the library's operators accept, and a training `summary`."""

    def __init__(
        self, state: BlockModel | UnitMap | None = None, summary: dict | None = None
    ):
        super().__init__()
        self._setDefault(idCol="row_id")
        self.state, self.summary = state, summary

    def write(self) -> _ModelWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> _ModelReader:
        return _ModelReader(cls)


class CoClusteringModel(_FittedModel, _CoClusteringParams):
    """Fitted co-clustering model that assigns each row to a row cluster."""

    STATE_TYPE = BlockModel

    def blocks(self) -> DataFrame:
        """Return the prototype of each block."""
        return self.state.blocks(SparkSession.active())

    def columnClusters(self) -> DataFrame:
        """Return each column's cluster and its position after reordering."""
        return self.state.columns(SparkSession.active())

    def reorganize(self, dataset: DataFrame, truncate: bool = False) -> DataFrame:
        """Return the dataset's complete rows, with rows and columns reordered so that blocks are contiguous.

        `truncate` truncates the values to integers. If there is no id column, unique ids are generated in input
        order and checkpointed so that task retries cannot assign different ones.
        """
        matrix_df = self._matrix(dataset)
        if not self._has_ids(dataset):
            matrix_df = checkpoint(
                matrix_df.withColumn("row_id", F.monotonically_increasing_id())
            )
        return reorganize_rows(matrix_df, self.state, TIE_TOLERANCE, truncate)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        match = nearest_centre(
            self.state.centres, TIE_TOLERANCE, self._layout(), [self._features(dataset)]
        )
        return self._with_prediction(dataset, match, F.col("_match.cluster"))


class TopologicalCoClustering(
    Estimator, _CoClusteringParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Co-clustering with a neighbourhood kernel over the blocks, so that similar clusters end up adjacent.

    All parameters are keyword-only. If `initialModel` is given, training warm-starts from it; it is not
    saved with the estimator.
    """

    DEFAULTS, SHAPE = TOPOLOGICAL_SETTINGS, DEFAULT_SHAPE

    def __init__(self, *, initialModel: BlockModel | None = None, **params):
        super().__init__()
        self.initialModel = initialModel
        defaults = {
            "kernel": self.DEFAULTS.kernel,
            "stepOrder": self.DEFAULTS.step_order,
        }
        self._configure(
            self.DEFAULTS,
            params,
            numRowClusters=self.SHAPE[0],
            numColClusters=self.SHAPE[1],
            **defaults
        )

    def _fit(self, dataset: DataFrame) -> CoClusteringModel:
        kernel = self.getOrDefault(self.kernel)
        step_order = self.getOrDefault(self.stepOrder)
        settings = FitSettings(kernel=kernel, step_order=step_order, **self._schedule())
        matrix_df = self._matrix(dataset)
        shape = self.getOrDefault(self.numRowClusters), self.getOrDefault(
            self.numColClusters
        )
        initial_model = self.initialModel or random_model(
            matrix_df, self._width(matrix_df), *shape, self.getSeed()
        )
        fit_result = fit_blocks(matrix_df, initial_model, settings, self._layout())
        return self._copyValues(
            CoClusteringModel(fit_result.model, fit_result.report())
        )


class DoubleKMeans(TopologicalCoClustering):
    """Co-clustering with unweighted block means, which minimises the squared error."""

    DEFAULTS = DOUBLE_KMEANS_SETTINGS


class FarWeightedCoClustering(TopologicalCoClustering):
    """Co-clustering that gives distant blocks the highest weight, for reproducing models trained this way."""

    DEFAULTS, SHAPE = INVERSE_KERNEL_SETTINGS, map_size_to_shape(*DEFAULT_SHAPE)

    @classmethod
    def forMap(cls, mapRows: int, mapCols: int, **params) -> "FarWeightedCoClustering":
        """Create an estimator from map dimensions; see `map_size_to_shape`."""
        n_row_clusters, n_col_clusters = map_size_to_shape(mapRows, mapCols)
        return cls(
            numRowClusters=n_row_clusters, numColClusters=n_col_clusters, **params
        )


class SelfOrganizingMapModel(_FittedModel, _MapParams):
    """Fitted self-organizing map that predicts the id of each row's nearest unit."""

    STATE_TYPE = UnitMap

    def units(self) -> DataFrame:
        """Return each unit's id, grid position and prototype vector."""
        return self.state.units(SparkSession.active())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        match = nearest_centre(
            self.state.points, TIE_TOLERANCE, columns=[self._features(dataset)]
        )
        unit_id = constant_array(self.state.unit_ids, "bigint")[F.col("_match.cluster")]
        return self._with_prediction(dataset, match, unit_id)


class SelfOrganizingMap(
    Estimator, _MapParams, DefaultParamsReadable, DefaultParamsWritable
):
    """A batch self-organizing map. See `TopologicalCoClustering` for parameter conventions.

    Annealing runs for all `maxIter` iterations unless `tol` is set, because at high temperatures the updates are
    small and the map appears to converge long before it fits the data.
    """

    def __init__(self, *, initialModel: UnitMap | None = None, **params):
        super().__init__()
        self.initialModel = initialModel
        self._configure(Schedule(), params, gridRows=10, gridCols=10)

    def _fit(self, dataset: DataFrame) -> SelfOrganizingMapModel:
        matrix_df = self._matrix(dataset)
        grid_shape = (
            self.getOrDefault(self.gridRows),
            self.getOrDefault(self.gridCols),
        )
        initial_model = self.initialModel or random_map(
            matrix_df, self._width(matrix_df), *grid_shape, self.getSeed()
        )
        fit_result = fit_map(matrix_df, initial_model, Schedule(**self._schedule()))
        return self._copyValues(
            SelfOrganizingMapModel(fit_result.model, fit_result.report())
        )
