"""Document quality scoring with an ordinal regression on hashed text features, trained on graded ratings."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tartan.errors import InvalidSettings
from tartan.llm.corpus import BroadcastModel, select_keyed_texts
from tartan.llm.ordinal import SparseRows, fit_cumulative_link, sigmoid
from tartan.llm.text import (
    hash_tokens,
    is_alphanumeric,
    is_blank,
    is_run_start,
    owners,
    runs_of,
    text_bytes,
)
from tartan.storage import read_json, write_json

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS
SHAPE_STEPS, SHAPE_VALUE = 16, 0.25
MAX_GRADES = 32
# Maximum number of tasks that send their top-k ids to the final sampling step.
MAX_SAMPLE_TASKS = 512
# A feature gets a weight only if its G statistic per threshold exceeds this. The expected value by chance is 1.
MIN_EVIDENCE = 6.0


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Return each text's square-rooted relative token frequencies, plus one feature for each of three binned ratios.

    Tokens are lowercase words and runs of symbols. The ratios are the fractions of distinct tokens, of the most
    frequent token and of uppercase letters. They capture repetition and all-caps text, which single tokens cannot.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    word_mask = is_alphanumeric(data)
    keys = []
    for token_mask in (word_mask, ~word_mask & ~is_blank(data)):
        hashes, token_offsets = hash_tokens(data, offsets, token_mask)
        keys.append(
            owners(token_offsets) << FEATURE_BITS
            | (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        )
    keys = np.sort(np.concatenate(keys))
    starts = np.flatnonzero(is_run_start(keys))
    rows = keys[starts] >> FEATURE_BITS
    columns = keys[starts] % N_FEATURES
    counts = np.diff(starts, append=len(keys))

    n_rows = len(texts)
    n_tokens = np.maximum(np.bincount(rows, counts, n_rows), 1)
    max_counts = np.zeros(n_rows, dtype=np.int64)
    np.maximum.at(max_counts, rows, counts)
    raw_data, raw_offsets = text_bytes(texts)
    n_uppercase = np.diff(
        np.searchsorted(np.flatnonzero(raw_data - np.uint8(ord("A")) < 26), raw_offsets)
    )
    ratios = [
        np.bincount(rows, minlength=n_rows) / n_tokens,
        max_counts / n_tokens,
        n_uppercase / np.maximum(np.diff(raw_offsets), 1),
    ]
    ratio_bins = [
        i * (SHAPE_STEPS + 1) + (ratio * SHAPE_STEPS).astype(np.int64)
        for i, ratio in enumerate(ratios)
    ]
    return SparseRows(
        np.concatenate([rows, np.tile(np.arange(n_rows), len(ratio_bins))]),
        np.concatenate([columns, *ratio_bins]),
        np.concatenate(
            [
                np.sqrt(counts / n_tokens[rows]),
                np.full(n_rows * len(ratio_bins), SHAPE_VALUE),
            ]
        ),
        n_rows,
    )


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with the sorted training `grades`, a threshold for each but the lowest, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def score(
        self, documents: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Score the full text of each input row and return doc_id, expected_grade, tail_probability and kept.

        tail_probability is P(grade >= `min_grade`), and a row is kept if that is at least `min_probability`.
        Texts without tokens, including nulls, are scored but never kept. A model trained on no ratings returns null
        grades and probabilities and keeps every row. Ids may be null or duplicated. A task must fit the tokens of its
        longest text in memory. Other columns are ignored, and empty input gives empty output.
        """
        prediction = self._grading(
            documents.sparkSession, min_grade, min_probability
        ).alias("graded")
        return documents.select("doc_id", prediction).select("doc_id", "graded.*")

    def select(
        self, documents: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that `score` marks as kept, preserving all input columns."""
        return documents.filter(
            self._grading(documents.sparkSession, min_grade, min_probability)["kept"]
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        scores = np.concatenate(
            [
                extract_hashed_features(texts[chunk]).times(self.weights)
                for chunk in runs_of(texts)
            ]
        )
        return -np.diff(
            sigmoid(scores[:, None] - self.thresholds), prepend=1.0, append=0.0
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON document, omitting zero weights."""
        active_features = np.flatnonzero(self.weights)
        arrays = {
            **vars(self),
            "features": active_features,
            "weights": self.weights[active_features],
        }
        write_json(
            spark, path, {name: values.tolist() for name, values in arrays.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by `save`, for example to score a corpus that has no ratings."""
        saved = read_json(spark, path)
        weights = np.zeros(N_FEATURES, dtype=np.float32)
        weights[saved["features"]] = saved["weights"]
        return cls(np.array(saved["grades"]), np.array(saved["thresholds"]), weights)

    def _grading(
        self, spark: SparkSession, min_grade: float, min_probability: float
    ) -> Column:
        return_type = (
            "struct<expected_grade: double, tail_probability: double, kept: boolean>"
        )
        if not len(self.grades):
            return F.struct(F.lit(None), F.lit(None), F.lit(True)).cast(return_type)
        broadcast_model = BroadcastModel(spark, self)
        grades = self.grades

        def score_batch(texts: pa.Array) -> pa.Array:
            probs = broadcast_model.value.probabilities(texts)
            tail_probs = np.minimum(probs @ (grades >= min_grade), 1.0)
            keep_mask = (tail_probs >= min_probability) & (
                np.diff(text_bytes(pc.ascii_ltrim_whitespace(texts))[1]) > 0
            )
            fields = {
                "expected_grade": probs @ grades,
                "tail_probability": tail_probs,
                "kept": keep_mask,
            }
            return pa.record_batch(fields).to_struct_array()

        return F.arrow_udf(score_batch, return_type)(F.make_valid_utf8("text"))


def _sample_rated_documents(
    documents: DataFrame, ratings: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample rated rows in hash order, up to `max_rows` and `max_bytes`, and return their text and grade."""
    texts = select_keyed_texts(documents)
    labels = ratings.select(F.col("doc_id").cast("long"), F.col("grade").cast("double"))
    labels = labels.filter(F.abs("grade") < float("inf")).distinct()
    sizes = texts.select(
        "doc_id", "row_key", F.octet_length("text").alias("size")
    ).filter(F.col("size") <= max_bytes)
    candidates = (
        sizes.distinct()
        .join(labels, "doc_id")
        .withColumn("turn", F.xxhash64("row_key", "grade"))
    )
    top_rows = candidates.coalesce(MAX_SAMPLE_TASKS).orderBy("turn").limit(max_rows)
    top_rows = top_rows.withColumn("so_far", F.sum("size").over(Window.orderBy("turn")))
    sample = top_rows.filter(F.col("so_far") <= max_bytes).select(
        "row_key", "turn", "grade"
    )
    return texts.join(F.broadcast(sample), "row_key").select(
        "turn", "grade", F.make_valid_utf8("text").alias("text")
    )


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice] for batch in batches for row_slice in runs_of(batch["text"])
    ):
        features = extract_hashed_features(chunk["text"])
        order = np.argsort(features.rows, kind="stable")
        offsets = np.searchsorted(
            features.rows[order], np.arange(len(chunk) + 1)
        ).astype(np.int32)
        columns = pa.ListArray.from_arrays(
            offsets, features.columns[order].astype(np.int32)
        )
        values = pa.ListArray.from_arrays(
            offsets, features.values[order].astype(np.float32)
        )
        yield chunk.drop_columns("text").append_column(
            "columns", columns
        ).append_column("values", values)


def _prior_scales(columns: pa.ChunkedArray, levels: np.ndarray) -> np.ndarray:
    """Return the prior scale of each feature's weight, larger for features whose presence better predicts the grade.

    A few abusive words can determine a grade, and under a uniform ridge penalty their signal would be diluted by
    thousands of neutral words.
    """
    totals = np.zeros(N_FEATURES)
    g_statistic = np.zeros(N_FEATURES)
    for level, class_size in enumerate(np.bincount(levels)):
        counts = np.bincount(
            pc.list_flatten(columns.filter(levels == level)).to_numpy(),
            minlength=N_FEATURES,
        )
        totals += counts
        g_statistic += (
            2 * counts * np.log(np.maximum(counts, 1) * len(levels) / class_size)
        )
    g_statistic -= 2 * totals * np.log(np.maximum(totals, 1))
    return np.sqrt(
        np.maximum(g_statistic - MIN_EVIDENCE * levels.max(), 0) / np.maximum(totals, 1)
    )


def train_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 32 << 20,
    penalty: float = 0.003,
) -> QualityModel:
    """Train a model on `ratings`, which have a doc_id and a numeric `grade` (higher is better).

    Training uses a sample of at most `max_rows` rated rows and `max_bytes` of untruncated text. Sampling is by hash,
    so it is independent of partitioning. Ratings with a null id, an unknown id or a non-finite grade are ignored.
    Duplicate ratings and rows count once, while each distinct grade of a document counts separately.
    """
    if min(max_rows, max_bytes) < 1 or not penalty > 0:
        raise InvalidSettings(
            "the bounds of the sample and the penalty must be positive"
        )
    sample = _sample_rated_documents(documents, ratings, max_rows, max_bytes)
    sample = sample.mapInArrow(
        _featurise, "turn bigint, grade double, columns array<int>, values array<float>"
    )
    sample = sample.toArrow().sort_by("turn")
    grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) > MAX_GRADES:
        raise InvalidSettings(
            f"ratings have {len(grades)} different grades; round them to at most {MAX_GRADES}"
        )
    weights = np.zeros(N_FEATURES, dtype=np.float32)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), weights)

    scales = _prior_scales(sample["columns"], levels)
    active_features = np.flatnonzero(scales)
    columns, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("columns", "values")
    )
    active_entries = np.flatnonzero((scales > 0)[columns])
    rows = np.searchsorted(
        np.cumsum(pc.list_value_length(sample["columns"]).to_numpy()),
        active_entries,
        "right",
    )
    columns = columns[active_entries]
    values = values[active_entries]
    features = SparseRows(
        rows,
        np.searchsorted(active_features, columns),
        values * scales[columns],
        len(levels),
    )
    coefficients, thresholds = fit_cumulative_link(
        features, levels, len(active_features), penalty
    )
    weights[active_features] = coefficients * scales[active_features]
    return QualityModel(grades, thresholds, weights)
