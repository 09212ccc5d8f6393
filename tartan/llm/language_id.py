"""Language identification using one Kneser-Ney character model per language, with a calibrated rejection threshold."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tartan.errors import InvalidSettings
from tartan.frames import collect_bounded
from tartan.llm.corpus import ScratchStorage, BroadcastModel, scratch_tables
from tartan.llm.kneser_ney import (
    CharacterModel,
    SortedHashes,
    count_ngrams,
    cross_entropies,
    estimate_probabilities,
    with_lower_orders,
)
from tartan.storage import read_json, write_json

log = logging.getLogger(__name__)

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 500
CALIBRATION_MODULUS = 10
# Text length at which sampling noise in the cross-entropy equals the content-driven variance of long texts.
SHORT_TEXT_CHARS = 100
# Minimum rejection margin, in bits per character above the language's median cross-entropy.
MIN_MARGIN = 1.0
SHARPNESS_GRID = (1.0, 0.25, 0.5, 2.0, 4.0, 8.0)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trained language models and their calibration parameters.

    `usual_bits` is each language's median cross-entropy on its own held-out texts. A text is rejected if its
    cross-entropy exceeds the predicted language's median by more than `margin`, which is widened for short texts.
    `sharpness` scales cross-entropy differences when converting them to probabilities.
    """

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    order: int
    usual_bits: tuple[float, ...] = ()
    margin: float = MIN_MARGIN
    sharpness: float = 1.0

    def identify(self, documents: DataFrame) -> DataFrame:
        """Predict the language of each document, using only its full text.

        Returns one row per input row: doc_id, lang_pred, score, cross_entropy and rejected. lang_pred is the language
        with the lowest cross-entropy, even for rejected texts; ties go to the first in code point order. score is its
        probability among the known languages. Null texts, texts without letters, and all texts if no language was
        learned, are rejected as "und" with score 0. IDs may be null or duplicated. Very long texts are scored in
        bounded chunks. Other columns are ignored; empty input gives empty output.
        """
        predictions_df = documents.select(
            "doc_id", self._prediction(documents.sparkSession).alias("prediction")
        )
        return predictions_df.select("doc_id", "prediction.*")

    def accepted(
        self, documents: DataFrame, languages: Collection[str] | None = None
    ) -> DataFrame:
        """Return the non-rejected rows with all their columns, optionally restricted to `languages`.

        Raises `InvalidSettings` if a requested language was not learned. An identifier with no languages cannot
        detect foreign text, so it logs a warning and keeps every text that contains a letter.
        """
        if unknown := set(languages or ()) - set(self.languages):
            raise InvalidSettings(
                f"the identifier has not learned {', '.join(sorted(unknown))}"
            )
        if not self.languages:
            log.warning(
                "no language was learned, so only texts without a letter are dropped"
            )
            return documents.filter(F.col("text").rlike(r"\p{L}"))
        prediction = self._prediction(documents.sparkSession)
        return documents.filter(
            ~prediction["rejected"]
            & prediction["lang_pred"].isin(*(languages or self.languages))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the models and calibration parameters to a single JSON document."""
        tables = [[*model.weights, *model.backoffs] for model in self.models]
        models = [
            [(table.keys.tolist(), table.values.tolist()) for table in model_tables]
            for model_tables in tables
        ]
        write_json(spark, path, {**vars(self), "models": models})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        """Load an identifier written by `save`."""
        saved, models = read_json(spark, path), []
        for entry in saved.pop("models"):
            tables = tuple(
                SortedHashes.of(np.array(keys, dtype=np.uint64), np.array(values))
                for keys, values in entry
            )
            models.append(
                CharacterModel(tables[: saved["order"]], tables[saved["order"] :])
            )
        return cls(
            **saved
            | {name: tuple(saved[name]) for name in ("languages", "usual_bits")},
            models=tuple(models),
        )

    def _prediction(self, spark: SparkSession) -> Column:
        identifier = replace(self, models=())
        broadcast_models = BroadcastModel(spark, self.models)
        predict_udf = F.arrow_udf(
            lambda texts: identifier._decide(
                *cross_entropies(texts, broadcast_models.value, identifier.order)
            ),
            "lang_pred string, score double, cross_entropy double, rejected boolean",
        )
        return predict_udf(F.make_valid_utf8("text"))

    def _decide(self, entropies: np.ndarray, lengths: np.ndarray) -> pa.Array:
        is_undetermined = (lengths == 0) | (not self.languages)
        # Append a sentinel column for "und", which is the minimum only when the language cannot be determined.
        entropies = np.column_stack(
            [entropies, np.where(is_undetermined, -1.0, np.inf)]
        )
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        lengths = np.maximum(lengths, 1)
        odds = np.exp2(
            -self.sharpness
            * np.sqrt(lengths)[:, None]
            * (entropies - min_entropy[:, None])
        )
        limit = np.append(self.usual_bits, -np.inf)[best_idx] + self.margin * np.sqrt(
            1 + SHORT_TEXT_CHARS / lengths
        )
        fields = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(
                best_idx
            ),
            "score": np.where(is_undetermined, 0.0, 1 / odds.sum(axis=1)),
            "cross_entropy": pa.array(min_entropy, mask=is_undetermined),
            "rejected": min_entropy > limit,
        }
        return pa.record_batch(fields).to_struct_array()


def _is_calibration_row() -> Column:
    # Split by text hash so that duplicates cannot leak between the training and calibration sets.
    return F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_MODULUS)) == 0


def _fit_models(
    labelled_df: DataFrame,
    n_languages: int,
    order: int,
    max_ngrams: int,
    scratch: ScratchStorage,
) -> tuple[CharacterModel, ...]:
    """Fit two models per language in one pass: model 2i excludes the calibration set, and model 2i + 1 includes it."""
    split_df = labelled_df.withColumn(
        "part", 2 * F.col("language") + _is_calibration_row().cast("int")
    )
    counts_df = count_ngrams(split_df, order).withColumn(
        "model", F.explode(F.expr("sequence(part, part | 1)"))
    )
    counts_df = scratch.stage(
        counts_df.groupBy("model", "gram").agg(F.sum("count").alias("count")), "counts"
    )
    counts_df = scratch.stage(with_lower_orders(counts_df, order), "all-orders")
    estimates = estimate_probabilities(
        counts_df, max_ngrams // (n_languages * order)
    ).toArrow()
    if pruned := pc.max(estimates["pruned"]).as_py():
        log.warning(
            "to keep %d n-grams, up to %.1f%% of an order's counts went to backoff",
            max_ngrams,
            100 * pruned,
        )
    return tuple(
        CharacterModel.of(estimates.filter(pc.field("model") == model_id), order)
        for model_id in range(2 * n_languages)
    )


def _compute_entropies(
    texts: DataFrame, models: tuple[CharacterModel, ...], order: int
) -> DataFrame:
    """Compute each text's cross-entropy under every model.

    Returns language, entropies, n_chars and `own`, the cross-entropy under the labelled language's model
    (null for texts without letters).
    """
    broadcast_models = BroadcastModel(texts.sparkSession, models)

    def score_batch(batch: pa.Array) -> pa.Array:
        entropies, lengths = cross_entropies(batch, broadcast_models.value, order)
        lists = pa.FixedSizeListArray.from_arrays(
            entropies.ravel(), entropies.shape[1]
        ).cast(pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([lists, lengths], ["entropies", "n_chars"])

    scores = F.arrow_udf(score_batch, "entropies array<double>, n_chars bigint")(
        F.make_valid_utf8("text")
    )
    scored_df = texts.select("language", scores.alias("found")).select(
        "language", "found.*"
    )
    return scored_df.withColumn(
        "own", F.expr("IF(n_chars > 0, entropies[language], NULL)")
    )


def _calibrate(
    identifier: LanguageIdentifier, scored_df: DataFrame, false_reject_rate: float
) -> LanguageIdentifier:
    """Calibrate the per-language medians, rejection margin and sharpness on held-out scores.

    Values are rounded to 0.01 bits before computing percentiles to keep the histograms small.
    """
    medians = dict(
        scored_df.rollup("language").agg(F.median(F.round("own", 2))).collect()
    )
    if not medians:
        return replace(identifier, usual_bits=(np.inf,) * len(identifier.languages))
    baselines = tuple(
        medians.get(language, medians[None])
        for language in range(len(identifier.languages))
    )
    # As at prediction time, measure the excess against the predicted language, so wrong labels do not widen the margin.
    predicted_baseline = F.lit(list(baselines))[
        F.array_position("entropies", F.col("least")) - 1
    ]
    excess = (F.col("least") - predicted_baseline) / F.sqrt(
        1 + SHORT_TEXT_CHARS / F.col("n_chars")
    )

    def brier_score(sharpness: float) -> Column:
        odds_sql = f"pow(2, {-sharpness} * sqrt(n_chars) * (entropy - least))"
        score = F.expr(
            f"1 / aggregate(entropies, 0D, (total, entropy) -> total + {odds_sql})"
        )
        return F.round(F.avg((score - F.expr("int(own = least)")) ** 2), 9)

    margin, *brier_scores = (
        scored_df.withColumn("least", F.array_min("entropies"))
        .agg(
            F.percentile(F.round(excess, 2), 1 - false_reject_rate),
            *map(brier_score, SHARPNESS_GRID),
        )
        .first()
    )
    sharpness = SHARPNESS_GRID[brier_scores.index(min(brier_scores))]
    return replace(
        identifier,
        usual_bits=baselines,
        margin=max(margin, MIN_MARGIN),
        sharpness=sharpness,
    )


def train_language_identifier(
    documents: DataFrame,
    order: int = 4,
    max_ngrams: int = 1_000_000,
    false_reject_rate: float = 0.002,
) -> LanguageIdentifier:
    """Train an identifier on all rows with a non-null `lang` and a `text` that contains a letter.

    The models keep at most `max_ngrams` n-grams in total, which bounds the data collected and broadcast. A tenth of
    the texts are held out for calibration, and the rejection margin is set so that at most `false_reject_rate` of
    them would be rejected. If the calibration set is empty, only texts without letters are rejected.
    Rows are not deduplicated. Empty input gives an identifier with no languages.
    """
    if order < 1 or max_ngrams < 1 or not 0 <= false_reject_rate < 1:
        raise InvalidSettings(
            "order and max_ngrams must be positive, and the false reject rate from 0 to below 1"
        )
    labelled_df = (
        documents.select("text", F.col("lang").cast("string"))
        .filter(F.col("text").rlike(r"\p{L}"))
        .dropna()
    )
    language_rows = collect_bounded(
        labelled_df.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    languages = tuple(sorted(row.lang for row in language_rows))
    if not languages:
        return LanguageIdentifier((), (), order)
    labelled_df = labelled_df.withColumn(
        "language",
        F.array_position(F.lit(list(languages)), F.col("lang")).cast("int") - 1,
    )
    with scratch_tables(documents.sparkSession, "language-models") as scratch:
        models = _fit_models(labelled_df, len(languages), order, max_ngrams, scratch)
        scored_df = scratch.stage(
            _compute_entropies(
                labelled_df.filter(_is_calibration_row()), models[::2], order
            ),
            "calibration",
        )
        return _calibrate(
            LanguageIdentifier(languages, models[1::2], order),
            scored_df.dropna(),
            false_reject_rate,
        )
