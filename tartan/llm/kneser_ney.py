"""Interpolated Kneser-Ney character n-gram models, trained with Spark and scored from sorted hash arrays."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tartan.llm.text import GOLDEN, lengths_to_offsets, runs_of, mix64, text_bytes

SPACE = ord(" ")
# The lowest order backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16
STEP_CHARS = 1 << 20
MIN_DISCOUNT, MAX_DISCOUNT = 0.1, 0.9


def _code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(
        text_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )


def _hash_grams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Rows of different lengths get different hashes."""
    hashes = np.full(len(ngrams), GOLDEN)
    for column in ngrams.T:
        hashes ^= column
        hashes *= GOLDEN
    return mix64(hashes)


class NormalisedTexts:
    """Texts normalised to lowercase letters and marks, with each run of other characters collapsed to one space.

    Each text is padded with `order - 1` leading spaces of context and one trailing space. A text without letters has
    no characters to predict.
    """

    def __init__(self, texts: pa.Array, order: int):
        padded = pc.binary_join_element_wise(
            " " * order, pc.utf8_lower(texts.cast(pa.string()).fill_null("")), " ", ""
        )
        code_points = _code_points(padded)
        starts = lengths_to_offsets(pc.utf8_length(padded).to_numpy())[:-1]
        alphabet = np.flatnonzero(np.bincount(code_points))
        categories = np.zeros(alphabet[-1] + 1, dtype=np.uint8)
        categories[alphabet] = [
            ord(unicodedata.category(chr(code_point))[0]) for code_point in alphabet
        ]
        categories = categories.take(code_points)
        is_letter = categories == ord("L")
        in_word = is_letter | (categories == ord("M"))

        is_predicted = in_word.copy()
        is_predicted[1:] |= in_word[:-1]
        is_predicted &= np.repeat(
            np.logical_or.reduceat(is_letter, starts),
            np.diff(starts, append=len(code_points)),
        )
        keep_mask = is_predicted.copy()
        keep_mask[starts[:, None] + np.arange(order)] = True
        self.lengths = np.add.reduceat(is_predicted, starts, dtype=np.int64)
        self._grams = sliding_window_view(
            np.where(in_word, code_points, np.uint32(SPACE))[keep_mask], order
        )
        self._is_predicted = is_predicted[keep_mask][order - 1 :]

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk's distinct n-grams and the index of the n-gram ending at each predicted character."""
        for start in range(0, len(self._grams), STEP_CHARS):
            ngrams = self._grams[start : start + STEP_CHARS]
            positions = np.flatnonzero(self._is_predicted[start : start + STEP_CHARS])
            if len(positions):
                encoded = pa.array(_hash_grams(ngrams)[positions]).dictionary_encode()
                inverse = encoded.indices.to_numpy().astype(np.intp)
                unique_positions = np.empty(len(encoded.dictionary), np.intp)
                unique_positions[inverse] = positions
                yield ngrams[unique_positions], inverse


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count character n-grams of length `order` per integer `part` of the input, returning (part, gram, count)."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch["part"].unique():
                part_texts = batch["text"].filter(pc.equal(batch["part"], part))
                for ngrams, inverse in (
                    chunk
                    for rows in runs_of(part_texts)
                    for chunk in NormalisedTexts(part_texts[rows], order).steps()
                ):
                    strings = pa.array(ngrams.view(f"<U{order}").ravel())
                    counts = np.bincount(inverse)
                    yield pa.record_batch(
                        {
                            "part": pa.repeat(part, len(ngrams)),
                            "gram": strings,
                            "n": counts,
                        }
                    )

    partial_counts = texts.select(
        "part", F.make_valid_utf8("text").alias("text")
    ).mapInArrow(count_batches, "part int, gram string, n bigint")
    return partial_counts.groupBy("part", "gram").agg(F.sum("n").alias("count"))


def with_lower_orders(counts: DataFrame, order: int) -> DataFrame:
    """Add each `model`'s lower-order n-grams with their continuation counts (distinct preceding characters)."""
    suffixes = F.array(
        *(F.substring("gram", start, order) for start in range(1, order))
    ).cast("array<string>")
    distinct_suffixes = counts.select(
        "model", F.explode(suffixes).alias("gram")
    ).distinct()
    continuation_counts = distinct_suffixes.groupBy(
        "model", F.substring("gram", 2, order).alias("gram")
    ).count()
    return counts.unionByName(continuation_counts).withColumn("n", F.length("gram"))


def estimate_probabilities(counts: DataFrame, max_ngrams_per_order: int) -> DataFrame:
    """Estimate each n-gram's discounted probability (`weight`) and its context's `backoff` weight, per `model`.

    Each order's discount is n1 / (n1 + 2 n2), where n1 and n2 count the n-grams seen once and twice. At most
    `max_ngrams_per_order` of its most frequent n-grams are kept. The probability mass of the rest goes to the backoff
    weight, so probabilities sum to 1. `pruned` is the fraction of the order's counts that was dropped.
    """
    count_window = Window.partitionBy("model", "n").orderBy(F.desc("count"))
    count_of_counts = counts.groupBy("model", "n", "count").agg(
        F.count("*").alias("n_grams")
    )
    n1, n2 = (
        F.sum(F.when(F.col("count") == frequency, F.col("n_grams")).otherwise(0))
        for frequency in (1, 2)
    )
    discount = F.least(
        F.greatest(F.try_divide(n1, n1 + 2 * n2), F.lit(MIN_DISCOUNT)),
        F.lit(MAX_DISCOUNT),
    )
    order_stats = (
        count_of_counts.withColumn(
            "fits", F.sum("n_grams").over(count_window) <= max_ngrams_per_order
        )
        .groupBy("model", "n")
        .agg(
            discount.alias("discount"),
            F.expr("min(count) FILTER (WHERE fits) AS least_kept"),
            F.expr(
                "sum(IF(fits, 0, count * n_grams)) / sum(count * n_grams) AS pruned"
            ),
        )
    )
    # Both stay small: a window partition has at most one row per character, and `order_stats` one per model and order.
    context_window = Window.partitionBy("model", F.expr("left(gram, n - 1)"))
    return (
        counts.join(F.broadcast(order_stats), ["model", "n"])
        .withColumn("mass", F.expr("IF(count >= least_kept, count - discount, NULL)"))
        .select(
            "model",
            "n",
            "gram",
            "pruned",
            (F.col("mass") / F.sum("count").over(context_window)).alias("weight"),
            (
                1
                - F.sum("mass").over(context_window)
                / F.sum("count").over(context_window)
            ).alias("backoff"),
        )
        .filter("weight IS NOT NULL")
    )


@dataclass(frozen=True)
class SortedHashes:
    """A lookup table from 64-bit hashes to floats, stored as parallel arrays sorted by hash."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "SortedHashes":
        """Build a lookup table from keys and values, deduplicating repeated pairs."""
        keys, first_indices = np.unique(keys, return_index=True)
        return cls(keys, values[first_indices].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up each key by binary search, returning `default` for missing keys."""
        if not len(self.keys):
            return np.full(len(keys), default)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """A character language model holding n-gram weights and context backoff weights for each order, starting at 1."""

    weights: tuple[SortedHashes, ...]
    backoffs: tuple[SortedHashes, ...]

    @classmethod
    def of(cls, estimates: pa.Table, order: int) -> "CharacterModel":
        """Build a model from rows returned by `estimate_probabilities`."""
        weights, backoffs = [], []
        for n in range(1, order + 1):
            rows = estimates.filter(pc.field("n") == n)
            ngrams = _code_points(rows["gram"].combine_chunks()).reshape(-1, n)
            weights.append(
                SortedHashes.of(_hash_grams(ngrams), rows["weight"].to_numpy())
            )
            backoffs.append(
                SortedHashes.of(_hash_grams(ngrams[:, :-1]), rows["backoff"].to_numpy())
            )
        return cls(tuple(weights), tuple(backoffs))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each row's last code point given the preceding ones."""
        probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for n, (weights, backoffs) in enumerate(
            zip(self.weights, self.backoffs), start=1
        ):
            probs *= backoffs.get(_hash_grams(ngrams[:, -n:-1]), 1.0)
            probs += weights.get(_hash_grams(ngrams[:, -n:]), 0.0)
        return probs


def cross_entropies(
    texts: pa.Array, models: Sequence[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's bits per character under each model, and its character count (0 if it has no letters)."""
    bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts), dtype=np.int64)
    for rows in runs_of(texts):
        normalised = NormalisedTexts(texts[rows], order)
        lengths[rows], offsets = normalised.lengths, lengths_to_offsets(
            normalised.lengths
        )
        for ngrams, inverse in normalised.steps():
            bounds = np.clip(offsets, 0, len(inverse))
            text_indices = np.flatnonzero(np.diff(bounds))
            for column, model in enumerate(models):
                neg_log_probs = -np.log2(model.probabilities(ngrams))
                bits[rows.start + text_indices, column] += np.add.reduceat(
                    neg_log_probs[inverse], bounds[text_indices]
                )
            offsets -= len(inverse)
    return bits / np.maximum(lengths, 1)[:, None], lengths
