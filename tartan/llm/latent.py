"""Latent semantic analysis of passages using corpus-wide TF-IDF weights and a distributed randomised SVD.

Each text is split into blocks of `BLOCK_WORDS` words. A *passage* is two adjacent blocks, so passages overlap by
half. Words are hashed to `N_TERMS` term IDs, and terms are deduplicated within each block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tartan.llm.corpus import BroadcastModel
from tartan.llm.text import (
    hash_tokens,
    is_alphanumeric,
    is_run_start,
    lengths_to_offsets,
    owners,
    concat_ranges,
    runs_of,
    text_bytes,
)

BLOCK_WORDS = 12
TERM_BITS = 18
N_TERMS = 1 << TERM_BITS
# Zero-weight padding term for the unused slots of a block.
NO_TERM = N_TERMS
PASSAGES_PER_STEP = 512
BUNDLE_ROWS = 8
CHUNK_VALUES = 1 << 14
OVERSAMPLING, POWER_STEPS = 16, 2
# Scripts without spaces between words: Thai to Myanmar, Khmer, kana, and the CJK ideograph blocks.
UNSPACED_SCRIPT_PATTERN = r"([\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}])"
# CJK punctuation and the full-width forms of ASCII punctuation.
FULLWIDTH_PUNCTUATION_PATTERN = r"[\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased alphanumeric tokens, and each text's offsets into them.

    In scripts without spaces, each character is a separate token.
    """
    data, offsets = text_bytes(lowered := pc.utf8_lower(texts))
    if ((data >= 0xE0) & (data != 0xE2)).any():
        spaced = pc.replace_substring_regex(
            pc.replace_substring_regex(lowered, FULLWIDTH_PUNCTUATION_PATTERN, " "),
            UNSPACED_SCRIPT_PATTERN,
            r" \1 ",
        )
        data, offsets = text_bytes(spaced)
    return hash_tokens(data, offsets, is_alphanumeric(data))


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term IDs."""
    return (word_hashes >> (64 - TERM_BITS)).astype(np.int32)


class Passages:
    """Passages for a batch of texts. Passage i spans blocks i and i + 1, and is valid if both are in the same text."""

    def __init__(self, texts: pa.Array):
        self.words, self.word_offsets = hash_words(texts)
        n_words = np.diff(self.word_offsets)
        self.block_offsets = lengths_to_offsets(
            np.maximum(-(-n_words // BLOCK_WORDS), 2)
        )
        self.text = owners(self.block_offsets)
        self.exists = self.text[:-1] == self.text[1:]
        padded_terms = np.full(
            self.block_offsets[-1] * BLOCK_WORDS, NO_TERM, dtype=np.int32
        )
        padded_terms[concat_ranges(self.block_offsets[:-1] * BLOCK_WORDS, n_words)] = (
            to_term_ids(self.words)
        )
        self.blocks = np.sort(padded_terms.reshape(-1, BLOCK_WORDS))
        self.blocks[:, 1:][self.blocks[:, 1:] == self.blocks[:, :-1]] = NO_TERM

    def scales(self, idf: np.ndarray) -> np.ndarray:
        """Return the inverse L2 norm of each passage's TF-IDF vector, or 0 for invalid or empty passages."""
        squared_norms = np.square(idf.take(self.blocks)).sum(axis=1)
        terms = np.sort(np.hstack([self.blocks[:-1], self.blocks[1:]]))
        rows, cols = np.nonzero(
            (terms[:, 1:] == terms[:, :-1]) & (terms[:, 1:] != NO_TERM)
        )
        dot_products = np.bincount(
            rows, np.square(idf[terms[rows, cols]]), len(terms)
        ).astype(np.float32)
        norms = np.sqrt(squared_norms[:-1] + squared_norms[1:] + 2 * dot_products)
        return np.divide(
            1, norms, out=np.zeros_like(norms), where=self.exists & (norms > 0)
        )

    def words_of(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of the text at `text_idx`."""
        return self.words[self.word_offsets[text_idx] : self.word_offsets[text_idx + 1]]


def _sum_selected_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of `matrix` selected by each row of `indices`."""
    sums = matrix.take(indices[:, 0], axis=0)
    for column in indices.T[1:]:
        sums += matrix.take(column, axis=0)
    return sums


@dataclass(frozen=True)
class Projection:
    """A low-dimensional linear projection of TF-IDF vectors. Out-of-vocabulary terms map to a trailing zero row."""

    idf: np.ndarray
    row_of_term: np.ndarray
    weighted_basis: np.ndarray

    @classmethod
    def of(
        cls, idf: np.ndarray, vocabulary: np.ndarray, basis: np.ndarray
    ) -> "Projection":
        """Build a projection onto `basis`, which has one row per `vocabulary` term."""
        row_of_term = np.full(N_TERMS + 1, len(vocabulary), dtype=np.int32)
        row_of_term[vocabulary] = np.arange(len(vocabulary))
        return cls(
            idf,
            row_of_term,
            np.pad(basis * idf[vocabulary, None], ((0, 1), (0, 0))).astype(np.float32),
        )

    def steps(self, passages: Passages) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (start index, projections, normalisation factors) for each batch of passages."""
        all_scales = passages.scales(self.idf)
        for start in range(0, len(all_scales), PASSAGES_PER_STEP):
            term_rows = self.row_of_term.take(
                passages.blocks[start : start + PASSAGES_PER_STEP + 1]
            )
            scales = all_scales[start : start + PASSAGES_PER_STEP, None]
            block_vectors = _sum_selected_rows(self.weighted_basis, term_rows)
            yield start, (block_vectors[:-1] + block_vectors[1:]) * scales, scales


def sum_over_texts(
    texts: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
):
    """Aggregate `texts` into an array by calling `accumulate(array, batch)` on every batch.

    The per-partition arrays are summed chunk by chunk.
    """
    size = int(np.prod(shape))
    schema = "start bigint, chunk binary"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for row_slice in runs_of(batch["text"]):
                accumulate(total, batch[row_slice])
        for start in range(0, size, CHUNK_VALUES):
            if (chunk := total.ravel()[start : start + CHUNK_VALUES]).any():
                yield pa.record_batch({"start": [start], "chunk": [chunk.tobytes()]})

    def sum_chunk(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(chunk.as_buffer())
            for batch in batches
            for chunk in batch["chunk"]
        )
        yield pa.record_batch({"start": [key[0].as_py()], "chunk": [total.tobytes()]})

    result = np.zeros(size)
    for start, chunk in (
        texts.mapInArrow(sum_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_chunk, schema)
        .collect()
    ):
        result[start : start + CHUNK_VALUES] = np.frombuffer(chunk)
    return result.reshape(shape)


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's smoothed IDF over all blocks in `texts`, and the total block count."""

    def count_terms(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        counts += np.bincount(
            Passages(batch["text"]).blocks.ravel(), minlength=N_TERMS + 1
        )

    counts = sum_over_texts(texts.select("text"), (N_TERMS + 1,), count_terms)
    n_blocks = int(counts.sum()) // BLOCK_WORDS
    idf = (np.log((1 + n_blocks) / (1 + counts)) + 1).astype(np.float32)
    idf[NO_TERM] = 0
    return idf, n_blocks


def _scatter_add_rows(
    total: np.ndarray,
    target_idx: np.ndarray,
    matrix: np.ndarray,
    source_idx: np.ndarray,
) -> None:
    """Compute the equivalent of `np.add.at(total, target_idx, matrix[source_idx])`.

    `target_idx` must be sorted and the last row of `matrix` must be zero. Rows with the same target are summed by
    tree reduction over fixed-size groups, which is much faster than adding them one at a time.
    """
    while len(target_idx):
        run_starts = np.flatnonzero(is_run_start(target_idx))
        n_rows = np.diff(run_starts, append=len(target_idx))
        n_groups = -(-n_rows // BUNDLE_ROWS)
        offsets = lengths_to_offsets(n_groups)
        groups = np.full((offsets[-1] + 1, BUNDLE_ROWS), len(matrix) - 1)
        groups.ravel()[concat_ranges(offsets[:-1] * BUNDLE_ROWS, n_rows)] = source_idx
        batches = np.split(
            groups, range(PASSAGES_PER_STEP, len(groups), PASSAGES_PER_STEP)
        )
        matrix = np.concatenate(
            [_sum_selected_rows(matrix, batch) for batch in batches]
        )
        target_idx = np.repeat(target_idx[run_starts], n_groups)
        is_reduced = np.repeat(n_groups == 1, n_groups)
        total[target_idx[is_reduced]] += matrix[:-1][is_reduced]
        target_idx = target_idx[~is_reduced]
        source_idx = np.flatnonzero(~is_reduced)


def _gram_product(texts: DataFrame, projection: Projection) -> np.ndarray:
    """Compute A'WAB, where A has a unit TF-IDF row per passage, W holds each text's `weight`, and B is the basis."""
    broadcast_projection = BroadcastModel(texts.sparkSession, projection)

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        passages = Passages(batch["text"])
        weights = batch["weight"].to_numpy()[passages.text[:-1], None]
        block_sums = np.zeros(
            (len(passages.blocks) + 1, total.shape[1]), dtype=np.float32
        )
        for start, projected, scales in broadcast_projection.value.steps(passages):
            stop = start + len(scales)
            projected *= (scales * weights[start:stop]).astype(np.float32)
            block_sums[start:stop] += projected
            block_sums[start + 1 : stop + 1] += projected
        term_rows = broadcast_projection.value.row_of_term.take(passages.blocks.ravel())
        in_vocab_idx = np.flatnonzero(term_rows < len(total) - 1)
        term_block_keys = np.sort(
            term_rows[in_vocab_idx].astype(np.int64) << 32 | in_vocab_idx // BLOCK_WORDS
        )
        _scatter_add_rows(
            total, term_block_keys >> 32, block_sums, term_block_keys & 0xFFFFFFFF
        )

    return sum_over_texts(texts, projection.weighted_basis.shape, accumulate)[:-1]


def randomised_svd(
    texts: DataFrame, idf: np.ndarray, vocabulary: np.ndarray, rank: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors of the passage matrix, restricted to `vocabulary`.

    `texts` has columns (text, weight). Uses subspace iteration with Gaussian initialisation (Halko, Martinsson and
    Tropp 2011). Each product with the passage matrix is one Spark job, and only vocabulary-sized matrices are
    collected to the driver.
    """

    def multiply(basis: np.ndarray) -> np.ndarray:
        return (
            _gram_product(texts, Projection.of(idf, vocabulary, basis))
            * idf[vocabulary, None]
        )

    basis = np.random.default_rng(seed).standard_normal(
        (len(vocabulary), rank + OVERSAMPLING)
    )
    for _ in range(POWER_STEPS):
        basis = np.linalg.qr(multiply(basis)).Q
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ multiply(basis))
    top_idx = np.argsort(-eigenvalues)[:rank]
    return (
        np.sqrt(np.maximum(eigenvalues[top_idx], 0)),
        basis @ eigenvectors[:, top_idx],
    )


def append_residual_projection(
    components: np.ndarray, n_residual: int, seed: int = 1
) -> np.ndarray:
    """Extend orthonormal `components` with a random projection of their orthogonal complement.

    Rare words distinguish passages but lie mostly outside the top components. Including the residual makes the dot
    product of two projections an unbiased estimate of cosine similarity, regardless of the number of passages.
    """
    random_basis = np.random.default_rng(seed).standard_normal(
        (len(components), n_residual)
    ) / np.sqrt(n_residual)
    return np.hstack(
        [components, random_basis - components @ (components.T @ random_basis)]
    )
