"""Detect verbatim or paraphrased benchmark items in a corpus.

Every document passage is compared with every benchmark passage in a latent space. A similar pair makes the item a
candidate at that position. Candidates are verified against the whole item by longest common subsequence, or by shared
phrases if clauses were reordered. A partial match only counts if the item's answer is also present.

Items shorter than a block contribute too little to a passage for cosine similarity to detect them reliably, so they
are also looked up by prefix.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tartan.errors import InvalidSettings
from tartan.frames import broadcast_if_small, dataframe_from_rows
from tartan.llm.corpus import (
    ScratchStorage,
    BroadcastModel,
    row_key,
    scratch_tables,
    unique_column_name,
    text_or_empty,
    select_keyed_texts,
    join_row_results,
)
from tartan.llm.latent import (
    BLOCK_WORDS,
    Passages,
    Projection,
    hash_words,
    compute_idf,
    randomised_svd,
    to_term_ids,
    append_residual_projection,
)
from tartan.llm.text import owners, runs_of, mix64, find_true_runs
from tartan.storage import new_work_folder

# Items with fewer words must match verbatim, since their paraphrases are indistinguishable from chance matches.
MIN_PARAPHRASED_WORDS = 5
# If such an item is more likely than this to occur by chance, like "of the", it must also be the entire document.
MAX_CHANCE_PROBABILITY = 1e-6
# An item without an explicit answer is treated as a cloze test, with this many trailing words as the answer.
CLOZE_WORDS = 3
LEAK_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "phrase_share": pa.float64(),
        "longest_run": pa.int64(),
        "answer_found": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds and model size limits for leak detection.

    A candidate needs a cosine similarity of `min_cosine`, estimated from `rank` singular vectors and `remainder_rank`
    random projections. It is a leak if its longest common subsequence (LCS) covers `min_lcs_share` of the item's IDF
    weight (`min_lcs_share_with_answer` if the answer is present), or if `min_run_words` consecutive words match
    verbatim. The coverage of all shared phrases of two or more words, in any order, may be used instead of the LCS.

    The benchmark is searched in shards of about `part_bytes`, which bounds the data collected and broadcast. Each
    shard's latent space is fitted on its own passages and on every passage of the corpus.
    """

    rank: int = 64
    remainder_rank: int = 96
    min_cosine: float = 0.35
    min_lcs_share: float = 0.6
    min_lcs_share_with_answer: float = 0.45
    min_run_words: int = 13
    part_bytes: int = 1 << 19

    def __post_init__(self):
        if not all(value > 0 for value in vars(self).values()):
            raise InvalidSettings(
                "every setting of the search for leaks must be positive"
            )


def weighted_lcs(matches: Iterable[np.ndarray], weights: np.ndarray) -> float:
    """Return the maximum weight of a common subsequence, given a match mask and a weight for each word of one text."""
    scores = None
    for weight, row in zip(weights, matches):
        scores = np.zeros(len(row) + 1) if scores is None else scores
        np.maximum.accumulate(
            np.maximum(scores[1:], (scores[:-1] + weight) * row), out=scores[1:]
        )
    return 0.0 if scores is None else scores[-1]


def longest_common_substring_length(matches: Iterable[np.ndarray]) -> int:
    """Return the length of the longest diagonal run in the match matrix."""
    run_lengths, max_length = {}, 0
    for row in matches:
        run_lengths = {
            column: run_lengths.get(column - 1, 0) + 1
            for column in row.nonzero()[0].tolist()
        }
        max_length = max(max_length, *run_lengths.values(), 0)
    return max_length


def _hash_ngrams(words: np.ndarray, n_words: int) -> np.ndarray:
    """Hash every n-gram of `n_words` words."""
    hashes = words
    for shift in range(1, n_words):
        hashes = mix64(hashes[:-1]) + words[shift:]
    return hashes


class _BenchmarkIndex:
    """A search index for matching passages against one benchmark shard."""

    def __init__(
        self, items: pa.RecordBatch, projection: Projection, settings: LeakSettings
    ):
        self._items = Passages(items["text"])
        self._projection = projection
        self._settings = settings
        self._ids, (self._answers, self._answer_offsets) = items[
            "item_id"
        ].to_pylist(), hash_words(items["answer"])
        self._sizes = np.diff(self._items.word_offsets)
        n_words = self._sizes[self._items.text[:-1]]
        is_query = self._items.exists & (n_words >= MIN_PARAPHRASED_WORDS)
        self._item_of_query = self._items.text[:-1][is_query]
        self._first_words = (
            np.flatnonzero(is_query) - self._items.block_offsets[self._item_of_query]
        ) * BLOCK_WORDS
        embeddings = np.concatenate(
            [projected for _, projected, _ in projection.steps(self._items)]
        )[is_query]
        # Scale each query to score 1 against a passage that contains it, even if it is shorter than that passage.
        scale = np.sqrt(np.minimum(n_words[is_query] / (2 * BLOCK_WORDS), 1))
        self._probes = np.ascontiguousarray(
            embeddings.T / (np.square(embeddings).sum(axis=1) * scale), dtype=np.float32
        )
        self._short_items = {}
        for item_idx in np.flatnonzero(
            (self._sizes > 0) & (self._sizes < BLOCK_WORDS)
        ).tolist():
            prefix = self._items.words_of(item_idx)[:MIN_PARAPHRASED_WORDS]
            items_by_prefix = self._short_items.setdefault(len(prefix), {})
            items_by_prefix.setdefault(
                int(_hash_ngrams(prefix, len(prefix))[0]), []
            ).append(item_idx)

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, estimated word offset of the item, cosine) for each similar passage pair."""
        for start, embeddings, _ in self._projection.steps(passages):
            cosines = embeddings @ self._probes
            matches = np.flatnonzero(cosines >= self._settings.min_cosine)
            rows, queries = np.divmod(matches, max(cosines.shape[1], 1))
            text_indices = passages.text[start + rows]
            starts = (
                start + rows - passages.block_offsets[text_indices]
            ) * BLOCK_WORDS - self._first_words[queries]
            columns = (
                text_indices,
                self._item_of_query[queries],
                starts,
                np.minimum(cosines.ravel()[matches], 1.0),
            )
            yield from zip(*(values.tolist() for values in columns))

    def short_candidates(
        self, passages: Passages
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield a tuple like those of `candidates`, with cosine 0, for each occurrence of a short item's prefix."""
        for n_words, items_by_prefix in self._short_items.items():
            ngrams, text_indices = _hash_ngrams(passages.words, n_words), owners(
                passages.word_offsets
            )
            for position in np.flatnonzero(
                pc.is_in(ngrams, pa.array(items_by_prefix.keys(), pa.uint64()))
            ).tolist():
                text_idx = int(text_indices[position])
                start = position - int(passages.word_offsets[text_idx])
                yield from (
                    (text_idx, item_idx, start, 0.0)
                    for item_idx in items_by_prefix[int(ngrams[position])]
                )

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], dict]:
        """Return the best match for each (text index, item index) pair. Nearby candidates are verified only once."""
        passages = Passages(texts)
        max_cosines = {}
        best_matches = {}
        for text_idx, item_idx, start, cosine in chain(
            self.candidates(passages), self.short_candidates(passages)
        ):
            bucket = (
                text_idx,
                item_idx,
                start - start % max(BLOCK_WORDS, int(self._sizes[item_idx]) // 2),
            )
            max_cosines[bucket] = max(cosine, max_cosines.get(bucket, 0.0))
        for (text_idx, item_idx, start), cosine in max_cosines.items():
            if match := self._examine(item_idx, passages.words_of(text_idx), start):
                match |= {"item_id": self._ids[item_idx], "cosine": cosine}
                previous = best_matches.get((text_idx, item_idx), match)
                best_matches[text_idx, item_idx] = max(
                    previous,
                    match,
                    key=itemgetter("lcs_share", "phrase_share", "cosine"),
                )
        return best_matches

    def _examine(self, item_idx: int, text: np.ndarray, start: int) -> dict | None:
        """Verify the whole item against `text` near word offset `start`. Return match metrics, or None if no match."""
        words = self._items.words_of(item_idx)
        settings = self._settings
        # Pad the window by the item's length plus a block on each side to allow for paraphrasing or reordering.
        padding = len(words) + BLOCK_WORDS
        window = text[max(start - padding, 0) : max(start + len(words) + padding, 0)]
        idf = self._projection.idf[to_term_ids(words)].astype(float)
        weights = idf / idf.sum()
        min_share = min(settings.min_lcs_share, settings.min_lcs_share_with_answer)
        is_shared_bigram = np.isin(_hash_ngrams(words, 2), _hash_ngrams(window, 2))
        run_starts, run_stops = find_true_runs(is_shared_bigram, np.array([0]))
        may_have_run = (run_stops - run_starts).max(
            initial=0
        ) + 1 >= settings.min_run_words
        if not may_have_run and weights @ np.isin(words, window) < min_share:
            return None

        longest_run = longest_common_substring_length(window == word for word in words)
        if len(words) < MIN_PARAPHRASED_WORDS:
            is_common_phrase = (
                np.prod(np.exp(1 - idf) / BLOCK_WORDS) > MAX_CHANCE_PROBABILITY
            )
            if longest_run < (
                len(text) if is_common_phrase else 0
            ) or longest_run < len(words):
                return None
        answer = self._answers[
            self._answer_offsets[item_idx] : self._answer_offsets[item_idx + 1]
        ]
        answer = answer if len(answer) else words[-CLOZE_WORDS:]
        has_answer = (
            len(window) >= len(answer)
            and (sliding_window_view(window, len(answer)) == answer).all(axis=1).any()
        )
        lcs_share = round(
            float(weighted_lcs((window == word for word in words), weights)), 9
        )
        phrase_share = round(
            float(
                weights
                @ (
                    np.append(is_shared_bigram, False)
                    | np.append(False, is_shared_bigram)
                )
            ),
            9,
        )
        required_share = min_share if has_answer else settings.min_lcs_share
        if (
            longest_run < settings.min_run_words
            and max(lcs_share, phrase_share) < required_share
        ):
            return None
        return {
            "lcs_share": lcs_share,
            "phrase_share": phrase_share,
            "longest_run": longest_run,
            "answer_found": bool(has_answer),
        }


def _deduplicate_items(benchmark: DataFrame, answer_column: str | None) -> DataFrame:
    answer = (
        F.make_valid_utf8(F.col(answer_column).cast("string"))
        if answer_column
        else F.lit("")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        answer.alias("answer"),
    )
    return items.groupBy("text", "answer").agg(F.min("item_id").alias("item_id"))


def _build_indexes(
    texts: DataFrame, items: DataFrame, settings: LeakSettings, scratch: ScratchStorage
) -> Iterator[_BenchmarkIndex]:
    """Yield an index for each benchmark shard."""
    items = scratch.stage(items, "items")
    n_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")))
    ).first()[0]
    if not n_bytes:
        return
    idf, n_blocks = compute_idf(texts)
    n_shards = math.ceil(n_bytes / settings.part_bytes)
    for shard_id in range(n_shards):
        shard = items.where(
            F.pmod(F.xxhash64("text", "answer"), F.lit(n_shards)) == shard_id
        )
        for batch in shard.toArrow().sort_by("text").combine_chunks().to_batches():
            passages = Passages(batch["text"])
            vocabulary = np.unique(to_term_ids(passages.words))
            if len(vocabulary):
                # Downweight the corpus so that its total weight matches the shard's.
                corpus_weight = min(1.0, len(passages.blocks) / max(n_blocks, 1))
                training_df = shard.selectExpr("text", "1D AS weight").union(
                    texts.select("text", F.lit(corpus_weight))
                )
                _, singular_vectors = randomised_svd(
                    training_df, idf, vocabulary, settings.rank
                )
                basis = append_residual_projection(
                    singular_vectors, settings.remainder_rank
                )
                yield _BenchmarkIndex(
                    batch, Projection.of(idf, vocabulary, basis), settings
                )


def _search_index(texts: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    broadcast_index = BroadcastModel(texts.sparkSession, index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in runs_of(batch["text"])
        ):
            if leaks := broadcast_index.value.leaks(chunk["text"]):
                leak_batch = pa.RecordBatch.from_pylist(
                    list(leaks.values()), LEAK_SCHEMA
                )
                yield leak_batch.append_column(
                    "row_key",
                    chunk["row_key"].take([text_idx for text_idx, _ in leaks]),
                )

    return texts.mapInArrow(
        search, from_arrow_schema(LEAK_SCHEMA).add(texts.schema["row_key"])
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    settings: LeakSettings = LeakSettings(),
) -> DataFrame:
    """Return one row per document and leaked item: doc_id, the `LEAK_SCHEMA` columns, and row_key.

    `benchmark` needs an integer item_id and a text column, with optional answers in `answer_column`. Matching ignores
    case, punctuation and line breaks. The corpus is not shuffled. It is scanned once to compute IDF weights, then for
    each benchmark shard, three times to fit the latent space and once to search it.

    Every item with at least one word is searched for. Items under five words must match verbatim, and must be the
    entire document if they are common enough to occur by chance. Verifying a match takes time quadratic in the item's
    length, and each task holds the words of its longest text in memory.

    Null or empty documents are clean. Duplicate items are reported under their smallest id. Ids may be null or
    duplicated, and other columns are ignored. If either table is empty, the result is empty.
    """
    spark = documents.sparkSession
    texts = select_keyed_texts(documents).select(
        "row_key", F.make_valid_utf8("text").alias("text")
    )
    schema = from_arrow_schema(LEAK_SCHEMA).add(texts.schema["row_key"])
    path = new_work_folder(spark, "leaks")
    dataframe_from_rows(spark, schema.toDDL(), []).write.parquet(path)
    with scratch_tables(spark, "decontamination") as scratch:
        for index in _build_indexes(
            texts, _deduplicate_items(benchmark, answer_column), settings, scratch
        ):
            _search_index(texts, index).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path).select("row_key.doc_id", "*")


def contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return one row per input row: doc_id, contaminated, n_items, and the columns of its top leak (null if clean).

    Leaks are ranked by lcs_share, then longest_run, then item_id, all descending.
    """
    leak_cols = (
        "lcs_share",
        "longest_run",
        "item_id",
        "phrase_share",
        "cosine",
        "answer_found",
    )
    top_leak = F.max(F.struct(*leak_cols)).alias("leak")
    summary = leaks.groupBy("row_key").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"), top_leak
    )
    rows = select_keyed_texts(documents).select("doc_id", "row_key")
    return join_row_results(rows, summary).select(
        "doc_id",
        F.col("leak").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *(f"leak.{name}" for name in LEAK_SCHEMA.names),
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the documents without leaks, preserving all columns."""
    key_col = unique_column_name(documents, "key")
    leaked_keys = broadcast_if_small(
        leaks.select(F.col("row_key").alias(key_col)), 4 * leaks.count()
    )
    return (
        documents.withColumn(key_col, row_key())
        .join(leaked_keys, key_col, "left_anti")
        .drop(key_col)
    )
