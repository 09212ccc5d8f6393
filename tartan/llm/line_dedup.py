"""Deduplication of repeated line sequences, such as menus, footers and quotations, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tartan.errors import InvalidSettings
from tartan.llm.corpus import (
    ASCII_WHITESPACE,
    covered_length,
    merge_spans,
    scratch_tables,
    spread_join,
    select_keyed_texts,
    slice_uncovered_ranges,
    with_spans,
)
from tartan.storage import stage

# Key each window by two 64-bit hashes, since a single hash would collide in a corpus of billions of lines.
WINDOW_HASH_COLUMNS = ["hash_a", "hash_b"]


def _line_windows(texts: DataFrame, n_lines: int) -> DataFrame:
    """Return the row_key, line number range and hashes of each sliding window of `n_lines` non-blank lines."""
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda line, number: F.struct(
            number.alias("number"),
            F.btrim(line, F.lit(ASCII_WHITESPACE)).alias("content"),
        ),
    )
    lines = F.col("lines")

    def build_window(first_line: Column, index: Column) -> Column:
        content = F.concat_ws(
            "\n", *(lines[index + offset]["content"] for offset in range(n_lines))
        )
        return F.struct(
            first_line["number"],
            lines[index + n_lines - 1]["number"] + 1,
            F.xxhash64(content),
            F.xxhash64(F.lit(1), content),
        )

    first_lines = F.slice(lines, 1, F.greatest(F.size(lines) - n_lines + 1, F.lit(0)))
    non_blank_df = texts.select(
        "row_key",
        F.filter(numbered_lines, lambda line: line["content"] != "").alias("lines"),
    )
    return non_blank_df.select(
        "row_key",
        F.inline(F.transform(first_lines, build_window)).alias(
            "start", "end", *WINDOW_HASH_COLUMNS
        ),
    )


def _slice_lines(start: Column, end: Column) -> Column:
    # Avoid `slice`, which would copy all lines of the document for every range.
    return F.transform(
        F.array_repeat(start, end - start),
        lambda start_idx, offset: F.col("lines")[start_idx + offset],
    )


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate windows of `window_lines` consecutive lines, keeping the first occurrence.

    Lines are split on line feeds and trimmed before comparison. Windows skip blank lines, but blank lines inside a
    removed window are removed too. The first occurrence is the one with the lowest doc_id, then the lowest line
    number. Duplicates are detected on the original input, so a line is removed if any later occurrence covers it.

    Returns one row per input row: doc_id, text (deduplicated), n_lines, n_removed and spans, the removed line ranges
    (zero-based, end-exclusive).

    Null text is treated as empty and has no lines. Texts shorter than one window are unchanged. Null IDs sort first,
    and different texts with the same ID are ordered by hash. Rows with the same ID and text count as one document
    and get the same result. Only hashes are shuffled to find duplicates; texts are shuffled once. Each task holds the
    lines of its longest text in memory. Other columns are ignored; empty input gives empty output.
    """
    if window_lines < 1:
        raise InvalidSettings("a window needs at least one line")
    texts_df = select_keyed_texts(documents)
    position = F.struct("row_key", "start")
    with scratch_tables(documents.sparkSession, "line-windows") as scratch:
        windows_df = scratch.stage(_line_windows(texts_df, window_lines), "windows")
        counts_df = windows_df.groupBy(*WINDOW_HASH_COLUMNS).agg(
            F.count("*").alias("count"), F.min(position).alias("first")
        )
        repeated_df = scratch.stage(counts_df.filter("count > 1"), "repeated")
        duplicates_df = spread_join(
            windows_df, repeated_df, WINDOW_HASH_COLUMNS, counts=repeated_df
        ).filter(position != F.col("first"))
        spans_df = stage(merge_spans(duplicates_df), "line-spans")

    lines = F.col("lines")
    removed_spans = F.col("spans")
    return (
        with_spans(texts_df, spans_df)
        .withColumn(
            "lines",
            F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array()),
        )
        .select(
            "doc_id",
            F.array_join(
                F.flatten(
                    slice_uncovered_ranges(removed_spans, F.size(lines), _slice_lines)
                ),
                "\n",
            ).alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            covered_length(removed_spans).alias("n_removed"),
            removed_spans,
        )
    )
