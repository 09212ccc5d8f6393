"""Synthetic texts and tables for the corpus tests."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tartan.frames import dataframe_from_rows
from tests.comparison import assert_rows_equal

SYLLABLES = "ba ko mi tu re sa lo ne vi da ché ßu".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row_key key _key_0 _salt node label count start spans size weight score kept shard license".split()


def generate_text(seed: int, n_words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts; null, negative and reused ids; and duplicates."""
    long_text = "\n".join(generate_text(1000 + line, 20) for line in range(1500))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "12 + 34"),
        (5, long_text),
        (6, "z" * 5000),
        (-7, generate_text(1, 60)),
        (8, generate_text(2, 60)),
        (8, generate_text(2, 60)),
        (8, generate_text(3, 60)),
        (None, generate_text(1, 60)),
        (None, generate_text(4, 60)),
        (None, None),
        (2**62, "\N{GRINNING FACE} \x00 \N{NO-BREAK SPACE}É" + generate_text(77, 40)),
    ]


def documents(spark, rows, schema: str = "doc_id bigint, text string") -> DataFrame:
    """Build a multi-partition DataFrame from `rows`, with extra columns that collide with internal column names."""
    df = dataframe_from_rows(spark, schema, rows)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def read_table_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_matches_sql(actual_df: DataFrame, statement: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        expected = conn.sql(statement)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())
