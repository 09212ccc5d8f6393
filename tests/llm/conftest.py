"""Dataset fixtures for the corpus tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import make_edge_case_rows, generate_text


@pytest.fixture(scope="session")
def larger_dir(sample_dir) -> str:
    """Return the directory of a sample dataset with enough documents to measure accuracy."""
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write synthetic tables with nulls in every column and duplicate rows and ids, and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    ids, texts = zip(*make_edge_case_rows())
    metadata_values = {
        "lang": ["aa", "aa", None],
        "source": ["b", None, "a", "b"],
        "n_chars": [None, 0],
    }
    metadata = {
        name: [values[i % len(values)] for i in range(len(ids))]
        for name, values in metadata_values.items()
    }
    tables = {
        "documents": {"doc_id": ids, "text": texts, **metadata},
        "benchmark": {
            "item_id": [1, 1, None, 2],
            "text": [generate_text(77, 40), generate_text(77, 40), "", None],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)
