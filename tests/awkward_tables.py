"""A small version of every table, full of traps. All of it, junk text included, is made up for the tests."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
TIME = pa.timestamp("us")
DOUBLE = pa.float64()
VECTOR = pa.list_(pa.float64())
LINE_FIELDS = {"line_id": LONG, "file_name": TEXT, "line_no": LONG, "raw_text": TEXT}
VALID_NUMBER_STRINGS = [
    "+2.",
    "-.5",
    " 1.5E-1\t",
    "007",
    "-0",
    "1e-999",
    "-0.4",
    "-1.9",
]
INVALID_NUMBER_STRINGS = [
    "",
    " ",
    "?",
    "NaN",
    "Infinity",
    "1e999",
    '"1"',
    "1d",
    "0x1p3",
    "1e",
    ".",
    "1.2.3",
    "1_0",
    "−1",
    "٣",
]


def make_planted_matrix(rng, n_rows: int, width: int) -> np.ndarray:
    """Build a matrix of block means plus noise, with row n in cluster n % 3 and column c in cluster c % 4."""
    block_means = np.array(
        [[0.0, 6.0, -4.0, 2.0], [8.0, -3.0, 1.0, 2.0], [-6.0, 2.0, 9.0, 2.0]]
    )
    return block_means[np.arange(n_rows) % 3][:, np.arange(width) % 4] + rng.normal(
        0, 0.8, (n_rows, width)
    )


def make_invalid_variants(row: list) -> list:
    """Return one variant of `row` for each kind of malformed or incomplete input."""
    incomplete_rows = [
        [None, *row[1:]],
        [*row[:-2], NAN, None],
        [row[0], *[None] * (len(row) - 1)],
    ]
    return [
        None,
        [],
        row[:-1],
        row * 2,
        [INF, *row[1:]],
        [None, *row[2:], -INF],
        [NAN] * len(row),
        *incomplete_rows,
    ]


def make_observations(rng) -> list[tuple]:
    """Build skewed observations: a third have identical features, a third share a source, and one week is empty."""
    matrix = make_planted_matrix(rng, 330, 40)
    matrix[::3] = matrix[0]
    matrix[[4, 7]], matrix[10, 5], matrix[11, 30] = 0.0, 45.0, -50.0
    features = [
        *make_invalid_variants(matrix[1].tolist())[:9],
        *matrix.tolist(),
        *make_invalid_variants(matrix[2].tolist()),
    ]
    day_offsets = [0, 6, 6.99999, 14, 15, 20.99999, 21, None]
    return [
        (
            7 * i - 50,
            [5, 5, None, 6, 7, 100 + i // 20][i // 2 % 6],
            (
                None
                if day_offsets[i % 8] is None
                else datetime(2025, 3, 3) + timedelta(day_offsets[i % 8])
            ),
            row,
            None if i % 7 == 0 else i % 3,
        )
        for i, row in enumerate(features)
    ]


def row_arrivals(rng) -> list[tuple]:
    """Build out-of-order, late and duplicate messages with tied timestamps. A third share one hot row key."""
    matrix = make_planted_matrix(rng, 90, 40).tolist()
    rows = []
    for i, features in enumerate([*matrix, *make_invalid_variants(matrix[0])]):
        received_at = datetime(2025, 3, 31) + timedelta(hours=i * 37 % 100)
        sent_at = received_at.replace(hour=received_at.hour // 6 * 6) - timedelta(
            days=40 * (i % 11 == 0)
        )
        row_id = 20 if i % 3 == 0 else 7 * int(rng.integers(-20, 60)) - 50
        rows.append((900 - i, row_id, None, sent_at, received_at, i % 8 == 5, features))
    return [*rows, *rows[::7]]


def _make_file_lines(
    file_names: list[str], lines: list[str], headers: list[str]
) -> list[tuple]:
    files = {
        name: [*headers[i : i + 1], *lines[i::2]]
        for i, name in enumerate(file_names[:2])
    }
    files.update({name: headers[:1] for name in file_names[2:]})
    numbered_lines = [
        (name, line_no, text)
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    return [(5000 - 3 * i, *line) for i, line in enumerate(numbered_lines)]


def csv_lines(rng) -> list[tuple]:
    valid_lines = [
        ",".join([*(f"{value:.3f}" for value in row), "1"])
        for row in make_planted_matrix(rng, 150, 40)
    ]
    line = valid_lines[0]
    tail = valid_lines[0].partition(",")[2]
    header = ",".join(f"x{i}" for i in range(41))
    edge_cases = [
        line,
        f"{line},,",
        f"{line}, ",
        f",{line}",
        f"{line},1",
        tail,
        "",
        " \t",
        ",,,",
        header,
        f"{line[:-1]}yes",
    ]
    lines = [
        *valid_lines,
        *edge_cases,
        *(f"{field},{tail}" for field in VALID_NUMBER_STRINGS + INVALID_NUMBER_STRINGS),
    ]
    return _make_file_lines(
        ["a b+c.csv", "A B+C.csv", "header only.csv"],
        lines,
        ["\N{BYTE ORDER MARK}" + header, line],
    )


def labeled_lines(rng) -> list[tuple]:
    valid_lines = [
        ";".join(f"{value:.3f}" for value in row)
        for row in make_planted_matrix(rng, 90, 8)
    ]
    line = valid_lines[0]
    edge_cases = [
        f";{line};1",
        f"{line}; 1 ;\t",
        line.replace(";", " \t") + " 2",
        f"{line}\N{NO-BREAK SPACE}1",
    ]
    edge_cases += [line, "3", "", ";", "3 4"]
    label_cases = [
        f"{line};{field}"
        for field in ["1.9", "-0.7", "-4e10", "4e10", *INVALID_NUMBER_STRINGS]
    ]
    return _make_file_lines(
        ["one.txt", "two.txt"],
        [*(f"{text};2" for text in valid_lines), *edge_cases, *label_cases],
        [],
    )


def typed_rows() -> list[tuple]:
    valid_row = [1.5, -2.0, 0.1, -3, 7, 2**53 + 1, Decimal("-3.938"), "1"]
    rows = [
        [*valid_row[:7], text]
        for text in [*VALID_NUMBER_STRINGS, *INVALID_NUMBER_STRINGS, "1\n"]
    ]
    rows += [[*valid_row[:i], None, *valid_row[i + 1 :]] for i in range(8)]
    rows += [
        [NAN, None, *valid_row[2:]],
        [0.0, -INF, *valid_row[2:]],
        [0.0, 0.0, INF, *valid_row[3:]],
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def wide_rows(rng) -> list[tuple]:
    matrix = make_planted_matrix(rng, 15, 1000)
    matrix[:, 17], matrix[3] = 0.1, matrix[0]
    return list(
        enumerate([*matrix.tolist(), *make_invalid_variants(matrix[0].tolist())])
    )


def cell_entries(rng) -> list[tuple]:
    """Build skewed entries: row 0 has a third of them, row 1 spans all but two columns, and row 2 has no valid ones."""
    regular_entries = [
        (int(row), int(column) + 1000, 1.0)
        for row, column in rng.integers((4, 0), (40, 12), (500, 2))
    ]
    invalid_entries = [
        (2, None, 1.0),
        (2, 5, 1.0),
        (2, 1000, None),
        (2, 1000, NAN),
        (2, 1001, INF),
        (4, 1002, -INF),
    ]
    zero_sum_entries = [(3, 1599, 2.0), (3, 1599, -2.0), (3, 1000, 0.0)]
    return [
        *regular_entries,
        *[(0, 1003, 0.015625)] * 550,
        *((1, 1002 + c, 0.5) for c in range(598)),
        *invalid_entries,
        *zero_sum_entries,
    ]


def block_models(rng) -> list[tuple]:
    """Build models that each have an empty column cluster and, except for "chain", two identical row clusters."""
    shapes = {
        "base": (10, 8),
        "rival": (6, 5),
        "cold": (10, 10),
        "grid": (10, 100),
        "chain": (3, 800),
    }
    widths = {"wide": 1000, "sparse": 600}
    rows = []
    for name, shape in {**shapes, "wide": (6, 20), "sparse": (8, 10)}.items():
        prototypes = (
            rng.exponential(0.1, shape)
            if name == "sparse"
            else make_planted_matrix(rng, *shape)
        )
        prototypes[3:4] = prototypes[0]
        width = widths.get(name, 40)
        col_clusters = np.arange(width) % 4 + 4 * rng.integers(
            shape[1] // 4, size=width
        )
        col_clusters[::5] = rng.integers(shape[1], size=len(col_clusters[::5]))
        rows.append(
            (name, np.minimum(col_clusters, shape[1] - 2).tolist(), prototypes.tolist())
        )
    return rows


def map_units(rng) -> list[tuple]:
    """Build map units with IDs in reverse grid order. Each map has two identical units and one outlier."""
    rows = []
    for name, shape in {
        "main": (10, 10),
        "small": (3, 4),
        "large": (30, 30),
        "probe": (5, 6),
    }.items():
        points = make_planted_matrix(
            rng, shape[0] * shape[1], 8 if name == "probe" else 40
        )
        points[3], points[5] = points[0], 1e4
        rows += [
            (name, *coords, point.tolist())
            for coords, point in zip(np.ndindex(shape), points)
        ]
    return [(2**40 - 3 * i, *row) for i, row in enumerate(rows)]


FIT_REQUESTS = [
    ("defaults", "rival", None, None, None, None, None),
    ("../same again", "rival", "exponential", "four_step", 10, 8.0, 0.9),
    ("means", "base", "hard", "four_step", 3, None, None),
    ("far", "rival", "inverse", "columns_first", 2, 1.0, None),
    ("warming", "cold", None, "columns_first", 4, 0.002, 3.0),
    ("score only", "base", None, None, 0, None, None),
    ("bad kernel", "base", "Hard ", None, 3, None, None),
    ("bad order", "base", "hard", "", 3, None, None),
    ("bad width", "wide", None, None, 2, None, None),
    ("bad name", "Base", None, None, 2, None, None),
    ("bad null model", None, None, None, 2, None, None),
    ("bad count", "base", None, None, -1, None, None),
    ("bad zero temperature", "base", "hard", None, 1, None, 0.0),
    ("bad nan temperature", "base", None, None, 1, NAN, None),
    ("bad infinite temperature", "base", None, None, 0, INF, None),
]


def make_order_lines(rng) -> list[tuple]:
    valid_lines = [
        (order, part, float(rng.integers(1, 5) + 30 * (order % 20 % 3 == part % 3)))
        for order in range(42)
        for part in range(9)
        if rng.random() < 0.8
    ]
    return [
        *valid_lines,
        *valid_lines[:20],
        (1, 1, NAN),
        (1, 1, None),
        (1, None, 1.0),
        (999, 1, 1.0),
        (1, 999, 1.0),
        (2, 2, INF),
    ]


def write_all_tables(output_dir: Path) -> None:
    """Write every table as one Parquet file."""
    rng = np.random.default_rng(5)

    def write(name: str, rows: list[tuple], **fields) -> None:
        schema = pa.schema(fields)
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), schema=schema),
            output_dir / f"{name}.parquet",
        )

    write(
        "observations",
        make_observations(rng),
        row_id=LONG,
        source_id=LONG,
        measured_at=TIME,
        features=VECTOR,
        cls=INT,
    )
    write(
        "row_arrivals",
        row_arrivals(rng),
        **{
            "arrival_id": LONG,
            "row_id": LONG,
            "source_id": LONG,
            "sent_at": TIME,
            "received_at": TIME,
        },
        **{"withdrawn": pa.bool_(), "features": VECTOR},
    )
    write("csv_lines", csv_lines(rng), **LINE_FIELDS)
    write("labeled_lines", labeled_lines(rng), **LINE_FIELDS)
    feature_types = [
        DOUBLE,
        DOUBLE,
        pa.float32(),
        pa.int16(),
        INT,
        LONG,
        pa.decimal128(9, 3),
        TEXT,
    ]
    write(
        "typed_rows",
        typed_rows(),
        row_id=LONG,
        **{f"x{i}": dtype for i, dtype in enumerate(feature_types, 1)},
    )
    write("wide_rows", wide_rows(rng), row_id=LONG, features=VECTOR)
    write("cell_entries", cell_entries(rng), row_id=LONG, col_id=LONG, amount=DOUBLE)
    columns = [
        (1000 + i, i * 7 % 600, [None, " Ä ", "same"][i % 3]) for i in range(600)
    ]
    write("sparse_columns", columns, col_id=LONG, col_index=INT, col_name=TEXT)
    models = block_models(rng)
    write(
        "block_models",
        models,
        model_name=TEXT,
        col_clusters=pa.list_(INT),
        prototypes=pa.list_(VECTOR),
    )
    write(
        "map_units",
        map_units(rng),
        unit_id=LONG,
        map_name=TEXT,
        grid_row=INT,
        grid_col=INT,
        point=VECTOR,
    )
    string_fields = dict.fromkeys(
        ["request_name", "model_name", "kernel", "step_order"], TEXT
    )
    write(
        "fit_requests",
        FIT_REQUESTS,
        **string_fields,
        iterations=INT,
        t_max=DOUBLE,
        t_min=DOUBLE,
    )
    vectors = rng.normal(0, 0.1, (200, 64)).tolist()
    embeddings = list(
        enumerate([*vectors, *vectors[:9], *make_invalid_variants(vectors[0])])
    )
    write("embeddings", embeddings, vec_id=LONG, embedding=pa.list_(pa.float32()))
    write(
        "lineitem",
        make_order_lines(rng),
        l_orderkey=LONG,
        l_partkey=LONG,
        l_quantity=DOUBLE,
    )
    write(
        "orders",
        [(key, None if key == 41 else key % 20) for key in range(45)],
        o_orderkey=LONG,
        o_custkey=LONG,
    )
    brands = ["Acme", "acme", "Acme ", "", "Bolt", "Zed", "Acme", None, "Öl", "Unsold"]
    write("part", list(enumerate(brands)), p_partkey=LONG, p_brand=TEXT)
