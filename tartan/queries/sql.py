"""Shared fragments for the queries' reference SQL statements.

They implement the definitions cell by cell, without the library's optimizations, and are intended for
DuckDB on small tables.
"""

TEMPERATURE_SCHEDULE_CTE = "schedule AS (SELECT t::INT AS iteration, 8 * pow(0.9 / 8, t / 10) AS temperature FROM range(10) ts(t))"


def is_complete(width: int) -> str:
    """Return a SQL predicate that checks `features` consists of exactly `width` finite numbers."""
    return f"len(features) = {width} AND len(list_filter(features, lambda v: isfinite(v))) = {width}"


def parse_decimal(expr: str) -> str:
    """Return SQL that parses `expr` as a finite decimal, ignoring surrounding spaces and tabs (null if invalid)."""
    pattern = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
    parsed = f"try_cast(trim({expr}, ' ' || chr(9)) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({parsed}) THEN {parsed} END"


def truncate_to_int(expr: str) -> str:
    """Return SQL that truncates `expr` toward zero to a 32-bit integer, saturating on overflow."""
    clamped = f"greatest(least({expr}, 2147483647), -2147483648)"
    return f"CASE WHEN isnan({expr}) THEN 0 WHEN {expr} IS NOT NULL THEN trunc({clamped})::INT END"


def zero_if_below(expr: str, threshold: float) -> str:
    """Return SQL that replaces `expr` with 0 if its absolute value is below `threshold`."""
    return f"CASE WHEN abs({expr}) < {threshold} THEN 0 ELSE {expr} END"


def sq_distance(left: str, right: str) -> str:
    """Return SQL for the squared Euclidean distance between two lists."""
    return f"list_sum(list_transform(list_zip({left}, {right}), lambda p: (p[1] - p[2]) * (p[1] - p[2])))"


OBSERVATIONS = f"SELECT * FROM observations WHERE {is_complete(40)}"
WIDE_ROWS = f"SELECT * FROM wide_rows WHERE {is_complete(1000)}"
CSV_NUMBERS = f"""
    SELECT *, list_transform(string_split(rtrim(raw_text, ','), ','), lambda f: {parse_decimal("f")}) AS features
    FROM csv_lines"""
CSV_ROWS = f"""
    SELECT line_id, file_name, features[:40] AS features
    FROM (SELECT * FROM ({CSV_NUMBERS}) WHERE line_no <> 1 AND {is_complete(41)})"""
LABELED_ROWS = rf"""
    SELECT line_id, numbers[:-2] AS features, {truncate_to_int("numbers[-1]")} AS cls
    FROM (
        SELECT line_id, list_transform(
            regexp_split_to_array(regexp_replace(raw_text, '[;[:space:]]+$', ''), '[;[:space:]]+'),
            lambda f: {parse_decimal("f")}) AS numbers
        FROM labeled_lines)
    WHERE len(numbers) >= 2 AND list_count(numbers) = len(numbers)"""
USAGE_ENTRIES = "SELECT * FROM cell_entries JOIN sparse_columns USING (col_id) WHERE isfinite(amount)"
USAGE_ROWS = f"""
    WITH sums AS (SELECT row_id, col_index, sum(amount) AS amount, count(*) AS n FROM ({USAGE_ENTRIES}) GROUP BY ALL)
    SELECT row_id, list(coalesce(amount, 0) ORDER BY col_index) AS features, sum(n)::BIGINT AS n_entries
    FROM (SELECT DISTINCT row_id FROM sums) CROSS JOIN sparse_columns LEFT JOIN sums USING (row_id, col_index)
    GROUP BY row_id"""
CURRENT_ROWS = f"""
    SELECT * FROM (
        SELECT row_id, arrival_id, CASE WHEN NOT withdrawn THEN features END AS features FROM row_arrivals
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, arrival_id DESC) = 1
        UNION ALL
        SELECT row_id, NULL, features FROM observations ANTI JOIN row_arrivals USING (row_id))
    WHERE {is_complete(40)}"""


def block_models_cte(
    condition: str, rows_sql: str = OBSERVATIONS, key_col: str = "row_id"
) -> str:
    """Build a WITH clause for the block models that match `condition`.

    It defines `blocks`, `cols`, `matrix`, `distances` (per row and cluster, ranked in `choice`), `assigned` and `cells`.
    """
    return f"""
WITH models AS (SELECT * FROM block_models WHERE {condition}),
blocks AS (
    SELECT model_name, k::INT AS row_cluster, l::INT AS col_cluster, prototypes[k + 1][l + 1] AS prototype
    FROM models, unnest(range(len(prototypes))) ks(k), unnest(range(len(prototypes[1]))) ls(l)),
cols AS (
    SELECT model_name, c::INT AS col_index, col_clusters[c + 1] AS col_cluster,
        (row_number() OVER (PARTITION BY model_name ORDER BY col_clusters[c + 1], c) - 1)::INT AS col_pos
    FROM models, unnest(range(len(col_clusters))) cs(c)),
centres AS (
    SELECT model_name, row_cluster, list(prototype ORDER BY col_index) AS centre
    FROM blocks JOIN cols USING (model_name, col_cluster) GROUP BY ALL),
matrix AS ({rows_sql}),
distances AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, {key_col} ORDER BY sq_dist, row_cluster) AS choice
    FROM (SELECT * EXCLUDE (centre), {sq_distance("features", "centre")} AS sq_dist FROM matrix, centres)),
assigned AS (SELECT * FROM distances WHERE choice = 1),
cells AS (
    SELECT * FROM (
        SELECT * EXCLUDE (features), unnest(features) AS cell_value, unnest(range(len(features)))::INT AS col_index
        FROM assigned) JOIN cols USING (model_name, col_index))"""


def block_model_cte(
    model_name: str, rows_sql: str = OBSERVATIONS, key_col: str = "row_id"
) -> str:
    """Build the `block_models_cte` clause for a single named model."""
    return block_models_cte(f"model_name = '{model_name}'", rows_sql, key_col)


def unit_maps_cte(
    condition: str, rows_sql: str = OBSERVATIONS, key_col: str = "row_id"
) -> str:
    """Build a WITH clause defining `units`, `matrix`, `distances` and `placed` for map units that match `condition`."""
    return f"""
WITH units AS (SELECT * FROM map_units WHERE {condition}),
matrix AS ({rows_sql}),
distances AS (
    SELECT *, row_number() OVER (PARTITION BY map_name, {key_col} ORDER BY sq_dist, unit_id) AS choice
    FROM (SELECT {key_col}, units.* EXCLUDE (point), {sq_distance("features", "point")} AS sq_dist FROM matrix, units)),
placed AS (SELECT * FROM distances JOIN matrix USING ({key_col}) WHERE choice = 1)"""


def unit_map_cte(
    map_name: str, rows_sql: str = OBSERVATIONS, key_col: str = "row_id"
) -> str:
    """Build the `unit_maps_cte` clause for a single named map."""
    return unit_maps_cte(f"map_name = '{map_name}'", rows_sql, key_col)
