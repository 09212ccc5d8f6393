"""Sample by a seeded hash of `row_id`, so results are deterministic regardless of partitioning or task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of scan tasks for a fixed-size sample. Each task sends its local top N rows to the final merge.
MAX_DRAW_TASKS = 4096


def draw_key(seed: int, stream: int = 0) -> Column:
    """Hash `row_id` to a uniform value in [0, 1) that is independent across seeds and streams."""
    return F.expr(
        f"shiftrightunsigned(xxhash64({seed:d}L, {stream:d}, row_id), 11) / {2**53}D"
    )


def sample_by_lowest_key(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample uniformly without replacement by taking the `size` rows with the lowest `draw_key`, in key order."""
    keyed_df = rows.withColumn("draw_key", draw_key(seed)).coalesce(MAX_DRAW_TASKS)
    # Coalesce to one partition so that the top-N merge runs on an executor and only the final sample is collected.
    return keyed_df.orderBy("draw_key", "row_id").limit(size).coalesce(1)


def sample_rows(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows, or all rows if there are fewer, numbered from 0 in `draw_no`."""
    sample_index = F.expr("row_number() OVER (ORDER BY draw_key, row_id) - 1")
    return (
        sample_by_lowest_key(rows, size, seed)
        .withColumn("draw_no", sample_index)
        .drop("draw_key")
    )


def sample_fraction(rows: DataFrame, share: float, seed: int) -> DataFrame:
    """Return a Bernoulli sample that includes each row with probability `share`."""
    return rows.filter(draw_key(seed) < share)
