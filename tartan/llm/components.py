"""Distributed connected components, computed without loading the whole graph into one task or the driver."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tartan.llm.corpus import ScratchStorage, spread_join


def relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each `label` in `df` with that node's label in `labels`, leaving unmatched labels unchanged."""
    joined = spread_join(
        df,
        labels.selectExpr("node AS label", "label AS new_label"),
        ["label"],
        how="left",
    )
    return joined.withColumn("label", F.coalesce("new_label", "label")).select(
        df.columns
    )


def connected_components(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Assign every `node` in the edges (a, b) a `label`: an arbitrary representative node of its component.

    Each iteration contracts every node into its lowest-hash neighbour, unless its own hash is lower. This removes a
    constant fraction of the nodes, so even a long chain converges in a logarithmic number of iterations.
    """
    label_mappings = []
    for iteration in count():
        edges = (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges = scratch.stage(edges, "edges")
        if edges.isEmpty():
            break
        ranked = [
            F.struct(
                F.xxhash64(endpoint, F.lit(iteration)).alias("rank"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        ]
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("lowest")
        )
        node_labels = endpoints.groupBy("node").agg(
            F.min("lowest")["node"].alias("label"), F.count("*").alias("count")
        )
        node_labels = scratch.stage(node_labels, "merged")
        label_mappings.append(node_labels.drop("count"))
        for endpoint in "ab":
            endpoint_labels = node_labels.withColumnRenamed("node", endpoint)
            edges = (
                spread_join(edges, endpoint_labels, [endpoint], counts=endpoint_labels)
                .withColumn(endpoint, F.col("label"))
                .select("a", "b")
            )

    labels = label_mappings.pop() if label_mappings else edges.toDF("node", "label")
    while label_mappings:
        labels = scratch.stage(relabel(label_mappings.pop(), labels), "labels")
    return labels
