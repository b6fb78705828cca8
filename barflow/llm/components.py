"""Connected components by iterative graph contraction. The iteration count is logarithmic in the component size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.common.scratch import materialize


def representative_node(node_col: str) -> Column:
    """Pick the node with the lowest hash in a group. Picking by id would shrink a chain by one node per iteration."""
    return F.min_by(node_col, F.xxhash64(node_col))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in `edges_df` (columns `one`, `other`) with its `component`, identified by a member node."""
    edges_df = materialize(edges_df.select("one", "other"))
    contractions = []
    while not contractions or not edges_df.isEmpty():
        adjacency_df = edges_df.selectExpr(
            "stack(4, one, one, one, other, other, one, other, other) AS (node, neighbour)"
        )
        mapping_df = materialize(
            adjacency_df.groupBy("node").agg(
                representative_node("neighbour").alias("component")
            )
        )
        contractions.append(mapping_df)
        cross_edges_df = relabel(
            relabel(edges_df, "one", mapping_df), "other", mapping_df
        ).filter(F.col("one") != F.col("other"))
        edges_df = materialize(cross_edges_df.distinct())
    labels_df = contractions.pop()
    for mapping_df in reversed(contractions):
        labels_df = materialize(relabel(mapping_df, "component", labels_df))
    return labels_df


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component, leaving unlabeled nodes unchanged.

    `labels_df` should be materialized so that AQE can split the skewed partition of a large component across tasks.
    """
    joined_df = df.join(
        labels_df.select(
            F.col("node").alias(column), F.col("component").alias("_label")
        ),
        column,
        "left",
    )
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(df.columns)
