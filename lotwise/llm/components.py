"""Connected components by alternating small-star and large-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.operators.joins import skew_join
from lotwise.storage import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each connected non-root node (``member``) to the smallest node in its component (``root``).

    ``pairs_df`` is an edge list with two columns of the same orderable type. Neighbours are aggregated with
    ``min`` and never collected, so there is no limit on node degree.
    """
    oriented_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("member"),
        F.least(*pairs_df.columns).alias("root"),
    )
    edges_df = checkpoint(oriented_df.filter("member != root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_large_star(_small_star(edges_df)).distinct())
    return edges_df


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = skew_join(
        edges_df,
        edges_df.groupBy("member").agg(F.min("root").alias("least")),
        ["member"],
    )
    return joined_df.selectExpr(
        "IF(root = least, member, root) AS member", "least AS root"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_root_df = (
        edges_df.groupBy("member")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("member", "root")
    )
    return skew_join(edges_df, min_root_df, ["root"], "left").selectExpr(
        "member", "coalesce(least, root) AS root"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, member, true, root, false) AS (node, hangs)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("any(hangs) AND count(*) > 1").alias("inner"))
        .filter("`inner`")
        .count()
        == 0
    )
