"""Connected components for distributed graphs and for small in-memory graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from rare_events.llm.groups import look_up, with_group_aggregates
from rare_events.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce each component to a star graph, given edges from a `node` to a smaller `parent`.

    Alternates large-star and small-star steps (Kiveris et al., 2014). The edge count never grows,
    and the number of iterations is logarithmic in the component size. Each step is materialized to
    truncate lineage.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents_df = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined_df = look_up(edges, grandparents_df, "parent", "node")
    return joined_df.select("node", coalesce("grandparent", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's smallest parent."""
    min_parent_df = with_group_aggregates(
        edges, "node", "parent", smallest=(F.min, "parent")
    )
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return min_parent_df.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints_df = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    is_unresolved = (F.max("is_child") == 1) & (count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each `left`/`right` pair in place; `roots` maps nodes to their component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
