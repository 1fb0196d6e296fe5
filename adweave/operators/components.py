"""Connected components of a graph stored as an edge list.

The graph is contracted until no edges remain, following Bögeholz, Brand and Todor, "In-database
connected component analysis" (2020). Each iteration merges nodes into their neighbours, so the number of
iterations is logarithmic in path length, and fully contracted components need no further work.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from adweave.operators.skew import with_group_aggregates
from adweave.storage import materialize, create_work_folder


def build_star_edges(
    members: DataFrame, scope_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Build edges (`a`, `b`) that link each `node` to the minimum node of its group.

    A group of n members produces n - 1 edges instead of one per pair.
    """
    with_min_node = with_group_aggregates(
        members.select(*scope_cols, *group_cols, "node"),
        [*scope_cols, *group_cols],
        {"a": F.min("node")},
    )
    return with_min_node.filter(col("node") != col("a")).select(
        *scope_cols, "a", col("node").alias("b")
    )


def with_connected_components(
    nodes: DataFrame, edges: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Add `component`, the minimum node in each `node`'s connected component, and `component_size`.

    `nodes` must have one row per node. `edges` holds undirected edges (`a`, `b`) within a scope.
    Node and scope columns must not be null.
    """
    component_aggs = {"component": F.min("node"), "component_size": count("*")}
    components = with_group_aggregates(
        compute_component_labels(edges, scope_cols),
        [*scope_cols, "label"],
        component_aggs,
    ).drop("label")
    singleton_defaults = {
        "component": coalesce("component", "node"),
        "component_size": coalesce("component_size", lit(1)),
    }
    return nodes.join(components, [*scope_cols, "node"], "left").withColumns(
        singleton_defaults
    )


def compute_component_labels(
    edges: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Assign each non-isolated `node` a `label`: a representative node shared by its whole component."""
    with create_work_folder(edges.sparkSession) as work_folder:
        edges = work_folder.keep(_deduplicate_edges(edges, scope_cols))
        mappings: list[DataFrame] = []
        while not mappings or not edges.isEmpty():
            mappings.append(
                work_folder.keep(_choose_labels(edges, scope_cols, len(mappings)))
            )
            edges = work_folder.keep(_contract_edges(edges, mappings[-1], scope_cols))

        labels = mappings.pop()
        for mapping in reversed(mappings):
            final_labels = labels.select(
                *scope_cols, col("node").alias("label"), col("label").alias("final")
            )
            joined = mapping.join(final_labels, [*scope_cols, "label"], "left")
            labels = joined.select(
                *scope_cols, "node", coalesce("final", "label").alias("label")
            )
        return materialize(labels)


def _choose_labels(
    edges: DataFrame, scope_cols: Sequence[str], iteration: int
) -> DataFrame:
    """Label each node with the node that sorts first among itself and its neighbours.

    Even iterations sort by node value, which collapses a star centred on its minimum node in one step.
    Odd iterations sort by hash, which shortens any path by a constant factor.
    """

    def sort_key(node_col: str) -> Column:
        priority = xxhash64(lit(iteration), node_col) if iteration % 2 else lit(0)
        return struct(priority.alias("priority"), col(node_col).alias("label"))

    min_endpoint = least(sort_key("a"), sort_key("b")).alias("first")
    endpoints = edges.select(
        *scope_cols, min_endpoint, explode(array("a", "b")).alias("node")
    )
    return endpoints.groupBy(*scope_cols, "node").agg(
        F.min("first")["label"].alias("label")
    )


def _contract_edges(
    edges: DataFrame, labels: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    for endpoint in ("a", "b"):
        labelled = edges.join(
            labels.withColumnRenamed("node", endpoint), [*scope_cols, endpoint]
        )
        edges = labelled.drop(endpoint).withColumnRenamed("label", endpoint)
    return _deduplicate_edges(edges, scope_cols)


def _deduplicate_edges(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        *scope_cols, least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
