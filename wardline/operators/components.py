"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.sources import scratch


def _choose_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours under a random ordering of the nodes."""
    sort_key_sql = f"struct(xxhash64({seed}, {{0}}) AS place, {{0}} AS node)".format
    endpoints_df = edges_df.selectExpr(
        "explode(array(source, target)) AS node",
        f"least({sort_key_sql('source')}, {sort_key_sql('target')}) AS first",
    )
    return endpoints_df.groupBy("node").agg(F.min("first")["node"].alias("label"))


def _relabel(edges_df: DataFrame, labels_df: DataFrame, endpoint_col: str) -> DataFrame:
    return (
        edges_df.join(labels_df.withColumnRenamed("node", endpoint_col), endpoint_col)
        .drop(endpoint_col)
        .withColumnRenamed("label", endpoint_col)
    )


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loop_edges_df = edges_df.filter("source <> target")
    return non_loop_edges_df.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in an undirected graph of bigint (source, target) edges.

    Each iteration merges nodes into their neighbours and continues on the contracted graph. A constant
    fraction of the nodes is eliminated each time, so even a long chain needs only O(log n) iterations.
    Label selection is an aggregation and relabelling is a join, so a high-degree node is split like
    any other skewed key.

    Nodes with no edge to another node are omitted.
    """
    scratch_folder = scratch.new_folder(edges_df.sparkSession, "components")
    labels_by_iteration: list[DataFrame] = []
    remaining_edges_df = scratch.materialize(
        _simplify_edges(edges_df), "edges", scratch_folder
    )
    while not remaining_edges_df.isEmpty():
        labels_df = scratch.materialize(
            _choose_labels(remaining_edges_df, seed=len(labels_by_iteration)),
            "labels",
            scratch_folder,
        )
        labels_by_iteration.append(labels_df)
        contracted_df = _relabel(
            _relabel(remaining_edges_df, labels_df, "source"), labels_df, "target"
        )
        remaining_edges_df = scratch.materialize(
            _simplify_edges(contracted_df), "edges", scratch_folder
        )

    components_df = remaining_edges_df.toDF("node", "component").limit(0)
    for labels_df in reversed(labels_by_iteration):
        label_components_df = components_df.withColumnRenamed("node", "label")
        components_df = labels_df.join(label_components_df, "label", "left").selectExpr(
            "node", "coalesce(component, label) AS component"
        )
    return components_df
