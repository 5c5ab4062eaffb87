"""Connected components by randomised contraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from visitmill.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges (``a``, ``b``) with its ``component``, labelled by an arbitrary member.

    Each iteration labels every node with the id that has the lowest hash among itself and its neighbours, using a
    new seed, then drops edges between equal labels. The graph shrinks by a constant factor in expectation, so even
    a long chain needs only O(log n) iterations. Both sides of each join are materialized so Spark can handle skew.
    """
    edges = materialize(links.select("a", "b"))
    label_maps = []
    while not label_maps or not edges.isEmpty():
        label_maps.append(
            materialize(_assign_component_labels(edges, seed=len(label_maps)))
        )
        edges = materialize(_contract_edges(edges, label_maps[-1]))
    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        final_labels = labels.toDF("component", "final")
        labels = label_map.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component")
        )
    return labels.toDF("node", "component")


def _assign_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    label = when(
        xxhash64("a", lit(seed)) < xxhash64("b", lit(seed)), col("a")
    ).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), label.alias("name")
    )
    return candidates.groupBy("node").agg(
        min_by("name", xxhash64("name", lit(seed))).alias("component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = edges.join(labels.toDF("a", "new_a"), "a").join(
        labels.toDF("b", "new_b"), "b"
    )
    endpoints = [
        least("new_a", "new_b").alias("a"),
        greatest("new_a", "new_b").alias("b"),
    ]
    return relabelled.filter(col("new_a") != col("new_b")).select(*endpoints).distinct()
