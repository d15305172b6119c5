"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonstats.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``
    (either direction, repeats allowed). Each round hashes labels along the
    edges to their neighbours and keeps the minimum (a grouped aggregate,
    partial per map task), then shortcuts every label to its own label, which
    roughly halves the remaining distance to the component's minimum.
    Rounds repeat until no label changes. Every round's labels are written
    to the shared checkpoint folder, so a lost executor recomputes one round,
    not the whole history.

    Returns ``node, component, component_size``.
    """
    both = materialize(edges.select(F.col("src"), F.col("dst")).unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).where(F.col("src") != F.col("dst")).distinct(), "components_edges")
    labels = materialize(nodes.select("node").distinct().withColumn("label", F.col("node")),
                         "components_labels")
    while True:
        pushed = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType)
            .alias("old"))
        # Each node keeps its previous label beside the new minimum, so the
        # convergence check reads the checkpointed round instead of a join.
        merged = labels.select("node", "label", F.col("label").alias("old")).unionByName(pushed) \
            .groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        hop = merged.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        jumped = materialize(merged.join(hop, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("label2"), F.col("label"))).alias("label"),
            "old"), "components_labels")
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "node", F.col("label").alias("component"), "component_size")
