"""Connected components of an undirected graph held as DataFrames.

Every vertex starts with its own id as label. In each round it takes the
smallest label among its own and its neighbours', and then the label that the
vertex so named has itself. That second step doubles the distance a label
travels each round, so long chains need few rounds. The loop ends only when no
label changes; labels are checkpointed each round so the plan stays short. A
round of a small graph is mostly overhead per task, so the number of tasks
follows the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareflow.session import work_root

EDGES_PER_TASK = 100_000


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(id)``, ``edges(src, dst)`` -> ``(id, component)`` where
    ``component`` is the smallest id in the vertex's component."""
    work_root(vertices.sparkSession)
    links = (
        edges.select("src", "dst")
        .unionAll(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .checkpoint()
    )
    tasks = 1 + links.count() // EDGES_PER_TASK
    links = links.coalesce(tasks)
    labels = vertices.select("id").distinct().coalesce(tasks).withColumn("label", F.col("id"))
    offered = links.groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("label"))
    moving = True
    while moving:
        nearest = (labels.withColumn("old", F.col("label")).unionByName(offered.withColumn("old", F.lit(None)))
                   .groupBy("id").agg(F.min("label").alias("label"), F.min("old").alias("old")).coalesce(tasks))
        follow = nearest.select(F.col("id").alias("via"), F.col("label").alias("further"))
        labels = (nearest.join(follow, nearest.label == follow.via, "left")
                  .select("id", F.least("label", "further").alias("label"), "old").coalesce(tasks).checkpoint())
        moving = not labels.where(F.col("label") != F.col("old")).isEmpty()
        labels = labels.select("id", "label")
        offered = (links.join(labels, links.src == labels.id)
                   .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("label")))
    return labels.select("id", F.col("label").alias("component"))
