"""Connected groups of linked documents, found by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelab.storage import new_run_dir, write_table


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``), the smallest node reachable.

    Each step takes the smallest label among the neighbours and then follows
    that label's own label, so long chains shrink by half or more a step.  Every
    step is written to the shared folder, which keeps the lineage short.
    Nodes without a link are not listed.
    """
    folder = new_run_dir(links.sparkSession, "components")
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = write_table(both.where("a IS NOT NULL AND b IS NOT NULL").distinct(), f"{folder}/edges")
    labels = write_table(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("component")),
        f"{folder}/labels-0",
    )
    step = 0
    while True:
        step += 1
        near = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        best = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("via")
        )
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        labels = write_table(
            best.join(jump, "via").select("node", "before", F.least("via", "far").alias("component")),
            f"{folder}/labels-{step}",
        )
        if labels.where("component <> before").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
