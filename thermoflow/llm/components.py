"""Connected components of a table of links, in joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.tasks import save


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): the smallest node that it is linked with over any way.

    Each round a node takes the smallest root among its neighbours', then that
    root's own root, so the ways halve; it ends when nothing changes.
    """
    both = save(links.select("a", "b").union(links.select("b", "a")).distinct(), "components/links")
    roots = save(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("root")), "components/roots")
    while True:
        near = (both.join(roots, both["b"] == roots["node"]).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        closer = roots.join(near, "node").select("node", F.least("root", "near").alias("next"), "root")
        over = roots.select(F.col("node").alias("next"), F.col("root").alias("far"))
        new = save(closer.join(over, "next").select("node", F.least("next", "far").alias("new"), "root"), "components/roots")
        if new.where(F.col("new") < F.col("root")).limit(1).count() == 0:
            return roots
        roots = new.select("node", F.col("new").alias("root"))
