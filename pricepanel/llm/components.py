"""Groups of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is the group's least node.

    Each round every node takes the least root among its neighbours, then the
    root of that root, so long chains shorten by half. Rounds end when no root
    changes. Only the two narrow tables are shuffled, minima combine before
    the shuffle, and every round is checkpointed to shared storage.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    ).distinct().checkpoint()
    roots = (
        edges.groupBy(F.col("a").alias("node"))
        .agg(F.min("b").alias("near"))
        .select("node", F.least("node", "near").alias("root"))
        .checkpoint()
    )
    while True:
        offers = (
            edges.join(roots, edges.b == roots.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("root").alias("offer"))
        )
        lower = roots.join(offers, "node").select(
            "node", F.least("root", "offer").alias("root"), F.col("root").alias("old")
        )
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        roots = (
            lower.join(above, "root", "left")
            .select("node", F.coalesce(F.least("root", "above"), "root").alias("root"), "old")
            .checkpoint()
        )
        if not roots.where("root <> old").limit(1).count():
            return roots.select("node", "root")
        roots = roots.select("node", "root")
