"""Connected components of links between records."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.runtime import stored


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches by the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        if (root[a] == root[b]).all():
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: (id, component).

    ``links`` has the columns a and b. Each id takes the smallest label among
    its neighbours, then the label of that label, until nothing changes.
    """
    links = links.where("a <> b").select("a", "b")
    links = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(links.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("id"), F.least("a", "b").alias("component")), "labels")
    total = F.sum(F.col("component").cast("decimal(38,0)"))
    before, now = None, labels.agg(total).first()[0]
    while before != now:
        near = (links.join(labels.withColumnRenamed("id", "b"), "b").groupBy("a")
                .agg(F.min("component").alias("near")).withColumnRenamed("a", "id"))
        closer = stored(labels.join(near, "id").select("id", F.least("component", "near").alias("component")), "labels")
        ahead = closer.select(F.col("id").alias("component"), F.col("component").alias("ahead"))
        labels = stored(closer.join(ahead, "component").select("id", F.col("ahead").alias("component")), "labels")
        before, now = now, labels.agg(total).first()[0]
    return labels
