"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """node, root for every node of `links` (two columns of long); one root for each component.

    Each round hangs every node on its least neighbour and then merges it into
    that one, so a star goes in one round and the number of nodes at least
    halves. Only the number of links left comes to the driver.
    """
    links = written(_plain(links.toDF("a", "b")))
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                         .select("node", F.least("node", "least").alias("parent")))
        if labels is None:
            labels = parents.withColumnRenamed("parent", "root")
        else:
            up = parents.withColumnRenamed("node", "root")
            labels = written(labels.join(up, "root", "left").select("node", F.coalesce("parent", "root").alias("root")))
        a, b = parents.toDF("a", "to_a"), parents.toDF("b", "to_b")
        links = written(_plain(links.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))))
    return labels if labels is not None else links.toDF("node", "root")


def _plain(links: DataFrame) -> DataFrame:
    """Each link between two different nodes once."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
