"""Connected components of a large graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.common import cut_lineage


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(
        links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    )


def components(links: DataFrame) -> DataFrame:
    """Map every node that has a link to the smallest node it can reach.

    ``links`` has two long columns (a, b); repeats, either direction and self links are
    fine. Each round points neighbours at the smallest node near them, first outward and
    then inward, which halves long chains. Minima are aggregated before the shuffle and
    joined back, so a node with very many links is never gathered in one task.
    """
    links = cut_lineage(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    before = _fingerprint(links)
    while before[0]:
        around = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = around.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        outward = (
            around.join(nearest, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        lowest = outward.groupBy("node").agg(F.min("root").alias("low"))
        inward = (
            outward.join(lowest, "node")
            .where("root != low")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .unionByName(lowest.select("node", F.col("low").alias("root")))
            .distinct()
        )
        links = cut_lineage(inward)
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.select("node", F.col("root").alias("component"))
