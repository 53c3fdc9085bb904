"""Connected groups of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): for each linked node the smallest node that it reaches.

    ``links`` has two columns of node ids; order, repeats and self-links do not matter, and
    links with a null end are ignored. Every round points the larger neighbours of a node,
    then its smaller ones, at the smallest neighbour, until each group is a star; the number
    of rounds grows with the logarithm of the longest path. Neighbourhoods are only reduced
    to their least and greatest node, never gathered, and each round is a written table.
    """
    a, b = links.columns
    pairs = (links.where(F.col(a) != F.col(b))
             .select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")))
    while True:
        pairs = stage(pairs.distinct(), "links")
        both = pairs.select(F.col("low").alias("node"), F.col("high").alias("other")).union(pairs.select("high", "low"))
        near = stage(both.groupBy("node").agg(F.min("other").alias("least"), F.max("other").alias("most")), "nodes")
        centre = F.col("least") > F.col("node")
        leaf = (F.col("least") == F.col("most")) & (F.col("most") < F.col("node"))
        if near.where(~(centre | leaf)).isEmpty():
            return near.select("node", F.least("node", "least").alias("component"))
        # larger neighbours go to the least of the node and its neighbours
        goal = near.select("node", F.least("node", "least").alias("goal"))
        wide = stage(both.where(F.col("other") > F.col("node")).join(goal, "node")
                     .select(F.col("goal").alias("low"), F.col("other").alias("high")).distinct(), "links")
        # then smaller neighbours, and the node itself, go to the least of them
        goal = stage(wide.groupBy("high").agg(F.min("low").alias("goal")), "nodes")
        pairs = (wide.join(goal, "high").where(F.col("low") != F.col("goal"))
                 .select(F.col("goal").alias("low"), F.col("low").alias("high"))
                 .union(goal.select("goal", "high")))
