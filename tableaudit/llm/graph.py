"""Connected components of a link table, by contraction in Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.common import cut


def scramble(x: Column) -> Column:
    """A one-to-one map of 64-bit integers that breaks up runs of neighbouring ids."""
    for shift, step in ((F.shiftleft, 13), (F.shiftrightunsigned, 7), (F.shiftleft, 17)):
        x = x.bitwiseXOR(shift(x, step))
    return x


def connected_components(links: DataFrame) -> DataFrame:
    """Label every id that occurs in links (a, b) with the smallest id it is connected to.

    Each turn maps every node to the smallest of its neighbours and itself, and
    replaces the links by those between the images, until none is left. Nodes are
    compared by scrambled ids, so that a chain of rising ids shrinks by a constant
    share as well. Links and labels stay in Spark; a node with very many links is
    one row per task before any shuffle, and the joins meet stored tables, which
    lets adaptive execution split a crowded key.

    Returns id, component. An empty link table gives an empty result; links from a
    node to itself and links with a null end are ignored.
    """
    links = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).where("a != b")
    links = cut(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().select(
        F.col("a").alias("id"), scramble(F.col("a")).alias("a"), scramble(F.col("b")).alias("b")))
    up = cut(links.groupBy("id", "a").agg(F.min("b").alias("m")).select("id", "a", F.least("a", "m").alias("up")))
    labels = up.select("id", F.col("up").alias("root"))
    while True:
        up = up.select("a", "up")
        links = cut(links.join(up, "a").join(up.toDF("b", "b2"), "b").where("up != b2")
                    .select(F.col("up").alias("a"), F.col("b2").alias("b")).distinct())
        if links.isEmpty():
            break
        up = cut(links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("up")))
        labels = labels.join(up, labels["root"] == up["a"], "left").select("id", F.coalesce("up", "root").alias("root"))
    labels = cut(labels)
    least = cut(labels.groupBy("root").agg(F.min("id").alias("component")))
    return labels.join(least, "root").select("id", "component")
