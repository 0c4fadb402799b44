"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.session import cut_lineage


def _to_least(links: DataFrame) -> DataFrame:
    """Link every node's neighbours, and the node itself, to the least among them.

    links: (a, b); neighbours of a are the b in its rows.
    """
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the least node that each linked node reaches.

    links: two columns of ids in any order; repeated links and links of a node to itself
    do no harm, rows with a null are ignored.  Every pass hangs neighbours on the least
    node they see, once upwards and once downwards, so long chains shrink by half or more
    each time; passes end when nothing moves, with one row left for each node.
    """
    a, b = links.columns
    links = cut_lineage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a > b").distinct())
    while True:
        both = links.union(links.select("b", "a").toDF("a", "b"))
        larger = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        up = both.join(larger, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Nodes that are the least of their neighbourhood keep their links by the line above.
        moved = cut_lineage(_to_least(up.where("a > b").distinct()))
        if not links.exceptAll(moved).take(1) and not moved.exceptAll(links).take(1):
            break
        links = moved
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
