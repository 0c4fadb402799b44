"""The reply network of authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.session import cut_lineage

DELETED_AUTHOR = "[deleted]"


def reply_links(raw: DataFrame) -> DataFrame:
    """(author, replied_to, replies): distinct comments by one author that answer another one.

    The rows of each name are reduced to its distinct authors first, and answers to a post
    find no row, so the only large group is that of a much-answered comment, which the join
    can split, as nothing but a partial count follows.
    """
    known = raw.where(F.col("author").isNotNull() & (F.col("author") != DELETED_AUTHOR))
    written = known.where(F.col("name").isNotNull()).select(F.col("name").alias("parent_id"), F.col("author").alias("replied_to")).distinct()
    answers = known.where(F.col("id").isNotNull()).select("id", "author", "parent_id").distinct()
    pairs = answers.join(written, "parent_id").where(F.col("author") != F.col("replied_to"))
    return pairs.select("id", "author", "replied_to").distinct().groupBy("author", "replied_to").agg(F.count("*").alias("replies"))


def author_influence(raw: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, steps: int = 4) -> DataFrame:
    """Every author's number of replies received and share of all influence in the reply network.

    Influence passes from each author to those they answer, in proportion to the number of
    answers; a share of 1 - damping, and all of the influence of authors who answer nobody,
    is spread evenly.  What is spread evenly is the same for everyone, so it need not be
    known: a unit for each author is passed on, again and again, and what has come to each
    is scaled to a sum of 1 at the end.

    After some steps what is passed shrinks by one factor for all, and the rest of the
    series follows from that factor.  Passing ends when no author departs from it by more
    than ``tolerance`` of what they have.  Lineage is cut after every ``steps`` steps.
    """
    links = reply_links(raw)
    total = links.groupBy("author").agg(F.sum("replies").alias("all"))
    shares = cut_lineage(links.join(total, "author").select("author", "replied_to", "replies", (F.lit(damping) * F.col("replies") / F.col("all")).alias("share")))
    authors = cut_lineage(raw.where(F.col("author") != DELETED_AUTHOR).select("author").distinct())
    state = authors.select("author", F.lit(1.0).alias("influence"), F.lit(1.0).alias("passed"), F.lit(0.0).alias("before"))
    while True:
        for _ in range(steps):
            coming = (shares.join(state.where("passed > 0").select("author", "passed"), "author").groupBy(F.col("replied_to").alias("author"))
                      .agg(F.sum(F.col("passed") * F.col("share")).alias("more")))
            more = F.coalesce("more", F.lit(0.0))
            state = state.join(coming, "author", "left").select(
                "author", (F.col("influence") + more).alias("influence"), more.alias("passed"), F.col("passed").alias("before"))
        state = cut_lineage(state)
        sums = state.agg(F.sum("passed").alias("passed"), F.sum("before").alias("before")).first()
        factor = sums["passed"] / sums["before"] if sums["before"] else 0.0
        apart = state.agg(F.max(F.abs(F.col("passed") - factor * F.col("before")) / F.col("influence"))).first()[0]
        if (apart or 0) < tolerance:
            break
    state = state.select("author", (F.col("influence") + F.col("passed") * (factor / (1 - factor))).alias("influence"))
    everything = state.agg(F.sum("influence")).first()[0]
    received = shares.groupBy(F.col("replied_to").alias("author")).agg(F.sum("replies").alias("reply_count"))
    return state.join(received, "author", "left").select(
        "author", F.coalesce("reply_count", F.lit(0)).cast("long").alias("reply_count"), (F.col("influence") / F.lit(everything)).alias("influence"))
