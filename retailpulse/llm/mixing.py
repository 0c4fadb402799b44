"""Mixing sources to target weights under one token budget.

Targets form a tree, here domain, language, source.  The budget runs down the tree by
weight; what a branch cannot use for lack of text goes to its siblings first and only then
to the branches beside its parent.  Each leaf then takes its documents in a seeded random
order, a new order for each epoch, until its tokens are used up.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailpulse.session import cut_lineage

Path = tuple[str | None, ...]

# Share of each domain, and of each language in every domain; what is not listed weighs 1.
TARGETS: Mapping[Path, float] = {
    ("long",): 3.0,
    ("short",): 7.0,
    ("long", "en"): 4.0,
    ("short", "en"): 4.0,
}


def share_out(budget: float, supply: Mapping[Path, float], weights: Mapping[Path, float]) -> dict[Path, float]:
    """Tokens for each leaf: at most its supply, in all the budget or everything there is.

    supply: most tokens each leaf can give.  weights: of any node against its siblings, 1
    if absent; a node of weight 0 gets nothing.
    """
    def most(path: Path) -> float:
        return sum(n for leaf, n in supply.items() if leaf[:len(path)] == path) if weights.get(path, 1.0) > 0 else 0.0

    def down(path: Path, budget: float) -> dict[Path, float]:
        if path in supply:
            return {path: budget}
        children = {leaf[:len(path) + 1] for leaf in supply if leaf[:len(path)] == path}
        room = {child: most(child) for child in children}
        given: dict[Path, float] = {}
        waiting = {child for child in children if room[child] > 0}
        while waiting:
            # Children that want more than they have are settled; the rest share what is left.
            total = sum(weights.get(child, 1.0) for child in waiting)
            short = {c for c in waiting if room[c] <= budget * weights.get(c, 1.0) / total}
            for child in short or waiting:
                given[child] = min(room[child], room[child] if short else budget * weights.get(child, 1.0) / total)
            if not short:
                break
            budget -= sum(room[c] for c in short)
            waiting -= short
        out: dict[Path, float] = {}
        for child, tokens in given.items():
            out |= down(child, tokens)
        return out

    return down((), min(budget, most(())))


def _order(epoch: Column, seed: int) -> Column:
    """A document's place in an epoch of its leaf."""
    return F.xxhash64("_id", epoch, F.lit(seed))


def mix_sources(docs: DataFrame, levels: Sequence[str], budget_share: float = 1.0, weights: Mapping[Path, float] = TARGETS,
                max_epochs: int = 2, seed: int = 17, tokens: Column | None = None, max_leaves: int = 100_000,
                buckets: int = 1024) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, with their ``epoch`` (from 0), in place of a column of that name.

    levels: the columns that form the tree, from the top; nulls are a branch of their
    own.  The budget is ``budget_share`` of all tokens, by default as many as there are, so
    that only weights and shortages leave text out.  A leaf gives at most
    ``max_epochs`` times its text: whole epochs, then the first documents of a further
    one, as long as their tokens fit.  tokens counts those of a row, by default the words
    of ``text``; rows without tokens are not taken.  Equal rows are taken together.
    More than ``max_leaves`` leaves raise ValueError: sources need grouping then.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    docs = docs.drop(*{"epoch"} - set(levels))
    count = F.size(F.array_remove(F.split("text", r"\s+"), "")) if tokens is None else tokens
    small = cut_lineage(docs.select(
        *[F.col(level).cast("string").alias(name) for level, name in zip(levels, names)], "doc_id",
        F.when(F.coalesce(F.length(F.trim("text")), F.lit(0)) > 0, count).otherwise(0).cast("long").alias("_tokens"))
        .where("_tokens > 0").withColumnRenamed("doc_id", "_id"))
    totals = small.groupBy(*names).agg(F.sum("_tokens").alias("n")).limit(max_leaves + 1).collect()
    if len(totals) > max_leaves:
        raise ValueError(f"over {max_leaves} leaves; group the sources first")
    have = {tuple(row[name] for name in names): row["n"] for row in totals}
    budgets = share_out(budget_share * sum(have.values()), {leaf: n * max_epochs for leaf, n in have.items()}, weights)

    rows = [(*leaf, int(n // have[leaf]), int(n % have[leaf])) for leaf, n in budgets.items()]
    schema = ", ".join(f"{name} string" for name in names) + ", _whole int, _rest long"
    plan = F.broadcast(docs.sparkSession.createDataFrame(rows, schema))  # one row a leaf, so at most max_leaves
    same_leaf = lambda a, b: [a[name].eqNullSafe(b[name]) for name in names]

    # Where the last, partial epoch ends: first by ranges of the order, then within one range,
    # so that no task sees a whole leaf.
    step = 2**64 // buckets
    partial = small.join(plan, same_leaf(small, plan)).select(*[small[name] for name in names], "_id", "_tokens", "_whole", "_rest")
    place = _order(F.col("_whole"), seed)
    placed = partial.withColumn("_at", place).withColumn("_range", F.floor(F.col("_at") / step))
    leaf_order = Window.partitionBy(*names).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy(*names, "_range").agg(F.sum("_tokens").alias("n"), F.first("_rest").alias("_rest"))
              .withColumn("_before", F.coalesce(F.sum("n").over(leaf_order), F.lit(0)))
              .where("_before <= _rest and _before + n > _rest"))
    edge = placed.drop("_rest").join(F.broadcast(ranges.withColumnRenamed("_range", "_r")),  # one row a leaf
                                     [*same_leaf(placed, ranges), F.col("_range") == F.col("_r")])
    within = Window.partitionBy(*[ranges[name] for name in names]).orderBy("_at")
    ends = (edge.select(*[ranges[name] for name in names], "_at", "_rest", (F.col("_before") + F.sum("_tokens").over(within)).alias("_used"))
            .groupBy(*names).agg(F.min(F.when(F.col("_used") > F.col("_rest"), F.col("_at"))).alias("_end")))
    plan = F.broadcast(cut_lineage(plan.join(ends, same_leaf(plan, ends), "left").select(*[plan[name] for name in names], "_whole", "_end")))

    keyed = docs.withColumns({name: F.col(level).cast("string") for level, name in zip(levels, names)}).withColumn("_id", F.col("doc_id"))
    taken = F.when(_order(F.col("_whole"), seed) < F.col("_end"), F.col("_whole") + 1).otherwise(F.col("_whole"))
    epochs = F.when(F.coalesce(F.length(F.trim("text")), F.lit(0)) > 0, F.filter(F.sequence(F.lit(0), F.lit(max_epochs)), lambda e: e < taken))
    return (keyed.join(plan, same_leaf(keyed, plan)).select(*[docs[c] for c in docs.columns], F.explode(epochs).alias("epoch")))


def with_domain(docs: DataFrame, long_text: int = 4000) -> DataFrame:
    """Add ``domain``: ``long`` for texts of at least ``long_text`` characters, else ``short``."""
    return docs.withColumn("domain", F.when(F.length("text") >= long_text, "long").otherwise("short"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, domain, lang, source, epoch) of the documents that the target mixture takes."""
    docs = with_domain(spark.read.parquet(f"{root}/documents.parquet"))
    return mix_sources(docs, ["domain", "lang", "source"]).select("doc_id", "domain", "lang", "source", "epoch")
