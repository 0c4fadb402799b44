"""Near copies among embeddings, by a forest of random projection trees.

The root of a tree has many random directions and deals each vector to the one along which
it reaches farthest.  Cells that are still large are cut again and again at a threshold along
a random direction, the same one for all cells of a level.  Vectors about as far along several
root directions go to all of these, and vectors close to a threshold to both sides, so near
ones are seldom parted, and hardly ever in all trees.  Vectors that share a leaf are compared;
the links found give the groups.

One root replaces up to eleven levels of thresholds, each of which would part some near
vectors and copy others, so copies of a vector hardly grow in number with the table.

Cells are cut only where that saves comparisons, so a crowd of near copies stays whole.
Crowds are met beforehand: vectors within half the permitted angle of one hub are all linked
to each other and need no comparison.  What is left of a large leaf is compared in blocks.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.graph import connected_components
from retailpulse.llm.neighbours import usable_vectors
from retailpulse.llm.vectors import usual_length
from retailpulse.session import bounded_broadcast, cut_lineage

LEVELS = 7  # of a tree that are grown at a time
MOST_BRANCHES = 2048  # of a root
ROOT_ROWS = 1024  # of all vectors, from which the number of branches is set
MOST_CELLS = 4  # that a root deals a vector to, on average


def _matrix(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), float).reshape(len(packed), -1 if len(packed) else 0)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, unit): vectors of length 1, packed as doubles."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["vector"].to_numpy())
                rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
                rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                yield pd.DataFrame({"vec_id": batch["vec_id"], "unit": [row.tobytes() for row in rows + 0.0]})

    return vectors.mapInPandas(run, "vec_id long, unit binary")


def find_hubs(sample: np.ndarray, similarity: float, least: int = 8) -> np.ndarray:
    """Vectors of the sample with at least ``least`` others so near that these are all similar to each other."""
    near = sample @ sample.T >= similarity
    hubs = []
    while len(near) and (counts := near.sum(1)).max() > least:
        hubs.append(int(counts.argmax()))
        near[:, near[hubs[-1]]] = False
    return sample[hubs]


# ---------------------------------------------------------------- trees

def branches(tree: int, count: int, length: int) -> np.ndarray:
    """The random unit directions of a tree's root, as columns."""
    found = np.random.default_rng([tree]).standard_normal((length, count))
    return (found / np.linalg.norm(found, axis=0)).astype(np.float32)


def farthest(units: np.ndarray, along: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, branch) for each branch along which a vector reaches as far as along any, or less by two margins at most."""
    reach = units.astype(np.float32) @ along
    return np.divmod(np.flatnonzero(reach >= reach.max(1, keepdims=True) - np.float32(2 * margin)), along.shape[1])


def count_branches(sample: np.ndarray, wanted: float, margin: float) -> int:
    """How many branches a root gets: about ``wanted``, fewer if vectors lie so close together that most go to many."""
    count = 2 ** int(np.log2(min(max(wanted, 1), MOST_BRANCHES)))
    while count > 1 and len(farthest(sample, branches(0, count, sample.shape[1]), margin)[0]) > MOST_CELLS * len(sample):
        count //= 2
    return count


def directions(tree: int, turn: int, length: int) -> np.ndarray:
    """The random unit directions of a tree's next levels, as columns."""
    found = np.random.default_rng([tree, turn]).standard_normal((length, LEVELS))
    return found / np.linalg.norm(found, axis=0)


def best_cut(along: np.ndarray, margin: float) -> float:
    """The threshold that saves most comparisons; infinite if none saves a tenth without copying over a fifth."""
    best, cut = 0.9, np.inf
    for at in np.quantile(along, np.linspace(0.1, 0.9, 9)):
        left, right = (along <= at + margin).mean(), (along > at - margin).mean()
        if left + right <= 1.2 and left**2 + right**2 < best:
            best, cut = left**2 + right**2, at
    return float(cut)


def grow(along: np.ndarray, margin: float, least: float) -> list[float]:
    """Thresholds of LEVELS levels in heap order, for cells of at least ``least`` rows of the sample."""
    cuts = [np.inf] * (2**LEVELS - 1)
    cells = {0: np.arange(len(along))}
    for node in range(len(cuts)):
        rows, level = cells.pop(node, []), (node + 1).bit_length() - 1
        if len(rows) > least:
            at = along[rows, level]
            cuts[node] = best_cut(at, margin)
            cells[2 * node + 1], cells[2 * node + 2] = rows[at <= cuts[node] + margin], rows[at > cuts[node] - margin]
    return cuts


def descend(along: np.ndarray, cuts: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for each leaf that a row comes to."""
    row, node = np.arange(len(along)), np.zeros(len(along), int)
    for level in range(LEVELS):
        at, cut = along[row, level], cuts[row, node]
        left, right = at <= cut + margin, at > cut - margin
        row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
    return row, node


def leaves_of_forest(units: DataFrame, length: int, trees: int, margin: float, leaf_rows: int, sample_rows: int,
                     roots: int, centre: np.ndarray) -> DataFrame:
    """(vec_id, leaf): the leaves that each vector lies in, one or more in every tree.

    Roots have ``roots`` branches and see vectors from ``centre``.  Only vectors in cells of
    over twice ``leaf_rows`` rows go on from there.  A turn adds LEVELS levels to the cells with over ``leaf_rows`` rows, with thresholds from
    about ``sample_rows`` of each cell's rows.
    """
    def plant(sample: pd.DataFrame) -> pd.DataFrame:
        tree, turn, size = (int(sample[c].iloc[0]) for c in ("tree", "turn", "size"))
        cuts = grow(_matrix(sample["unit"]) @ directions(tree, turn, length), margin, leaf_rows * len(sample) / size)
        planted = sample[["tree", "cell", "turn"]].head(1).assign(cuts=[cuts])
        return planted if np.isfinite(cuts).any() else planted.head(0)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (tree, turn), part in batch.groupby(["tree", "turn"]):
                row, node = descend(_matrix(part["unit"]) @ directions(tree, turn, length), np.stack(part["cuts"].to_numpy()), margin)
                yield part[["tree", "cell", "vec_id", "unit"]].iloc[row].assign(node=node)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = [branches(tree, roots, length) for tree in range(trees)]
        for batch in batches:
            for start in range(0, len(batch), 256):  # few enough for the processor's cache
                part = batch.iloc[start:start + 256]
                seen = _matrix(part["unit"]) - centre
                for tree, along in enumerate(forest):
                    row, branch = farthest(seen, along, margin)
                    yield pd.DataFrame({"tree": tree, "cell": branch, "vec_id": part["vec_id"].to_numpy()[row]})

    where = ["tree", "cell"]
    dealt = cut_lineage(units.mapInPandas(deal, "tree int, cell long, vec_id long"))
    large = bounded_broadcast(dealt.groupBy(*where).count().where(F.col("count") > 2 * leaf_rows).select(*where))
    done = [dealt.join(large, where, "left_anti").select("vec_id", F.xxhash64(*where).alias("leaf"))]
    cells = cut_lineage(dealt.join(large, where, "left_semi").join(units, "vec_id").select(*where, "vec_id", "unit"))
    for turn in itertools.count():
        large = cells.groupBy(*where).agg(F.count("*").alias("size")).where(F.col("size") > leaf_rows)
        drawn = F.pmod(F.xxhash64("vec_id", F.lit(turn)), F.lit(1 << 20)) * F.col("size") < F.lit(sample_rows << 20)
        sample = cells.join(bounded_broadcast(large), where).where(drawn).withColumn("turn", F.lit(turn))
        cuts = cut_lineage(sample.groupBy(*where).applyInPandas(plant, "tree int, cell long, turn int, cuts array<double>"))
        done.append(cells.join(cuts, where, "left_anti").select("vec_id", F.xxhash64(*where).alias("leaf")))
        if cuts.isEmpty():
            break
        routed = cells.join(cuts, where).mapInPandas(route, "tree int, cell long, vec_id long, unit binary, node int")
        cells = cut_lineage(routed.select("tree", F.xxhash64("cell", "node").alias("cell"), "vec_id", "unit"))
    leaves = done[0]
    for more in done[1:]:
        leaves = leaves.unionByName(more)
    return leaves


# ---------------------------------------------------------------- comparison

def _met_before(leaves: list[np.ndarray], leaf: int) -> np.ndarray:
    """Which pairs of vectors share a leaf that comes before this one, so that their link counts there."""
    member = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
    _, place, times = np.unique(every := np.concatenate(leaves), return_inverse=True, return_counts=True)
    kept = (every < leaf) & (times[place] > 1)
    columns, place = np.unique(place[kept], return_inverse=True)
    there = np.zeros((len(leaves), len(columns)), np.float32)
    there[member[kept], place] = 1
    return there @ there.T > 0


def compare(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """For each linked vector of one leaf, or of two blocks of it: its links, and the least id it reaches here.

    Links that count in an earlier leaf are left out, and those of one hub, which are counted as a whole.
    """
    units, block = _matrix(group["unit"]), group["block"].to_numpy()
    short = units.astype(np.float32)
    linked = short @ short.T >= np.float32(similarity - 1e-5)  # all that may be linked
    for exact in (False, True):
        if exact:
            linked = units @ units.T >= similarity
        np.fill_diagonal(linked, False)
        if len(block) and (block != block[0]).any():
            linked &= block[:, None] != block
        some = np.flatnonzero(linked.any(1))
        linked, units, block, group = linked[np.ix_(some, some)], units[some], block[some], group.iloc[some]
    ids, hub, copies = (group[c].to_numpy() for c in ("vec_id", "hub", "copies"))
    least = ids.copy()
    while len(ids) and ((next_ := np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(1))) != least).any():
        least = next_
    if len(ids):
        linked &= ~_met_before(list(group["leaves"]), int(group["leaf"].iloc[0])) & ((hub[:, None] != hub) | (hub < 0))
    return pd.DataFrame({"vec_id": ids, "least": least, "links": linked @ copies if len(ids) else ids})


def _meetings(table: DataFrame, leaf_rows: int) -> DataFrame:
    """Rows of each leaf as groups of two blocks at most; blocks of one hub don't meet.

    Leaves of up to twice ``leaf_rows`` rows stay one group.
    """
    hubs = table.groupBy("leaf", "hub").agg(F.count("*").alias("size"))
    large = hubs.groupBy("leaf").agg(F.sum("size").alias("rows"), F.collect_list(F.struct("hub", F.ceil(F.col("size") / leaf_rows).cast("int").alias("blocks"))).alias("parts"))
    table = table.join(bounded_broadcast(large.where(F.col("rows") > 2 * leaf_rows).drop("rows"), 10_000), "leaf", "left")
    own = F.filter("parts", lambda x: x["hub"] == F.col("hub"))[0]["blocks"]
    table = table.withColumn("block", F.when(F.col("parts").isNull(), 0).otherwise(F.xxhash64("hub", F.pmod(F.xxhash64("vec_id"), own))))
    others = F.filter("parts", lambda x: (x["hub"] != F.col("hub")) | (x["hub"] < 0))
    blocks = F.flatten(F.transform(others, lambda x: F.transform(F.sequence(F.lit(0), x["blocks"] - 1), lambda b: F.xxhash64(x["hub"], b.cast("long")))))
    return (table.withColumn("other", F.explode(F.coalesce(blocks, F.array(F.lit(0).cast("long"))))).drop("parts")
            .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")).drop("other"))


def similar_groups(vectors: DataFrame, similarity: float = 0.95, trees: int = 4, overlap: float = 0.5,
                   leaf_rows: int = 1024, sample_rows: int = 8192, hub_rows: int = 2048) -> DataFrame:
    """(vec_id, n_links, component_id, kept): the vectors with a cosine of at least ``similarity`` to others, grouped.

    vectors: (vec_id, embedding).  n_links counts the other vectors linked directly;
    component_id is the smallest vec_id that links lead to, and kept marks that one.  Links
    are all real; some may be missed, fewer with more ``trees`` and more ``overlap`` (the
    width that goes to both sides of a threshold, in units of the usual distance along a
    direction of two vectors that are just similar).  Null, zero and non-finite vectors, and
    those of another length than most, link with nothing.  Rows without an id are dropped;
    of several rows with one id the one with the smallest vector counts.

    Thresholds are fitted on samples of ``sample_rows`` vectors of a cell and hubs on
    ``hub_rows`` of all; every vector is filed.  Equal vectors are compared once.
    """
    usable = usable_vectors(vectors)
    length = usual_length(usable, "vector")
    ids = vectors.select("vec_id").where(F.col("vec_id").isNotNull()).distinct()
    if not length:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    units = cut_lineage(unit_vectors(usable.where(F.size("vector") == length).groupBy("vec_id").agg(F.min("vector").alias("vector"))))
    distinct = units.groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))

    angle = np.arccos(similarity)
    drawn = _matrix(distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(hub_rows, ROOT_ROWS)).select("unit").toPandas()["unit"])
    inner = np.cos(angle / 2) + 1e-9
    hubs = find_hubs(drawn[:hub_rows], inner)

    def nearest_hub(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = _matrix(batch["unit"]) @ hubs.T if len(hubs) else np.zeros((len(batch), 1))
                yield batch.assign(hub=np.where(near.max(1) >= inner, near.argmax(1), -1))

    distinct = cut_lineage(distinct.mapInPandas(nearest_hub, "unit binary, vec_id long, copies long, hub int"))
    margin = overlap * 2 * np.sin(angle / 2) / np.sqrt(length)
    centre = drawn.mean(0) if len(drawn) else np.zeros(length)
    roots = count_branches(drawn - centre, MOST_CELLS * distinct.count() / leaf_rows, margin)
    leaves = leaves_of_forest(distinct.select("vec_id", "unit"), length, trees, margin, leaf_rows, sample_rows, roots, centre)
    filed = cut_lineage(distinct.join(leaves.groupBy("vec_id").agg(F.collect_list("leaf").alias("leaves")), "vec_id")).withColumn("leaf", F.explode("leaves"))
    found = cut_lineage(_meetings(filed, leaf_rows).groupBy("leaf", "first", "second")
                        .applyInPandas(lambda group: compare(group, similarity), "vec_id long, least long, links long"))

    # The vectors of a hub are linked to each other, and so are equal vectors.
    crowds = distinct.where("hub >= 0").groupBy("hub").agg(F.min("vec_id").alias("least"), F.sum("copies").alias("all"))
    crowded = distinct.join(crowds, "hub").select("vec_id", "least", (F.col("all") - F.col("copies")).alias("links"))
    links = found.unionByName(crowded)
    groups = connected_components(links.select("vec_id", "least"))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    of_distinct = (distinct.join(counts, "vec_id", "left").join(groups.toDF("vec_id", "component"), "vec_id", "left")
                   .select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))
    whole = ids.join(units.join(of_distinct, "unit").drop("unit"), "vec_id", "left")
    return whole.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")) \
                .withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all rows of ``embeddings``."""
    return similar_groups(spark.read.parquet(f"{root}/embeddings.parquet"))
