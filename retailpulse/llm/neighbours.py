"""Approximate nearest neighbours with an inverted multi-index.

Vectors are scaled to length 1 and cut into two halves; each half has its own centroids.
A vector is filed under the pair of its halves' nearest centroids, so k centroids a half
give k * k fine cells.  A query visits the cells in the order of their summed distance,
taken from a heap, until they hold enough candidates, and those are ranked by the exact
cosine of the original vectors.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailpulse.session import cut_lineage


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, vector as doubles) without null, zero or non-finite vectors."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(vector).isNotNull() & F.col("vec_id").isNotNull())
            .select("vec_id", values.alias("vector"))
            .where(finite & F.exists("vector", lambda x: x != 0)))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centroids."""
    return (rows**2).sum(1)[:, None] - 2 * rows @ centroids.T + (centroids**2).sum(1)


def fit_centroids(rows: np.ndarray, k: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """k-means centroids of the rows; fewer if there are fewer distinct rows."""
    rng = np.random.default_rng(seed)
    distinct = np.unique(rows, axis=0)
    centroids = distinct[rng.choice(len(distinct), min(k, len(distinct)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(rows, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        sizes = np.bincount(nearest, minlength=len(centroids))
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def cells_by_distance(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) in rising order of left[i] + right[j]."""
    a, b = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, seen = [(left[a[0]] + right[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (left[a[x]] + right[b[y]], x, y))


def _best_of_block(queries: pd.DataFrame, block: pd.DataFrame, width: int, neighbours: int) -> pd.DataFrame:
    """The nearest vectors of each query in one block of the index, in its visited cells."""
    if not len(queries) or not len(block):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    a, b = _unit(np.stack(queries["vector"].to_numpy())), _unit(np.stack(block["vector"].to_numpy()))
    ids, asked = block["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    visited = np.zeros((len(a), width), bool)
    visited[np.repeat(np.arange(len(a)), queries["columns"].map(len)), np.concatenate(queries["columns"].to_numpy())] = True
    close = np.where(visited[:, block["column"].to_numpy()] & (ids != asked[:, None]), a @ b.T, -np.inf)
    k = min(neighbours, len(b))
    # Matrix products of equal vectors may differ in the last bit, so whatever comes
    # near the k-th place is scored again, row by row.
    limit = np.partition(close, -k, axis=1)[:, -k] - 1e-9
    q, v = np.nonzero((close >= limit[:, None]) & np.isfinite(close))
    out = pd.DataFrame({"query_id": asked[q], "vec_id": ids[v], "score": (a[q] * b[v]).sum(1)})
    out = out.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return out.groupby("query_id").head(neighbours)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, centroids: int = 32,
                    sample_rows: int = 20_000, share: float = 0.5, block_rows: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors of each query, by cosine.

    vectors: (vec_id, embedding); queries: the vec_ids to search for, each against all
    other rows.  Rank 1 is the nearest; equal scores go by the smaller vec_id.  Queries
    take whole cells until these hold ``share`` of the distinct vectors and at least
    ``block_rows`` of them, so small tables are searched completely.  Embeddings without
    much structure need a large share for a good recall; clustered ones a small one.

    The centroids are fitted on at most ``sample_rows`` vectors, those with the smallest
    hashes; every vector is indexed.  Null, zero and non-finite vectors take no part.  Of
    equal vectors only the first ``neighbours`` + 1 ids can be in a result, so no more
    are filed; that keeps results exact.  Repeated rows of a vec_id count once.  Index
    and queries meet in blocks of about ``block_rows`` rows each, whatever a cell holds.
    """
    clean = usable_vectors(vectors).dropDuplicates(["vec_id"])
    of_equals = Window.partitionBy("vector").orderBy("vec_id")
    filed = cut_lineage(clean.withColumn("n", F.row_number().over(of_equals)).where(F.col("n") <= neighbours + 1).drop("n"))
    asked = clean.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")

    sample = filed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toPandas()["vector"]
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = _unit(np.stack(sample.to_numpy()))
    half = (rows.shape[1] + 1) // 2
    # A one-dimensional vector has an empty second half: one centroid, no distance.
    books = [fit_centroids(part, centroids) if part.shape[1] else np.zeros((1, 0)) for part in (rows[:, :half], rows[:, half:])]
    height, width = map(len, books)

    def halves(column: pd.Series) -> list[np.ndarray]:
        unit = _unit(np.stack(column.to_numpy()))
        return [_distances(part, book) for part, book in zip((unit[:, :half], unit[:, half:]), books)]

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                left, right = halves(batch["vector"])
                yield batch.assign(row=left.argmin(1), column=right.argmin(1))

    index = cut_lineage(filed.mapInPandas(file, "vec_id long, vector array<double>, row int, column int"))
    # At most centroids ** 2 numbers, whatever the size of the table.
    sizes = np.zeros((height, width), np.int64)
    for cell in index.groupBy("row", "column").count().collect():
        sizes[cell["row"], cell["column"]] = cell["count"]
    enough = max(share * sizes.sum(), block_rows)
    blocks = -(-sizes.sum(1) // block_rows)
    query_blocks = -(-asked.count() // block_rows)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each query and block that holds some of its cells."""
        for batch in batches:
            if not len(batch):
                continue
            out = []
            for query_id, vector, left, right in zip(batch["vec_id"], batch["vector"], *halves(batch["vector"])):
                columns: dict[int, list[int]] = {}
                found = 0
                for i, j in cells_by_distance(left, right):
                    if sizes[i, j]:
                        columns.setdefault(i, []).append(j)
                        found += sizes[i, j]
                        if found > enough:
                            break
                out += [(query_id, vector, i, own, block) for i, own in columns.items() for block in range(blocks[i])]
            yield pd.DataFrame(out, columns=["query_id", "vector", "row", "columns", "block"])

    def rank(visits: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return _best_of_block(visits, block, width, neighbours)

    by_row = F.array(*[F.lit(int(n)) for n in blocks])
    placed = (index.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.get(by_row, "row")).cast("int"))
              .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(max(0, query_blocks - 1))))))
    visits = (asked.mapInPandas(visit, "query_id long, vector array<double>, row int, columns array<int>, block int")
              .withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(max(1, query_blocks))).cast("int")))
    where = ["row", "block", "query_block"]
    found = visits.groupBy(*where).cogroup(placed.groupBy(*where)).applyInPandas(rank, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str, every: int = 50) -> DataFrame:
    """The five nearest vectors of every row of ``embeddings`` whose vec_id ``every`` divides."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0))
