"""Hard negatives for contrastive training: rows of another label that score nearly as high.

Anchors meet all rows in blocks.  Within a block the anchors are joined by a minimum
spanning tree and visited from its root.  The score of a row at an anchor can differ from
its score at the parent anchor by at most the distance of the two anchors times the row's
length, so the scores at the parent bound those at the child, and only rows whose bounds
reach the wanted range of scores are scored again.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retailpulse.llm.vectors import all_finite, usual_length
from retailpulse.session import cut_lineage


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """(point, parent, distance) of a minimum spanning tree, parents first; the root's parent is -1."""
    squares = (points**2).sum(1)
    nearest, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    nearest[0], out = 0.0, []
    for _ in range(len(points)):
        at = int(nearest.argmin())
        out.append((at, int(parent[at]), float(np.linalg.norm(points[at] - points[parent[at]])) if parent[at] >= 0 else 0.0))
        distance = np.maximum(squares + squares[at] - 2 * points @ points[at], 0)
        nearer = distance < nearest
        nearest[nearer], parent[nearer] = distance[nearer], at
        nearest[at] = np.inf
        squares[at] = np.inf  # a visited point never becomes the nearest again
    return out


class BoundedScores:
    """Scores of a block's rows at one anchor after the other, exact where asked for, else within bounds."""

    def __init__(self, rows: np.ndarray, anchors: np.ndarray) -> None:
        self.rows, self.anchors = rows, anchors
        self.lengths = np.linalg.norm(rows, axis=1)
        self.kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def visit(self) -> Iterator[int]:
        """Each anchor, with bounds taken over from its parent; a parent's bounds go when all its children have them."""
        tree = spanning_tree(self.anchors)
        waiting = np.bincount([parent for _, parent, _ in tree if parent >= 0], minlength=len(tree))
        for at, parent, distance in tree:
            self.anchor = self.anchors[at]
            if parent < 0:
                self.low = self.high = self.rows @ self.anchor
            else:
                low, high = self.kept[parent]
                # The margin covers rounding of the lengths; scores are whole numbers.
                reach = distance * self.lengths * (1 + 1e-9) + 0.5
                self.low, self.high = low - reach, high + reach
                waiting[parent] -= 1
                if not waiting[parent]:
                    del self.kept[parent]
            yield at
            if waiting[at]:
                self.kept[at] = self.low, self.high

    def within(self, low: float, high: float, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the rows of ``among`` (a mask) that score from low to high."""
        places = np.flatnonzero(among & (self.high >= low) & (self.low <= high))
        open_ = places[self.low[places] != self.high[places]]
        if 2 * len(open_) > len(self.rows):  # cheaper than picking them out
            self.low = self.high = self.rows @ self.anchor
        elif len(open_):
            self.low[open_] = self.high[open_] = self.rows[open_] @ self.anchor
        exact = self.low[places]
        inside = (exact >= low) & (exact <= high)
        return places[inside], exact[inside]


def _first(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Of places and their scores, the order numbers of the first: higher scores, then smaller ids."""
    if len(scores) > most:
        limit = np.partition(scores, -most)[-most]
        kept = np.flatnonzero(scores >= limit)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[places[kept]], -scores[kept]))][:most]


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float)


def _positives(anchors: pd.DataFrame, rows: pd.DataFrame, most: int) -> Iterator[tuple]:
    """The best rows of each anchor's own label in one block."""
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    scores = BoundedScores(_stacked(rows["vector"]), _stacked(anchors["vector"]))
    for at in scores.visit():
        others = (labels == own_labels[at]) & (ids != own_ids[at])
        # Some rows that should score high set a limit that the best ones must reach.
        likely, least = np.flatnonzero(others), -np.inf
        if len(likely) > most:
            likely = likely[np.argpartition(scores.low[likely], -most)[-most:]]
            mask = np.zeros(len(ids), bool)
            mask[likely] = True
            least = scores.within(-np.inf, np.inf, mask)[1].min()
        places, exact = scores.within(least, np.inf, others)
        for k in _first(places, exact, ids, most):
            yield own_ids[at], ids[places[k]], int(exact[k])


def _negatives(anchors: pd.DataFrame, rows: pd.DataFrame, most: int, window: tuple[int, int]) -> Iterator[tuple]:
    """For each anchor and positive, the best rows of other labels in the positive's range of scores in one block."""
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    positives, positive_scores = anchors["positive_ids"].to_numpy(), anchors["positive_scores"].to_numpy()
    scores = BoundedScores(_stacked(rows["vector"]), _stacked(anchors["vector"]))
    for at in scores.visit():
        others = labels != own_labels[at]
        for positive, score in zip(positives[at], positive_scores[at]):
            # In whole numbers: window[0] * score <= 100 * found <= window[1] * score.
            low, high = -(-window[0] * int(score) // 100), window[1] * int(score) // 100
            if low <= high:
                places, exact = scores.within(low, high, others)
                for k in _first(places, exact, ids, most):
                    yield own_ids[at], positive, int(score), ids[places[k]], int(exact[k])


def _in_blocks(anchors: DataFrame, rows: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], Iterator[tuple]],
               schema: str, anchor_rows: int, block_rows: int) -> DataFrame:
    """search() over every block of anchors and every block of rows."""
    anchor_blocks, row_blocks = -(-anchors.count() // anchor_rows) or 1, -(-rows.count() // block_rows) or 1
    names = [field.split()[0] for field in schema.split(", ")]

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("anchor_block", "row_block"))

    def run(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(search(some, block) if len(some) and len(block) else [], columns=names)

    anchors = anchors.toDF(*anchors.columns)  # columns of their own, as both sides come from one table
    return (dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
            .cogroup(dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)).applyInPandas(run, schema))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
                   anchor_rows: int = 1024, block_rows: int = 8192) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), rank 1 first.

    vectors: (vec_id, label, vector of whole numbers); anchors: the vec_ids to search for.
    A score is the inner product with the anchor, exact up to 2**52; equal scores go by the
    smaller vec_id.  An
    anchor's positives are its ``positives`` best other rows of the same label.  For each, the
    ``negatives`` best rows of other labels that score from ``window[0]`` to ``window[1]``
    percent of the positive's score are returned; a positive that scores below 0 has none.

    Every anchor meets every row, whatever the labels, in blocks of about ``anchor_rows`` by
    ``block_rows`` rows, so a label that most rows have fills no task.  Rows without id, label
    or vector, and vectors of another length than most, take no part.  Of several rows with
    one vec_id the one with the smallest label, then vector, counts.
    """
    length = usual_length(vectors, "vector")
    complete = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") == length))
    one = complete.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector")
    rows = cut_lineage(one)
    asked = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")

    near = _in_blocks(asked, rows, lambda some, block: _positives(some, block, positives),
                      "anchor_id long, positive_id long, positive_score long", anchor_rows, block_rows)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("n", F.row_number().over(best)).where(F.col("n") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))
    asked = cut_lineage(asked.join(near, "vec_id").select("*", F.col("found.positive_id").alias("positive_ids"), F.col("found.positive_score").alias("positive_scores")).drop("found"))

    hard = _in_blocks(asked, rows, lambda some, block: _negatives(some, block, negatives, window),
                      "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", anchor_rows, block_rows)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_hard_negatives(embeddings: DataFrame, every: int = 100, steps: int = 256) -> DataFrame:
    """Hard negatives of every row of (vec_id, embedding, label) whose vec_id ``every`` divides.

    Entries count in steps of 1 / ``steps``; vectors with null or non-finite entries take no part.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * steps).cast("long"))
    rows = embeddings.where(F.coalesce(all_finite("embedding"), F.lit(False))).select("vec_id", "label", whole.alias("vector"))
    return hard_negatives(rows, rows.where(F.col("vec_id") % every == 0))
