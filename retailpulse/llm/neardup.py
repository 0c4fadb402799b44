"""Near-duplicate documents by MinHash signatures and an exact check of word shingles.

Each document has a signature of b-bit MinHash values, cut into chunks.  If two signatures
differ in fewer than (allowed + 1) * chunks places, then by the pigeonhole principle some
chunk differs in at most ``allowed`` places.  So every chunk is filed once for each choice
of places left out, and documents that share a filing are candidates: no pair within that
distance is missed.

Candidates are gathered into clusters through one member of each filing, so that a group
of n copies costs n links and not n * n.  Within a cluster the full shingle sets are
compared in blocks, and the confirmed links make the groups.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.graph import connected_components
from retailpulse.llm.textbytes import mix, shingles, text_blocks, words
from retailpulse.session import cut_lineage

CHUNKS, PLACES, ALLOWED, BITS = 9, 6, 1, 16
SKETCH_WORDS = 4  # of 64 one-bit MinHash values each

_random = np.random.default_rng(23)
_XOR = _random.integers(0, 2**63, CHUNKS * PLACES + 64 * SKETCH_WORDS, dtype=np.uint64)
_TIMES = _random.integers(0, 2**63, len(_XOR), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _least(hashes: np.ndarray, starts: np.ndarray, i: int) -> np.ndarray:
    """MinHash value i of each text, from its shingles."""
    return np.minimum.reduceat((hashes ^ _XOR[i]) * _TIMES[i], starts)


def _filings(signature: np.ndarray) -> np.ndarray:
    """One key for each chunk and choice of ``ALLOWED`` places left out of it."""
    keys = []
    for chunk in range(CHUNKS):
        for left_out in combinations(range(PLACES), ALLOWED):
            key = np.full(len(signature), len(keys) + 1, np.uint64)
            for place in range(PLACES):
                if place not in left_out:
                    key = mix(key * np.uint64(0x100000001B3) + signature[:, chunk * PLACES + place])
            keys.append(key)
    return np.stack(keys, 1)


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()),
                                    pa.array(values.ravel().view(np.int64)))


def document_signatures(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set1, set2, keys, sketch) of every document.

    set1 and set2 are a 128-bit checksum of the shingle set; keys and sketch are empty
    for documents without shingles.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_blocks(batch.column("text"), 1 << 19):
                every, counts = shingles(*words(offsets, data), size)
                # Distinct shingles of each text, in order: sorted by text, then hash.
                text = np.repeat(np.arange(len(counts)), counts)
                order = np.lexsort((every, text))
                every, text = every[order], text[order]
                keep = np.ones(len(every), bool)
                keep[1:] = (every[1:] != every[:-1]) | (text[1:] != text[:-1])
                every, counts = every[keep], np.bincount(text[keep], minlength=len(counts))
                some = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[some]
                sums = np.zeros((2, len(counts)), np.uint64)
                keys = np.zeros((len(some), 0), np.uint64)
                sketch = np.zeros((len(some), SKETCH_WORDS), np.uint64)
                if len(some):
                    sums[0, some] = np.add.reduceat(every, starts)
                    sums[1, some] = np.add.reduceat(mix(every ^ np.uint64(0x5DEECE66D)), starts)
                    n = CHUNKS * PLACES
                    # The upper bits of a minimum are 0 for long texts, so lower ones are taken.
                    keys = _filings(np.stack([_least(every, starts, i) >> np.uint64(24) & np.uint64(2**BITS - 1) for i in range(n)], 1))
                    for bit in range(64 * SKETCH_WORDS):
                        sketch[:, bit // 64] |= (_least(every, starts, n + bit) >> np.uint64(40) & np.uint64(1)) << np.uint64(bit % 64)
                at = np.full(len(counts), -1)
                at[some] = np.arange(len(some))
                at = pa.array(at, mask=at < 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(counts)), pa.array(counts, pa.int64()),
                     *(pa.array(s.view(np.int64)) for s in sums), _lists(keys).take(at), _lists(sketch).take(at)],
                    ["doc_id", "n_shingles", "set1", "set2", "keys", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set1 long, set2 long, keys array<long>, sketch array<long>")


def candidate_clusters(signatures: DataFrame, max_distance: int, rounds: int = 3) -> DataFrame:
    """(node, component) of documents that share filings, through one member of each.

    A member is linked to its filing's first document if their sketches are within
    ``max_distance`` bits.  Those that are not might still belong to any other member, so
    a filing that has such members is gathered again without its first document.  What the
    last round finds is linked whatever its distance: clusters may be too large, never too
    small.
    """
    sketches = signatures.select("doc_id", "sketch")
    filed = signatures.select("doc_id", F.explode("keys").alias("key"))
    shared = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    left = cut_lineage(filed.join(shared, "key").join(sketches, "doc_id"))
    links = signatures.select("doc_id", F.col("doc_id").alias("first")).limit(0)
    for last in [False] * (rounds - 1) + [True]:
        firsts = left.groupBy("key").agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
        distance = F.aggregate(F.zip_with("sketch", "first.sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b))),
                               F.lit(0), lambda s, x: s + x)
        compared = cut_lineage(left.join(firsts, "key").where("doc_id != first.doc_id")
                               .select("key", "doc_id", "sketch", F.col("first.doc_id").alias("first"), distance.alias("distance")))
        near = F.lit(True) if last else F.col("distance") <= max_distance
        links = links.union(compared.where(near).select("doc_id", "first").distinct())
        if not last:
            mixed = (compared.groupBy("key").agg(F.count("*").alias("n"), F.max("distance").alias("farthest"))
                     .where((F.col("n") > 1) & (F.col("farthest") > max_distance)).select("key"))
            left = cut_lineage(compared.select("key", "doc_id", "sketch").join(mixed, "key"))
    return connected_components(links)


def _common_shingles(left: list[np.ndarray], right: list[np.ndarray], at_once: int = 1 << 19) -> np.ndarray:
    """How many shingles each set of ``left`` has in common with each of ``right``.

    Counts come from products of membership matrices.  The sets are sorted, so they are
    read together in ranges of hash values that hold about ``at_once`` shingles each.
    """
    sets = left + right
    ranges = sum(map(len, sets)) // at_once + 1
    edges = np.array([2**64 * i // ranges for i in range(1, ranges)], np.uint64)
    cuts = np.array([[0, *np.searchsorted(s, edges), len(s)] for s in sets])
    both = np.zeros((len(left), len(right)), np.float32)
    for k in range(ranges):
        owner = np.repeat(np.arange(len(sets)), cuts[:, k + 1] - cuts[:, k])
        _, index = np.unique(np.concatenate([s[c[k]:c[k + 1]] for s, c in zip(sets, cuts)]), return_inverse=True)
        # Shingles with one owner are in no intersection.
        common = np.bincount(index)[index] > 1
        index, owner = index[common], owner[common]
        kept, index = np.unique(index, return_inverse=True)
        order = np.argsort(index, kind="stable")
        index, owner = index[order], owner[order]
        for low in range(0, len(kept), 4096):
            a, b = np.searchsorted(index, [low, low + 4096])
            member = np.zeros((len(sets), min(4096, len(kept) - low)), np.float32)
            member[owner[a:b], index[a:b] - low] = 1
            both += member[:len(left)] @ member[len(left):].T
    return both


def _links_in_block(left: list[np.ndarray], right: list[np.ndarray], similarity: int) -> list[tuple[int, int]]:
    """Links between two lists of shingle sets, enough to connect all that are connected."""
    sets, both = left + right, _common_shingles(left, right)
    sizes = np.array([len(s) for s in sets], float)
    union = sizes[:len(left), None] + sizes[None, len(left):] - both
    linked = 100 * both.astype(float) >= similarity * union
    # A breadth-first walk keeps one link for each document it reaches.
    out, seen = [], np.zeros(len(sets), bool)
    for start in range(len(left)):
        if seen[start]:
            continue
        seen[start], waiting = True, [start]
        while waiting:
            at = waiting.pop()
            near = np.flatnonzero(linked[at]) + len(left) if at < len(left) else np.flatnonzero(linked[:, at - len(left)])
            for other in near[~seen[near]].tolist():
                out.append((at, other))
                seen[other] = True
                waiting.append(other)
    return out


def confirmed_links(docs: DataFrame, clusters: DataFrame, size: int, similarity: int, block: int = 1024,
                    block_shingles: int = 1 << 23) -> DataFrame:
    """(a, b): links between documents of a cluster that hold on their full shingle sets.

    clusters: (node, component, n_shingles).  A cluster is cut into blocks of about
    ``block`` documents, fewer if they hold over ``block_shingles`` shingles, and every two
    blocks meet in a task of their own; each gives at most one link for each of its documents.
    """
    parts = F.greatest(F.count("*") / block, F.sum("n_shingles") / block_shingles)
    blocks = clusters.groupBy("component").agg(F.ceil(parts).cast("int").alias("blocks"))
    placed = clusters.join(blocks, "component").select(
        F.col("node").alias("doc_id"), "component", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("own"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_blocks(batch.column("text"), 1 << 19):
                every, counts = shingles(*words(offsets, data), size)
                own = [np.unique(s).tobytes() for s in np.split(every, np.cumsum(counts)[:-1])]
                part = batch.slice(first, len(counts)).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own, pa.binary())], [*part.schema.names, "shingles"])

    placed = docs.select("doc_id", "text").join(placed, "doc_id").mapInArrow(
        sets, "doc_id long, text string, component long, blocks int, own int, shingles binary"
        .replace("text string, ", ""))
    # Blocks i <= j meet as (i, j): a document is in one task for each block of its cluster.
    met = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "doc_id", "shingles")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        i, j = group["i"].iloc[0], group["j"].iloc[0]
        left, right = group[group["own"] == i], group[group["own"] == j]
        links = _links_in_block(*([np.frombuffer(s, np.uint64) for s in side["shingles"]] for side in (left, right)), similarity)
        ids = np.concatenate([left["doc_id"].to_numpy(), right["doc_id"].to_numpy()])
        pairs = ids[np.array(links, int).reshape(-1, 2)]
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return met.groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, similarity: int = 80, max_distance: int = 56) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): groups of near-duplicate documents.

    Two documents are linked if they share at least ``similarity`` percent of their
    distinct shingles of ``size`` words (A-Z read as a-z; a shorter text is one shingle).
    component_id is the least doc_id that links lead to, and only that document is kept.
    Texts that are null or have no word are linked with nothing.  doc_id must be an
    integer; rows that repeat a doc_id are one document if their texts are equal.

    max_distance: how many of the 256 sketch bits of two documents may differ for them to
    be compared; at 80 percent 26 are expected, and over 56 do not occur in practice.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = cut_lineage(document_signatures(docs, size))
    # Documents with equal sets are one: the least id stands for all.
    same = signatures.where("n_shingles > 0").groupBy("set1", "set2").agg(F.min("doc_id").alias("same"))
    first = signatures.join(same, (signatures["doc_id"] == same["same"]) & (signatures["set1"] == same["set1"]), "left_semi")
    first = first.dropDuplicates(["doc_id"])
    sizes = first.select(F.col("doc_id").alias("node"), "n_shingles")
    clusters = cut_lineage(candidate_clusters(first, max_distance).join(sizes, "node"))
    groups = connected_components(confirmed_links(docs.dropDuplicates(["doc_id"]), clusters, size, similarity))
    component = F.coalesce("component", "same", "doc_id")
    return (signatures.select("doc_id", "n_shingles", "set1", "set2").join(same, ["set1", "set2"], "left")
            .join(groups, F.col("same") == F.col("node"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), size=4)
