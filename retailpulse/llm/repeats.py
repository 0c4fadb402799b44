"""Removing byte strings that occur more than once in a corpus.

A document's suffixes are sorted only as deep as the threshold, by radix passes from the
most significant digit on; suffixes still equal at that depth start a repeated string.
Every pass looks at a longer digit and carries on only with suffixes that share theirs.

The first digits are not the first bytes of a suffix but its anchor: of all the strings of
some length within the threshold, the one with the least hash.  Equal strings have equal
anchors, and neighbouring suffixes mostly share one, so a pass handles a *run* of
suffixes with a common anchor as one row.  The last digit is the whole string.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.textbytes import byte_codes, gram_hashes, mix, prefix_sums, text_blocks
from retailpulse.session import cut_lineage

_ANCHOR_CODES, _STRING_CODES = byte_codes(31), byte_codes(37)
_SEGMENT = 1 << 20


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` values in a row, from running minima of aligned blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _runs(offsets: np.ndarray, data: np.ndarray, digit: int, depth: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, start, length, anchor, content) of the runs of suffixes with a common anchor.

    start is the run's first suffix, within its text; content tells apart runs whose
    suffixes differ.  Suffixes shorter than ``depth`` are in no run.
    """
    position = np.uint64(2 * _SEGMENT - 1)
    for low in range(0, max(0, len(data) - depth + 1), _SEGMENT):
        part = data[low:low + _SEGMENT + depth - 1]
        anchors = gram_hashes(prefix_sums(part, _ANCHOR_CODES), digit)
        whole = gram_hashes(prefix_sums(part, _STRING_CODES), depth)
        # The upper bits of the hash decide; its place breaks ties in favour of the first.
        least = _sliding_least(anchors & ~position | np.arange(len(anchors), dtype=np.uint64), depth - digit + 1)
        at = (least & position).astype(np.int64)
        start = np.arange(low, low + len(at))
        text = np.searchsorted(offsets, start, "right") - 1
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
        fits = offsets[text + 1] - start >= depth
        # A run ends where a text has no room for a further whole string.
        new[1:] |= fits[1:] != fits[:-1]
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(at)))
        keep = fits[first]
        first, length = first[keep], length[keep]
        content = mix(whole[first] + np.uint64(3) * whole[first + length - 1] + length.astype(np.uint64))
        yield text[first], start[first] - offsets[text[first]], length, anchors[at[first]], content


def _number_runs(pieces: DataFrame, digit: int, depth: int) -> DataFrame:
    """(anchor, content, row_key, start, length) of all runs of (row_key, start, data)."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, starts = (batch.column(name).to_numpy() for name in ("row_key", "start"))
            for first, offsets, data in text_blocks(batch.column("data")):
                for text, start, length, anchor, content in _runs(offsets, data, digit, depth):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (anchor.view(np.int64), content.view(np.int64), keys[first + text],
                                               starts[first + text] + start, length.astype(np.int32))],
                        ["anchor", "content", "row_key", "start", "length"])

    return pieces.select("row_key", "start", "data").mapInArrow(
        split, "anchor long, content long, row_key long, start long, length int")


def _cut_out(pieces: DataFrame, runs: DataFrame, depth: int) -> DataFrame:
    """(row_key, start, data): the bytes under each run of (row_key, start, length)."""
    spans = runs.groupBy("row_key").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    bytes_of = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"),
        F.substring("data", (s["start"] - F.col("base") + 1).cast("int"), s["length"] + F.lit(depth - 1)).alias("data")))
    inside = F.filter("spans", lambda s: (s["start"] >= F.col("base")) &
                      (s["start"] + s["length"] + F.lit(depth - 1) <= F.col("base") + F.octet_length("data")))
    return (pieces.withColumnRenamed("start", "base").join(spans, "row_key").withColumn("spans", inside)
            .select("row_key", F.inline(bytes_of)).dropDuplicates(["row_key", "start"]))


def repeated_starts(rows: DataFrame, depth: int, digits: tuple[int, ...]) -> DataFrame:
    """(row_key, start, length): runs of suffixes whose first ``depth`` bytes occur again.

    rows: (row_key long, data binary).
    """
    pieces = rows.select("row_key", F.lit(0).cast("long").alias("start"), "data")
    found = None
    for digit in (*digits, depth):
        runs = _number_runs(pieces, digit, depth)
        # Most anchors are unique, which a count of them alone shows.
        shared = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
        runs = cut_lineage(runs.join(shared, "anchor"))
        contents = cut_lineage(runs.groupBy("anchor", "content").agg(
            F.count("*").alias("n"), F.min(F.struct("row_key", "start", "length")).alias("first")))
        again = contents.where("n > 1").select("anchor", "content")
        repeated = runs.join(again, ["anchor", "content"]).select("row_key", "start", "length")
        found = repeated if found is None else found.union(repeated)
        if digit < depth:
            # Runs with equal anchors and different contents may still have some strings in
            # common.  One run of each content goes on to the next digit.
            several = contents.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
            pieces = cut_lineage(_cut_out(pieces, contents.join(several, "anchor").select("first.*"), depth))
    return found


def remove_repeats(docs: DataFrame, depth: int = 200, digits: tuple[int, ...] = (100, 180)) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text) for every document.

    Removes each byte of the UTF-8 texts that lies in a string of ``depth`` bytes which
    also starts at another place, in the same document or another; overlaps count, and
    all is judged on the texts as given.  n_spans is the number of removed runs.  A null
    text counts as empty, and shorter texts stay whole.  Repeated rows are documents like
    any other, so both lose their text.  kept_text holds what is left; bytes of a
    character cut in half become replacement signs there, but not in the checksum.
    """
    # Rows are told apart by id and text, so ids may be null or repeated.
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"))
    rows = rows.select(F.xxhash64("doc_id", "data").alias("row_key"), "doc_id", "data")
    starts = repeated_starts(rows.where(F.octet_length("data") >= depth), depth, digits)
    spans = starts.groupBy("row_key").agg(F.collect_set(F.struct("start", "length")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data, own in zip(batch.column("data"), batch.column("spans")):
                data = np.frombuffer(data.as_buffer(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if own.is_valid and len(own):
                    start, length = own.values.field(0).to_numpy(), own.values.field(1).to_numpy()
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + length + depth - 1, -1)
                gone = np.cumsum(edges)[:-1] > 0
                left = data[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(data), int(gone.sum()), spans, hashlib.sha256(left).hexdigest(), left.decode("utf-8", "replace")))
            columns = zip(*out) if out else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(spans, "row_key", "left").select("doc_id", "data", "spans").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without strings of 200 bytes that occur twice."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet")).drop("kept_text")
