"""Packing tokenized documents into sequences of fixed length by minimum bin slack.

Sequences are filled one after the other.  For each, a subset-sum table over the lengths
still to be placed (one bit for each reachable total) gives the fullest combination that
fits; those pieces are placed and removed.  Pieces are dealt at random into groups of
bounded size that are packed independently, so that no task holds all pieces; a group
wastes at most its last sequences.
"""

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.textbytes import text_blocks, word_hashes, word_spans
from retailpulse.session import cut_lineage

END_OF_TEXT = 1
_WORDS_KEPT = 2_000_000
_WORDS_A_TEXT = 200
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
# ASCII signs that end a run of letters.  The bar is left out, as it stands in the names of
# special tokens.
_SIGN = np.isin(np.arange(256), [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "|"])


class WordTokenizer:
    """Token ids of texts, for tokenizers that join nothing across white space and lower A-Z.

    Most words of a corpus come again and again, so every distinct word is tokenized once
    and its ids are looked up by its hash from then on.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_file(path)
        # Words of a-z alone need no normalizing and no splitting, which take half the time.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = WhitespaceSplit()
        self.mark = "|"
        [self.mark_id] = self._encode(self.tokenizer, [self.mark])
        self._forget()

    @staticmethod
    def _encode(tokenizer, texts: list[str]) -> np.ndarray:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array([i for encoding in found for i in encoding.ids], np.uint32)

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # in order; starts and lengths go with them
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode_words(self, tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and the number of ids of each."""
        # Many words in a text, with a mark after each, as a text costs more than a word.
        ids = self._encode(tokenizer, [f" {self.mark} ".join([*words[i:i + _WORDS_A_TEXT], ""])
                                       for i in range(0, len(words), _WORDS_A_TEXT)])
        marks = np.flatnonzero(ids == self.mark_id)
        return np.delete(ids, marks), np.diff(np.concatenate([[-1], marks])) - 1

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Note the ids of new words, given in the order of their hashes."""
        letters, marked, others = [], [], []
        for i, word in enumerate(words):
            (marked if self.mark in word else letters if word.isascii() and word.isalpha() else others).append(i)
        parts = [self._encode_words(self.letters, [words[i].lower() for i in letters]),
                 self._encode_words(self.tokenizer, [words[i] for i in others])]
        for i in marked:
            ids = self._encode(self.tokenizer, [words[i]])
            parts.append((ids, np.array([len(ids)])))
        order = np.argsort(letters + others + marked)
        lengths = np.concatenate([n for _, n in parts])
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, starts[order])
        self.lengths = np.insert(self.lengths, at, lengths[order])
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in parts)])

    def encode(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block one after the other, and the number of ids of each."""
        # Tokens never go on from a letter to a sign, so "end." is "end" and ".".
        signs = np.flatnonzero(_SIGN[data[1:]] & _LETTER[data[:-1]]) + 1
        starts, ends = word_spans(offsets, data, signs)
        found = word_hashes(data, starts, ends)
        # A bar may belong to a special token, whose name depends on the case of its letters.
        for i in np.unique(np.searchsorted(starts, np.flatnonzero(data == ord(self.mark)), "right") - 1):
            if ends[i] - starts[i] > 1 and (own := data[starts[i]:ends[i]].tobytes()) != own.lower():
                found[i] ^= np.uint64(zlib.crc32(own) << 31 | 1)
        hashes, first, word = np.unique(found, return_index=True, return_inverse=True)
        if len(self.hashes) > _WORDS_KEPT:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        new[at < len(self.hashes)] = self.hashes[at[at < len(self.hashes)]] != hashes[at < len(self.hashes)]
        if new.any():
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            at = np.searchsorted(self.hashes, hashes)
        at = at[word]
        lengths = self.lengths[at]
        done = np.cumsum(lengths)
        ids = self.ids[np.arange(lengths.sum()) + np.repeat(self.starts[at] - done + lengths, lengths)]
        bounds = np.concatenate([[0], done])[np.searchsorted(starts, offsets)]
        return ids, np.diff(bounds)


def token_pieces(docs: DataFrame, tokenizer: str, size: int, block_bytes: int = 1 << 19) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and a final end id, cut at ``size``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        for batch in batches:
            for first, offsets, data in text_blocks(batch.column("text"), block_bytes):
                ids, lengths = words.encode(offsets, data)
                part = batch.slice(first, len(lengths))
                rows, at = [], 0
                for row, n in enumerate(lengths.tolist()):
                    own = np.append(ids[at:at + n], np.uint32(END_OF_TEXT)).astype("<u4")
                    at += n
                    rows += [(row, piece, start, len(own[start:start + size]), zlib.crc32(own[start:start + size].tobytes()))
                             for piece, start in enumerate(range(0, n + 1, size))]
                columns = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(columns[0])), pa.array(columns[1], pa.int32()), *map(pa.array, columns[2:])],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def _take(places: list[int], owners: list, inside: set) -> int | None:
    """Take out the last place whose owner isn't inside yet, and note it there."""
    for k in range(len(places) - 1, -1, -1):
        if owners[places[k]] not in inside:
            inside.add(owners[places[k]])
            return places.pop(k)
    return None


def fill_sequences(lengths: np.ndarray, size: int, owners: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, filling one sequence after the other.

    Pieces of one owner never share a sequence; by default each piece has its own.

    The subset-sum table is an integer whose bit t says that total t can be reached.  The
    lengths go in from the longest, each as often as it is there and fits, until the
    table reaches ``size`` itself or all lengths are in; the states in between give the
    way back from the fullest total to its pieces.
    """
    owners = owners or list(range(len(lengths)))
    waiting: dict[int, list[int]] = {}
    for i in np.argsort(-lengths, kind="stable").tolist():
        waiting.setdefault(int(lengths[i]), []).append(i)
    order = sorted(waiting)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while order:
        # The longest piece left is always placed, so hard pieces never pile up.
        taken = [order[-1]]
        room = size - order[-1]
        mask, full = (1 << (room + 1)) - 1, 1 << room
        states, used = [1], []
        for length in reversed(order[:bisect_right(order, room)]):
            for _ in range(min(len(waiting[length]) - (length == order[-1]), room // length)):
                reached = states[-1] | states[-1] << length & mask
                if reached == states[-1]:
                    break
                states.append(reached)
                used.append(length)
            if states[-1] & full:
                break
        total = states[-1].bit_length() - 1
        for length, before in zip(reversed(used), reversed(states[:-1])):
            if not before >> total & 1:
                taken.append(length)
                total -= length
        at, inside = 0, set()
        for length in taken:
            i = _take(waiting[length], owners, inside)
            if i is not None:  # else only copies of what is inside have this length; they wait
                sequence[i], offset[i] = number, at
                at += length
        for length in set(taken):
            if not waiting[length]:
                del waiting[length]
                order.remove(length)
        number += 1
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, group_pieces: int = 20_000,
                   block_bytes: int = 1 << 19) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece.

    Each document is tokenized with the tokenizer file at ``tokenizer`` and closed with
    the end id; only documents longer than ``size`` are cut.  A null or empty text is one
    piece holding the end id.  Full pieces are sequences of their own.  Repeated rows are
    packed each, and no sequence holds a document twice.  Sequences are numbered without order or gaplessness.  Texts are tokenized
    in blocks of about ``block_bytes``, which bounds the memory of a task.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer, size, block_bytes))
    groups = max(1, -(-pieces.where(F.col("length") < size).count() // group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = fill_sequences(group["length"].to_numpy(), size, group["doc_id"].tolist())
        return group.assign(sequence_id=sequence * groups + group["g"], offset=offset).drop(columns="g")

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = (pieces.where(F.col("length") < size)
             # Row numbers, fixed by the checkpoint, deal copies of a row into different groups.
             .withColumn("g", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))))
    packed = dealt.groupBy("g").applyInPandas(pack, f"{kinds}, sequence_id long, offset long")
    # Numbers of full pieces are negative, so they meet no packed sequence.
    full = (pieces.where(F.col("length") == size)
            .select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
    return packed.unionByName(full)


def document_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents of the corpus into sequences of 4096 tokens.

    tokenizer: a tokenizer file; by default ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)
