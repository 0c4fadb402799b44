"""Numpy kernels over Arrow text columns: byte-string hashes, words, word shingles.

All hashes are 64-bit polynomial hashes of UTF-8 bytes, taken from prefix sums, so
that a hash of any span costs two look-ups.  They depend on the bytes alone, never on
where a text lies, so tasks on different machines agree on them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ODD = np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def byte_codes(seed: int) -> np.ndarray:
    """One random odd 64-bit number for each byte value."""
    return np.random.default_rng(seed).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + _ODD


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n (mod 2**64); kept and extended as longer spans come."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        steps = np.full(max(n + 1, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def prefix_sums(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span of data."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _power_table(_BASE, len(data))[:len(data)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    inverse = _power_table(pow(_BASE, -1, 2**64), len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def gram_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes starting at every position."""
    n = max(0, len(sums) - length)
    inverse = _power_table(pow(_BASE, -1, 2**64), len(sums))
    return mix((sums[length:] - sums[:n]) * inverse[:n])


def text_blocks(column: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, bytes) for runs of whole rows of about ``limit`` bytes.

    Nulls read as empty texts.  Memory follows the longest single text, not the batch.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


_WORD_CODES = byte_codes(11)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_spans(offsets: np.ndarray, data: np.ndarray, apart: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte (exclusive) of the words of a block, in order.

    A word is a run of bytes other than ASCII white space.  apart: positions where a word
    begins even without a space before it.
    """
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    if apart is not None:
        edge[apart] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word, A-Z read as a-z."""
    return span_hashes(prefix_sums(_LOWER[data], _WORD_CODES), starts, ends)


def words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block in order, and the number of words of each text."""
    starts, ends = word_spans(offsets, data)
    return word_hashes(data, starts, ends), np.diff(np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of each text, repeats included, and their number.

    A text of fewer words gives its whole word sequence as one shingle; one without
    words gives none.
    """
    if not len(hashes):
        return hashes, counts * 0
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    n = len(hashes)
    run = np.zeros(n, np.uint64)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(n)
    for k in range(size):
        run = mix(run * np.uint64(0x100000001B3) + np.where(left > k, padded[k:k + n], np.uint64(k + 1)))
    first = np.arange(n) == np.repeat(np.cumsum(counts) - counts, counts)
    keep = (left >= size) | (first & (np.repeat(counts, counts) < size))
    return run[keep], np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
