"""Text columns as byte arrays: words, hashes and runs of texts for Arrow batches.

Operators that read every byte of a corpus work on a few megabytes of text at a time with
numpy, so a task's memory is bounded by its longest text and not by its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

BYTE_VALUES = np.random.default_rng(2).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
#: The same for words: blanks add nothing, and A-Z count as a-z.
WORD_VALUES = np.where(BLANK, np.uint64(0), BYTE_VALUES)
WORD_VALUES[ord("A") : ord("Z") + 1] = WORD_VALUES[ord("a") : ord("z") + 1]

_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the hash base and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * RUN_BYTES)
        _powers = tuple(
            np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, dtype=np.uint64)])
            for b in (_BASE, _INVERSE)
        )
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def segment_hashes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each segment, which runs from its start to the next one's."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    up, down = _base_powers(len(data))
    return mix(np.add.reduceat(values[data] * up, starts) * down[starts])


def span_hashes(
    data: np.ndarray, starts: np.ndarray, first: np.ndarray, last: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of the bytes from each segment ``first`` to the end of the one before ``last``."""
    if not len(first):
        return np.empty(0, dtype=np.uint64)
    up, down = _base_powers(len(data))
    sums = np.r_[np.uint64(0), np.cumsum(np.add.reduceat(values[data] * up, starts))]
    return mix((sums[last] - sums[first]) * down[starts[first]])


def text_runs(
    batch: pa.RecordBatch, column: str = "text", limit: int = RUN_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole texts of about ``limit`` bytes.

    Yields the rows, their texts' bytes in one array, and where each text begins in it
    (with the end as a last entry). A null text has no bytes.
    """
    if not batch.num_rows:
        return
    texts = batch.column(column).fill_null("").cast(pa.large_string())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset :][: len(texts) + 1]
    content = np.frombuffer(content or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield (
            batch.slice(first, last - first),
            content[offsets[first] : offsets[last]],
            offsets[first : last + 1] - offsets[first],
        )
        first = last


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, and for each text (and the end) the number of words before it."""
    blank = BLANK[data]
    begins = np.ones(len(data), dtype=bool)
    begins[1:] = blank[:-1]
    begins[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(begins & ~blank)
    return starts, np.searchsorted(starts, offsets)


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list column whose rows take ``counts`` of the values, one after another."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(counts)], type=pa.int32()), pa.array(values)
    )
