"""Sets of word shingles as 64-bit hashes, and their circulant MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from candlewick.llm.texts import WORD_VALUES, mix, segment_hashes, word_starts

#: Shingles hashed at once for a signature, which bounds memory for very long texts.
_PIECE = 4096
#: How far the second permutation moves round its circle from one coordinate to the next.
_SHIFT = 0x9E3779B1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles of ``size`` words, A-Z lower-cased.

    A text of fewer words has its whole word sequence as one shingle; without words the
    set is empty.
    """
    starts, first = word_starts(data, offsets)
    words = segment_hashes(data, starts, WORD_VALUES)
    factors = [np.uint64(pow(0xC2B2AE3D27D4EB4F, i + 1, 1 << 64)) for i in range(size)]
    count = max(0, len(words) - size + 1)
    joined = np.zeros(count, dtype=np.uint64)
    for i, factor in enumerate(factors):
        joined += words[i : i + count] * factor
    joined = mix(joined)
    for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if high - low >= size:
            yield np.unique(joined[low : high - size + 1])
        elif high > low:
            few = (words[low:high] * np.array(factors[: high - low])).sum(keepdims=True)
            yield mix(few + np.uint64(high - low))
        else:
            yield joined[:0]


def signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """Circulant MinHash coordinates of a non-empty set.

    The shingle hash itself is the first permutation: it places a shingle on a circle of
    2^32 places. The second permutation orders the places; coordinate k is the least
    shingle after the second permutation has been turned k steps round the circle.
    """
    places = (shingles >> np.uint64(32)).astype(np.uint32)
    turns = (np.arange(length, dtype=np.uint64) * np.uint64(_SHIFT)).astype(np.uint32)[:, None]
    least = np.full(length, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(places), _PIECE):
        x = places[None, i : i + _PIECE] + turns
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        x ^= x >> np.uint32(16)
        np.minimum(least, x.min(axis=1), out=least)
    return least
