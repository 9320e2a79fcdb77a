"""Vectorised 64-bit hashes of the words of a batch of texts.

Works on the Arrow buffers of a string column: no Python object is made for
a text or a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

#: Texts are hashed in runs of about this many bytes, to bound the memory of a task.
RUN_BYTES = 4_000_000

#: Words longer than this many bytes are hashed one by one.
LONG_WORD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3],
                dtype=np.uint64)
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)


def word_hashes(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, most: int | None = None
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first text, hash of each word, number of words before each text).

    The last array has one more entry than the run has texts. A-Z count as
    a-z. A null text has no words. Of each word, the first ``most`` bytes count.
    """
    if not len(texts):
        return
    offsets, data = _text_buffers(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        begin, end = offsets[first], offsets[last]
        chars = np.zeros(end - begin + 8, np.uint8)
        np.take(_LOWER, data[begin:end], out=chars[:end - begin])
        bounds = offsets[first:last + 1] - begin
        yield (first, *_hash_run(chars, bounds, separators, most))
        first = last


def _hash_run(chars: np.ndarray, bounds: np.ndarray, separators: np.ndarray, most: int | None
              ) -> tuple[np.ndarray, np.ndarray]:
    size = len(chars) - 8
    inside = np.zeros(size + 2, bool)
    np.logical_not(separators[chars[:size]], out=inside[1:-1])
    edge = np.zeros(size + 1, bool)  # where a text begins or ends, words do not join
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    if most is not None:
        ends = np.minimum(ends, starts + most)
    lengths = ends - starts
    eights = np.ndarray((size + 1,), "<u8", chars, strides=(1,))
    out = lengths.astype(np.uint64) * _ODD[7]
    left = np.flatnonzero(lengths <= LONG_WORD)
    for step in range(LONG_WORD // 8):
        part = eights[starts[left] + 8 * step] & _KEEP[np.minimum(lengths[left] - 8 * step, 8)]
        out[left] = mixed((out[left] ^ part) * _ODD[step] + _ODD[step - 1])
        left = left[lengths[left] > 8 * (step + 1)]
        if not len(left):
            break
    for k in np.flatnonzero(lengths > LONG_WORD):
        out[k] = xxhash.xxh3_64_intdigest(chars[starts[k]:ends[k]])
    return out, np.searchsorted(starts, bounds)


def _shingles(words: np.ndarray, length: int) -> np.ndarray:
    total = np.full(len(words) - length + 1, length, np.uint64)
    for k in range(length):
        total = mixed(total * _ODD[0] + words[k:len(words) - length + 1 + k])
    return total


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``length`` words.

    A text of fewer words gives one hash of the whole sequence, a text
    without words none.
    """
    for _, words, before in word_hashes(texts):
        runs = _shingles(words, length) if len(words) >= length else words[:0]
        for begin, end in zip(before[:-1].tolist(), before[1:].tolist()):
            if end - begin >= length:
                own = np.sort(runs[begin:end - length + 1])
                new = np.empty(len(own), bool)
                new[0] = True
                np.not_equal(own[1:], own[:-1], out=new[1:])
                yield own[new]
            else:
                yield _shingles(words[begin:end], end - begin) if end > begin else words[:0]
