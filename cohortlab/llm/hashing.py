"""Word and shingle hashes of whole Arrow text columns, without a Python loop over words.

A word is a run of bytes other than white space (space, tab to carriage
return), so characters of several UTF-8 bytes belong to words. Hashes have 64
bits and depend on nothing but the (optionally lower-cased) bytes of the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _in_word(data: np.ndarray) -> np.ndarray:
    return (data != 32) & (data - np.uint8(9) > 4)


def _hash_block(data: bytes, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words in ``data``; a word also starts where ``first`` is set."""
    inside = _in_word(np.frombuffer(data, np.uint8))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:]
    ends[:-1] &= ~inside[1:] | first[1:]
    starts = np.flatnonzero(begins)
    length = np.flatnonzero(ends) - starts + 1
    padded = data + bytes(8)
    eights = np.ndarray((len(data) + 1,), np.uint64, padded, strides=(1,))  # the 8 bytes from each offset on
    hashes = eights[starts] & _FIRST_BYTES[np.minimum(length, 8)]
    hashes = mix(hashes + length.astype(np.uint64) * _GOLDEN)
    more, done = np.flatnonzero(length > 8), 8
    while len(more):
        left = length[more] - done
        hashes[more] = mix(hashes[more] + (eights[starts[more] + done] & _FIRST_BYTES[np.minimum(left, 8)]))
        more, done = more[left > 8], done + 8
    return hashes, starts


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in order, number of words of each text). A null text has no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]: offsets[-1]]
    ends = offsets - offsets[0]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[ends] = True
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and _in_word(data[end: end + 1])[0] and not first[end]:  # never cut a word
            step = data[end: end + BLOCK_BYTES]
            stop = np.flatnonzero(~_in_word(step) | first[end: end + len(step)])
            end += int(stop[0]) if len(stop) else len(step)
        block = data[at:end].tobytes()
        found, where = _hash_block(block.translate(_LOWER) if lower else block, first[at:end])
        hashes.append(found)
        starts.append(where + at)
        at = end
    where = np.searchsorted(np.concatenate(starts), ends)
    return np.concatenate(hashes), np.diff(where)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words."""
    total = np.full(max(len(words) - size + 1, 0), size, dtype=np.uint64)
    for j in range(size if len(total) else 0):
        total += words[j: j + len(total)]
        total *= _GOLDEN
        total ^= total >> np.uint64(32)
    return mix(total)


def shingle_sets(texts: pa.Array, size: int, lower: bool = False) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    hashes, counts = word_hashes(texts, lower)
    runs, at = shingles(hashes, size), 0
    for count in counts.tolist():
        if count >= size:
            found = np.sort(runs[at: at + count - size + 1])
            new = np.empty(len(found), dtype=bool)
            new[0] = True
            np.not_equal(found[1:], found[:-1], out=new[1:])
            yield found if new.all() else found[new]
        else:
            yield shingles(hashes[at: at + count], count) if count else hashes[:0]
        at += count
