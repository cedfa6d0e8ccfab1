"""Word shingles of whole Arrow text columns, hashed with numpy.

Words are runs of bytes other than ASCII white space, compared in lower case.  The functions
work through a column in blocks of about a megabyte cut at white space, so their memory does
not grow with the length of a text beyond eight bytes a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20

_RNG = np.random.default_rng(20240611)
_BYTE_VALUES = _RNG.integers(1, 2**63, size=256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(BLOCK_BYTES + 1, _BASE, dtype=np.uint64))
_INVERSE = np.cumprod(np.full(BLOCK_BYTES + 1, pow(_BASE, -1, 2**64), dtype=np.uint64))
_PLACES = _RNG.integers(1, 2**63, size=64, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word in at most BLOCK_BYTES bytes."""
    word = np.zeros(len(data) + 2, dtype=np.int8)
    word[1:-1] = ~_IS_SPACE[data]
    step = np.diff(word)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _POWERS[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _INVERSE[start]), start, end


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text in them; null is empty."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, first byte and end of every word, and the index of each text's first word.

    Each text must end in white space, as ``joined_texts`` leaves it.  A word of over a
    megabyte is hashed in pieces.
    """
    parts = []
    at, stop = 0, len(data)
    while at < stop:
        to = min(stop, at + BLOCK_BYTES)
        if to < stop:
            spaces = np.flatnonzero(_IS_SPACE[data[at:to]][::-1])
            to -= int(spaces[0]) if len(spaces) else 0
        hashes, start, end = _hash_block(data[at:to])
        parts.append((hashes, start + at, end + at))
        at = to
    if not parts:
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    hashes, start, end = (np.concatenate(x) for x in zip(*parts))
    return hashes, start, end, np.searchsorted(start, offsets)


def joined_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes of all texts with a line break after each, and their offsets."""
    lowered = pc.binary_join_element_wise(pc.utf8_lower(pc.fill_null(texts, "")), "", "\n")
    return text_buffer(lowered)


def shingle_hashes(words: np.ndarray, starts: np.ndarray,
                   size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and each text's first shingle.

    A text of fewer words has one shingle of all of them; one without words has none.
    """
    counts = np.diff(starts)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(per_text)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - starts[:-1], per_text)
    left = np.repeat(starts[1:], per_text) - at
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        inside = k < left
        out += np.where(inside, words[np.minimum(at + k, len(words) - 1)], np.uint64(0)) * _PLACES[k]
    return mix(out), first


def min_hashes(shingles: np.ndarray, first: np.ndarray, count: int, seed: int = 7) -> np.ndarray:
    """``count`` min-hash values of 32 bits for each text, one row a text (zeros if empty)."""
    factors = np.random.default_rng(seed).integers(1, 2**63, size=(2, count), dtype=np.uint64)
    out = np.zeros((len(first) - 1, count), dtype=np.uint32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        for k in range(count):
            values = (shingles * (factors[0, k] | np.uint64(1)) + factors[1, k]) >> np.uint64(32)
            out[full, k] = np.minimum.reduceat(values.astype(np.uint32), first[:-1][full])
    return out
