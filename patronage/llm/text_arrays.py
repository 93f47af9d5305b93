"""Whole columns of text as NumPy byte arrays: slicing, word boundaries and word hashes.

Operators that look at every word of a corpus use these helpers inside
``mapInArrow`` tasks. A record batch is cut into slices of bounded size, so a
task's memory follows one slice (or one very long text), never the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Numbers for every byte or word take many times the memory of the text, so slices are small.
SLICE_BYTES = 1 << 18

_BYTES = np.arange(256)
#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Every ASCII byte that is neither a letter nor a digit.
NON_WORD = (_BYTES < 0x80) & ~np.array([chr(b).isalnum() for b in _BYTES])

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_CODES = np.random.default_rng(20_240_607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]  # A-Z count as a-z
_powers: dict[str, np.ndarray] = {}


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges of a batch whose texts hold about ``limit`` bytes at most."""
    sizes = _offsets(batch.column(column))
    start, rows = 0, batch.num_rows
    while start < rows:
        stop = int(np.searchsorted(sizes, sizes[start] + limit, side="right")) - 1
        stop = min(rows, max(stop, start + 1))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets into them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    offsets = _offsets(column)
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def _offsets(column: pa.Array) -> np.ndarray:
    if len(column) == 0 or column.buffers()[1] is None:
        return np.zeros(len(column) + 1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    every = np.frombuffer(column.buffers()[1], kind)
    return every[column.offset : column.offset + len(column) + 1].astype(np.int64)


def word_bounds(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray]:
    """First and end position of every word: a run of bytes outside ``gaps`` within one row."""
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    inside = np.zeros(n + 2, bool)
    np.logical_not(gaps[data], out=inside[1:-1])
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return starts, ends


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITESPACE, prefixes: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word with A-Z taken as a-z, each row's first word, and the words' byte bounds.

    A word's hash is a polynomial over its bytes, read off one running sum for
    the whole slice, so no word is ever cut out as an object. With ``prefixes`` the
    hashes have a column for the whole word and one for its first so many bytes each.
    """
    starts, ends = word_bounds(data, offsets, gaps)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power("up", _MULTIPLIER, len(data)), out=sums[1:])
    back = _power("down", _INVERSE, len(data))[starts]
    hashes = mixed((sums[ends] - sums[starts]) * back)
    if prefixes:
        parts = [mixed((sums[np.minimum(starts + n, ends)] - sums[starts]) * back + np.uint64(n)) for n in prefixes]
        hashes = np.stack([hashes, *parts], axis=1)
    return hashes, np.searchsorted(starts, offsets), starts, ends


def stretch_hashes(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words from ``begin`` up to ``end``, for any number of stretches of any length."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power("up", _MULTIPLIER, len(words)), out=sums[1:])
    back = _power("down", _INVERSE, len(words) + 1)[begin]
    return mixed((sums[end] - sums[begin]) * back + (end - begin).astype(np.uint64))


def _power(name: str, base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; kept for the next slice unless one long text needed more."""
    kept = _powers.get(name)
    if kept is None or len(kept) < n:
        kept = np.full(max(n, SLICE_BYTES), base, np.uint64)
        kept[0] = 1
        np.cumprod(kept, out=kept)
        if len(kept) <= 4 * SLICE_BYTES:
            _powers[name] = kept
    return kept[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values in which every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a row, and each row's first one.

    A row with fewer words (but at least one) has its whole sequence as its only shingle.
    """
    counts = np.diff(bounds)
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    firsts = np.concatenate([[0], np.cumsum(per_row)])
    at = np.arange(firsts[-1]) + np.repeat(bounds[:-1] - firsts[:-1], per_row)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    short = np.repeat(np.minimum(counts, size), per_row)
    for k in range(size):
        word = padded[at + k]
        if (counts < size).any():
            word = np.where(k < short, word, np.uint64(0))
        out = mixed(out * np.uint64(_MULTIPLIER) + word + np.uint64(k)) if k == size - 1 else out * np.uint64(_MULTIPLIER) + word + np.uint64(k)
    return out, firsts
