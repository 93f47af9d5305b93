"""Document fingerprints that tell which paragraphs two versions don't share.

A fingerprint is an invertible Bloom lookup sketch. Each paragraph's digest is added
to three of its cells, which keep a count, a sum of digests and a sum of check
values. Subtracting two sketches leaves only what differs. A cell with one digest
left gives it away; taking it out frees others, until nothing is left. If the
difference is too large for the sketch, larger ones are compared.
"""

from __future__ import annotations

from base64 import b64encode

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronage.llm.arrow_columns import with_computed_columns
from patronage.llm.text_arrays import mixed, text_bytes, word_hashes

#: Cells in each of the three parts of a stored fingerprint. Enough for about 18 differing paragraphs.
CELLS = 8
PARTS = 3
#: Long paragraphs are cut after words whose hashes have these bits all zero, so every 4 words or so.
_CUT_BITS = np.uint64(3)
_SALT = np.uint64(0x9E3779B97F4A7C15)
_PART_SALTS = np.arange(1, PARTS + 1).astype(np.uint64) * _SALT


def fingerprint_versions(df: DataFrame, text: str = "text", versions: dict[str, str] | None = None) -> DataFrame:
    """``df`` with ``fingerprint``, and ``<name>_fingerprint`` and ``<name>_likeness`` for each version.

    ``versions`` maps names to text columns that ``text`` is compared with. Likeness
    is the share of distinct paragraphs (or pieces of long ones) that both have among
    all that either has: 1 for equal texts, 0 with nothing in common. Null counts as
    empty; two texts without words are alike (1). Equal texts have equal fingerprints.
    """
    others = versions or {}
    added = ["fingerprint string"]
    added += [f"`{name}_fingerprint` string, `{name}_likeness` double" for name in others]

    def make(rows: pa.RecordBatch) -> list[pa.Array]:
        own = paragraph_digests(rows.column(text))
        out = [pa.array(_packed(own))]
        for column in others.values():
            other = paragraph_digests(rows.column(column))
            out += [pa.array(_packed(other)), pa.array(likeness(own, other))]
        return out

    return with_computed_columns(df, text, ", ".join(added), make)


def paragraph_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct digests of each row's paragraphs, end to end, and the rows' bounds."""
    data, offsets = text_bytes(texts)
    words, bounds, starts, ends = word_hashes(data, offsets)
    if not len(words):
        return words, np.zeros(len(texts) + 1, np.int64)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    last = (words & _CUT_BITS) == 0
    last[:-1] |= breaks[starts[1:]] > breaks[ends[:-1]]
    last[bounds[1:][bounds[1:] > 0] - 1] = True
    firsts = np.concatenate([[0], np.flatnonzero(last[:-1]) + 1])
    place = np.arange(len(words)) - np.repeat(firsts, np.diff(np.append(firsts, len(words))))
    digests = mixed(np.add.reduceat(mixed(words + place.astype(np.uint64) * _SALT), firsts))
    row = np.searchsorted(bounds, firsts, side="right") - 1
    order = np.lexsort((digests, row))
    digests, row = digests[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (digests[1:] != digests[:-1]) | (row[1:] != row[:-1])
    return digests[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


class _Sketches:
    """One sketch of ``size`` cells a part for each row, as flat arrays."""

    def __init__(self, rows: int, size: int):
        self.size = size
        self.counts = np.zeros(rows * PARTS * size, np.int64)
        self.digests = np.zeros(rows * PARTS * size, np.uint64)
        self.checks = np.zeros(rows * PARTS * size, np.uint64)

    def cells(self, row: np.ndarray, digest: np.ndarray) -> np.ndarray:
        parts = [
            (row * PARTS + p) * self.size + (mixed(digest + _PART_SALTS[p]) % np.uint64(self.size)).astype(np.int64)
            for p in range(PARTS)
        ]
        return np.concatenate(parts)

    def add(self, row: np.ndarray, digest: np.ndarray, sign: np.ndarray) -> np.ndarray:
        """Add digests (or take them out, with sign -1) and return the cells touched."""
        at = self.cells(row, digest)
        factor = sign.astype(np.uint64)
        np.add.at(self.counts, at, np.tile(sign, PARTS))
        np.add.at(self.digests, at, np.tile(digest * factor, PARTS))
        np.add.at(self.checks, at, np.tile(mixed(digest) * factor, PARTS))
        return at


def _sketched(digests: np.ndarray, bounds: np.ndarray, size: int) -> _Sketches:
    sketches = _Sketches(len(bounds) - 1, size)
    sketches.add(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), digests, np.ones(len(digests), np.int64))
    return sketches


def _packed(own: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """Each row's sketch as text: count (4 bytes), digest sum (8) and check sum (4) of every cell."""
    sketches = _sketched(*own, CELLS)
    cells = np.empty(len(sketches.counts), [("count", "<i4"), ("digest", "<u8"), ("check", "<u4")])
    cells["count"], cells["digest"] = sketches.counts, sketches.digests
    cells["check"] = (sketches.checks >> np.uint64(32)).astype(np.uint32)
    data, width = cells.tobytes(), cells.itemsize * PARTS * CELLS
    return [b64encode(data[i : i + width]).decode() for i in range(0, len(data), width)]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Common share of the digests of each row pair, from what peeling their subtracted sketches recovers."""
    sizes = np.diff(a[1]) + np.diff(b[1])
    differing = np.zeros(len(sizes), np.int64)
    open_rows, size = np.arange(len(sizes)), CELLS
    while len(open_rows):
        left, right = _taken(a, open_rows), _taken(b, open_rows)
        sketches = _sketched(*left, size)
        other = _sketched(*right, size)
        sketches.counts -= other.counts
        sketches.digests -= other.digests
        sketches.checks -= other.checks
        found, solved = peel(sketches, len(open_rows))
        differing[open_rows[solved]] = found[solved]
        open_rows, size = open_rows[~solved], size * 4
    return np.where(sizes > 0, (sizes - differing) / np.maximum(sizes + differing, 1), 1.0)


def _taken(digests: tuple[np.ndarray, np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, bounds = digests
    sizes = np.diff(bounds)[rows]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(ends[-1]) + np.repeat(bounds[rows] - ends[:-1], sizes)], ends


def peel(sketches: _Sketches, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of digests recovered from each row's subtracted sketch, and whether that emptied it."""
    found = np.zeros(rows, np.int64)
    look = np.flatnonzero(sketches.counts)
    while len(look):
        sign = sketches.counts[look]
        single = np.abs(sign) == 1
        look, sign = look[single], sign[single]
        digest = sketches.digests[look] * sign.astype(np.uint64)
        right = sketches.checks[look] == mixed(digest) * sign.astype(np.uint64)
        row, digest, sign = look[right] // (PARTS * sketches.size), digest[right], sign[right]
        _, first = np.unique(mixed(digest + row.astype(np.uint64) * _SALT), return_index=True)
        row, digest, sign = row[first], digest[first], sign[first]
        np.add.at(found, row, 1)
        look = np.unique(sketches.add(row, digest, -sign)) if len(row) else row
    left = (sketches.counts != 0) | (sketches.digests != 0) | (sketches.checks != 0)
    return found, ~left.reshape(rows, -1).any(1)
