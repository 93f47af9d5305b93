"""Licence notices in documents, found by conditional compression.

Sentences that speak of licences are compressed once alone and once with each
licence's wordings as a zstandard dictionary. The licence that saves most is the best
guess. It is confirmed by the exact differences in wording: most of a wording must be
there, and none of the names and version numbers that tell licences apart may differ.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from patronage.llm.license_wordings import wordings
from patronage.llm.text_arrays import text_slices

#: What a sentence must hold to be looked at.
SIGNS = r"(?i)licen[cs]|copyright|warrant|redistribut|permission|public domain|creative commons|\b(?:[al]?gpl|mpl|cc0|cc by)\b"
_SIGN = re.compile(SIGNS)
_SENTENCE = re.compile(r"[^\n]+?(?:[.!?](?=\s+[A-Z\"(])|(?=\n)|$)")
_WORD = re.compile(r"[\w.\-/]*\w")
#: Sentences without a sign that may stand between two of one block.
GAP = 2
#: Characters up to which a line without a full stop is part of a wrapped sentence and not one of its own.
WRAPPED = 100
#: Words up to which a wording is a notice that names its licence, not a text that is the licence.
SHORT = 20
#: Wordings of so few words must stand together, word for word.
BRIEF = 3
#: Licences, by size reduction, whose wordings are compared word by word.
WINNERS = 5
#: Lower levels of compression often miss the longest match, and so the right licence.
LEVEL = 7


def scan_licenses(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_saving: float = 0.15,
    min_wording: float = 0.8,
    known: dict[str, list[str]] | None = None,
) -> DataFrame:
    """One row for each licence notice: ``key``, ``license``, ``start``, ``end``, ``saving``, ``differences``.

    ``start`` and ``end`` are character positions, so ``text[start:end]`` is the notice.
    ``saving`` is the share of the compressed size that the licence's dictionary saves,
    ``min_saving`` at least. ``differences`` lists words of the best wording that are missing
    (``-word``) and words the notice adds (``+word``); ``min_wording`` of the wording must be there.
    ``known`` maps licences to wordings. Texts that are null or name no licence give no row.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple((n, tuple(w)) for n, w in (known or wordings()).items()))
    rows = df.select(F.col(key).alias("_key"), F.col(text).alias("_text")).where(F.col("_text").rlike(SIGNS))
    schema = StructType(
        [
            StructField(key, df.schema[key].dataType),
            *StructType.fromDDL("license string, start int, end int, saving double, differences array<string>").fields,
        ]
    )
    arrow = to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(shared.value)
        for batch in batches:
            for part in text_slices(batch, "_text"):
                found, at = [], []
                for i, value in enumerate(part.column("_text").to_pylist()):
                    for notice in scanner.notices(value, min_saving, min_wording):
                        found.append(notice)
                        at.append(i)
                columns = [part.column("_key").take(pa.array(at, pa.int64()))]
                columns += [pa.array([n[k] for n in found], arrow.field(k + 1).type) for k in range(5)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return rows.mapInArrow(scan, schema)


@lru_cache(maxsize=2)
def _scanner(known: tuple) -> LicenseScanner:
    return LicenseScanner(known)


class LicenseScanner:
    """Finds and names the licence notices of a text."""

    def __init__(self, known: tuple[tuple[str, tuple[str, ...]], ...]):
        self.plain = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        self.with_wordings = {}
        self.words = {}
        for name, texts in known:
            sample = zstandard.ZstdCompressionDict("\n".join(texts).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            sample.precompute_compress(level=LEVEL)
            self.with_wordings[name] = zstandard.ZstdCompressor(level=LEVEL, dict_data=sample, write_content_size=False)
            self.words[name] = [_WORD.findall(t) for t in texts]
        self.lower = {name: [[w.lower() for w in t] for t in texts] for name, texts in self.words.items()}
        counts: dict[str, int] = {}
        for texts in self.words.values():
            for word in {w.lower() for t in texts if len(t) <= SHORT for w in t}:
                counts[word] = counts.get(word, 0) + 1
        #: Versions, and words that few licences have in their short notices, tell licences apart.
        self.telling = {w for w, n in counts.items() if n <= 3 or any(c.isdigit() for c in w)}
        #: A licence's own names may stand beside its text, as a title does.
        self.others = {
            name: self.telling - {w.lower() for t in texts if len(t) <= SHORT for w in t} for name, texts in self.words.items()
        }
        self.seen: dict[str, tuple | None] = {}

    def notices(self, text: str, min_saving: float, min_wording: float) -> Iterator[tuple]:
        for block in self._blocks(text):
            whole = (block[0][0], block[-1][1])
            if len(block) > 1 and (found := self._named(text[slice(*whole)], min_saving, min_wording)):
                yield (found[0], *whole, *found[1:])
                continue
            done = 0
            for (start, end), (_, after) in zip(block, [*block[1:], block[-1]]):
                if start < done or not _SIGN.search(text, start, end):
                    continue
                # A title may go on in the next line.
                for stop in (end, after) if after - start <= 2 * WRAPPED else (end,):
                    if found := self._named(text[start:stop], min_saving, min_wording):
                        yield (found[0], start, stop, *found[1:])
                        done = stop
                        break

    def _blocks(self, text: str) -> Iterator[list[tuple[int, int]]]:
        """Runs of neighbouring sentences that speak of licences."""
        block: list[tuple[int, int]] = []
        between: list[tuple[int, int]] = []
        for match in _SENTENCE.finditer(text):
            start = match.end() - len(match[0].lstrip())
            if _SIGN.search(match[0]):
                block += between if block else []
                block.append((start, match.end()))
                between = []
            elif block:
                between.append((start, match.end()))
                if sum(text[j - 1] in ".!?" or j - i > WRAPPED for i, j in between) > GAP:
                    yield block
                    block, between = [], []
        if block:
            yield block

    def _named(self, notice: str, min_saving: float, min_wording: float) -> tuple | None:
        if notice not in self.seen:
            if len(self.seen) > 10_000:
                self.seen = {}
            self.seen[notice] = self._compare(notice, min_wording)
        best = self.seen[notice]
        return best[:3] if best and best[1] >= min_saving else None

    def _compare(self, notice: str, min_wording: float) -> tuple | None:
        """Licence, saving, differences and share of the wording, for the confirmed licence with the fewest differences."""
        data = notice.encode()
        alone = len(self.plain.compress(data))
        savings = sorted(((1 - len(c.compress(data)) / alone, name) for name, c in self.with_wordings.items()), key=lambda s: (-s[0], s[1]))
        said = _WORD.findall(notice)
        lower = [w.lower() for w in said]
        present = set(lower)
        closest = None
        for saving, name in savings[:WINNERS]:
            best = None
            foreign = present & self.others[name]
            for wording, plain in zip(self.words[name], self.lower[name]):
                # What is missing altogether already rules out most wordings.
                absent = [w for w in plain if w not in present]
                if len(plain) - len(absent) < min_wording * len(plain) or not self.telling.isdisjoint(absent) or not foreign.issubset(plain):
                    continue
                match = SequenceMatcher(None, plain, lower, autojunk=False)
                missing, more, common, runs = [], [], 0, 0
                for kind, i, j, k, m in match.get_opcodes():
                    if kind == "equal":
                        common += j - i
                        runs += 1
                    else:
                        missing += wording[i:j]
                        more += said[k:m]
                if len(wording) <= BRIEF and (missing or runs > 1):
                    continue
                if any(w.lower() in self.telling for w in missing) or any(w.lower() in self.others[name] for w in more):
                    continue
                share = common / len(wording)
                if best is None or (share, -len(more)) > (best[3], -sum(d[0] == "+" for d in best[2])):
                    best = (name, saving, [f"-{w}" for w in missing] + [f"+{w}" for w in more], share)
            if best and best[3] >= min_wording and (closest is None or len(best[2]) < len(closest[2])):
                closest = best
                if not best[2]:
                    break
        return closest
