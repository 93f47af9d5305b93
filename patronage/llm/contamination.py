"""Benchmark passages in documents, copied or paraphrased, by latent semantic retrieval.

1. Documents are cut into blocks of 16 words; two neighbouring blocks make a passage.
   Features are the benchmark's own words, as no other word can add to a likeness
   with it. All blocks of the corpus count for the words' frequencies, but for copies
   of an item, which would make its own words look common.
2. A randomised SVD of the weighted block-by-word table, summed up over all tasks,
   gives a small latent space in which words that occur together lie close.
3. Every passage meets every benchmark item as a cosine in that space. Long items are
   cut into passages too, as a part of an item is not like the whole.
4. Candidates are checked on the words themselves: how much of the item the document
   has in order, and, where that is not decisive, whether the item's answer is there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from patronage.llm.text_arrays import NON_WORD, text_bytes, text_slices, word_hashes

BLOCK_WORDS = 16
#: Longer items are searched for by passages of two blocks, a block apart.
WHOLE_WORDS = 3 * BLOCK_WORDS
#: Dimensions of the latent space.
RANK = 64
#: Words in a larger share of all blocks tell too little to be features.
COMMON = 0.02
#: Items that are searched for in one pass over the documents, and item vectors that are compared at once.
ITEMS_PER_PASS = 5000


@dataclass(frozen=True)
class LatentItems:
    """Benchmark items with what the search needs of each."""

    ids: list
    words: list[list[int]]
    answers: list[int]  # how many words at the end of an item are its answer
    vocabulary: np.ndarray  # sorted hashes
    weights: np.ndarray
    axes: np.ndarray  # latent position of each word
    vectors: np.ndarray  # unit latent vector of each item, or of each passage of a long one
    owners: np.ndarray  # the item that each vector belongs to


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    min_cosine: float = 0.6,
    copied: float = 0.7,
    paraphrased: float = 0.5,
) -> DataFrame:
    """``key``, ``item``, ``cosine`` and ``overlap`` for each document and the benchmark items it gives away.

    ``overlap`` is the share of the item's words that the document has in the same
    order in one place. From ``copied`` on the item counts as given away; from
    ``paraphrased`` on only if its answer, the last sentence, is there too. Items
    of fewer than eight words must be there in full. Null or blank texts match nothing.
    Rows with equal keys count as one document. Item ids should be unique.
    """
    rows = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    found = None
    items = benchmark.where(F.col(item_text).isNotNull()).select(item, item_text).toLocalIterator()
    while block := list(islice(items, ITEMS_PER_PASS)):
        some = _search(rows, _latent_items(rows, block), benchmark.schema[item].dataType, min_cosine, copied, paraphrased)
        found = some if found is None else found.union(some)
    if found is None:
        kinds = StructType([StructField("_key", rows.schema["_key"].dataType), StructField("item", benchmark.schema[item].dataType)])
        found = documents.sparkSession.createDataFrame([], StructType([*kinds.fields, *StructType.fromDDL("cosine double, overlap double").fields]))
    best = found.groupBy("_key", "item").agg(F.max("cosine").alias("cosine"), F.max("overlap").alias("overlap"))
    return best.select(F.col("_key").alias(key), F.col("item").alias(item), "cosine", "overlap")


def _latent_items(rows: DataFrame, block: list) -> LatentItems:
    texts = pa.array([t for _, t in block], pa.string())
    hashes, bounds, _, _ = word_hashes(*text_bytes(texts), NON_WORD)
    words = [hashes[i:j].tolist() for i, j in zip(bounds[:-1], bounds[1:])]
    answers = [_answer_words(t, len(w)) for (_, t), w in zip(block, words)]
    vocabulary = np.unique(hashes)
    places = [np.searchsorted(vocabulary, np.array(w, np.uint64)) for w in {tuple(w) for w in words}]
    pairs = np.unique(np.concatenate([_pair_codes(p[:-1], p[1:], len(vocabulary)) for p in places]))
    counts, pair_counts, blocks = _block_frequencies(rows, vocabulary, pairs)
    others = _without_copies(counts, places, pairs, pair_counts)
    telling = (counts > 0) & (others <= max(COMMON * blocks, 3))
    vocabulary, counts, others = vocabulary[telling], counts[telling], others[telling]
    weights = np.log(max(blocks, 2) / others).astype(np.float32)
    axes = _latent_axes(rows, vocabulary, (1 / np.sqrt(np.maximum(counts, 1))).astype(np.float32))
    passages = [(k, part) for k, w in enumerate(words) for part in _item_passages(w)]
    vectors = np.zeros((len(passages), axes.shape[1]), np.float32)
    for k, (_, part) in enumerate(passages):
        place, known = _places(vocabulary, np.array(part, np.uint64))
        vectors[k] = (axes[place[known]] * weights[place[known], None]).sum(0)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
    owners = np.array([k for k, _ in passages], np.int64)
    return LatentItems([i for i, _ in block], words, answers, vocabulary, weights, axes, vectors, owners)


def _item_passages(words: list[int]) -> list[list[int]]:
    """The item as a whole, or overlapping passages that cover a long one."""
    if len(words) <= WHOLE_WORDS:
        return [words]
    last = len(words) - 2 * BLOCK_WORDS
    return [words[k : k + 2 * BLOCK_WORDS] for k in [*range(0, last, BLOCK_WORDS), last]]


def _pair_codes(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """One number for each pair of neighbouring words, given by their places in a vocabulary of that size."""
    return left.astype(np.int64) * size + right


def _without_copies(counts: np.ndarray, places: list[np.ndarray], pairs: np.ndarray, pair_counts: np.ndarray) -> np.ndarray:
    """The words' counts with all copies of an item as one; its rarest pair of neighbours says how many there are."""
    again = np.zeros(len(counts), np.int64)
    for p in places:
        if len(p) > 1:
            copies = pair_counts[np.searchsorted(pairs, _pair_codes(p[:-1], p[1:], len(counts)))].min()
            again[np.unique(p)] += max(copies - 1, 0)
    return np.maximum(counts - again, 1)


def _answer_words(text: str, words: int) -> int:
    """Words of the last sentence, three at least."""
    last = [s for s in text.replace("\n", " ").rstrip(" .!?").replace("?", ".").replace("!", ".").split(". ") if s.strip()]
    return min(words, max(3, len(last[-1].split()))) if last else 0


def _places(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in the vocabulary, and whether it is there."""
    if not len(vocabulary):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return place, vocabulary[place] == hashes


class _Blocks:
    """The blocks of one slice of texts and the vocabulary's words in them, in order."""

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray):
        self.hashes, self.bounds, _, _ = word_hashes(*text_bytes(texts), NON_WORD)
        likely = np.zeros(1 << 16, bool)
        likely[(vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
        at = np.flatnonzero(likely[(self.hashes & np.uint64(0xFFFF)).astype(np.int64)])
        place, known = _places(vocabulary, self.hashes[at])
        self.at, self.word = at[known], place[known]
        sizes = np.diff(self.bounds)
        self.firsts = np.concatenate([[0], np.cumsum(-(-sizes // BLOCK_WORDS))])
        row = np.searchsorted(self.bounds, self.at, side="right") - 1
        self.block = self.firsts[row] + (self.at - self.bounds[row]) // BLOCK_WORDS
        self.starts = np.flatnonzero(np.diff(self.block, prepend=-1))

    def sums(self, axes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Weighted sum of word positions for each block that has any word."""
        return np.add.reduceat(axes[self.word] * weights[self.word, None], self.starts) if len(self.starts) else np.zeros((0, axes.shape[1]), np.float32)


def _block_frequencies(rows: DataFrame, vocabulary: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """In how many blocks of the corpus each word occurs, how often each pair of neighbours does, and the number of blocks."""
    shared = rows.sparkSession.sparkContext.broadcast((vocabulary, pairs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, neighbours = shared.value
        counts = np.zeros(len(words) + len(neighbours) + 1, np.int64)
        for batch in batches:
            for part in text_slices(batch, "_text"):
                blocks = _Blocks(part.column("_text"), words)
                once = np.unique(blocks.block * len(words) + blocks.word) % max(len(words), 1)
                counts[: len(words)] += np.bincount(once, minlength=len(words))
                left = np.flatnonzero(np.diff(blocks.at) == 1)
                place, known = _places(neighbours, _pair_codes(blocks.word[left], blocks.word[left + 1], len(words)))
                counts[len(words) : -1] += np.bincount(place[known], minlength=len(neighbours))
                counts[-1] += blocks.firsts[-1]
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["word", "n"])

    totals = np.zeros(len(vocabulary) + len(pairs) + 1, np.int64)
    for word, n in rows.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        totals[word] = n
    return totals[: len(vocabulary)], totals[len(vocabulary) : -1], int(totals[-1])


def _latent_axes(rows: DataFrame, vocabulary: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Orthonormal latent positions of the words: the range of the table's square applied to random vectors.

    With columns scaled to equal length, frequent words don't crowd out the groups of
    rare words that a passage consists of.
    """
    rank = min(RANK, len(vocabulary))
    if not rank:
        return np.zeros((0, 1), np.float32)
    start = np.random.default_rng(7).standard_normal((len(vocabulary), rank)).astype(np.float32)
    shared = rows.sparkSession.sparkContext.broadcast((vocabulary, scale, start))
    names = [f"v{k}" for k in range(rank)]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, factors, random = shared.value
        total = np.zeros(random.shape)
        for batch in batches:
            for part in text_slices(batch, "_text"):
                blocks = _Blocks(part.column("_text"), words)
                if not len(blocks.starts):
                    continue
                sums = blocks.sums(random, factors)
                order = np.argsort(blocks.word, kind="stable")
                word = blocks.word[order]
                firsts = np.flatnonzero(np.diff(word, prepend=-1))
                of_block = np.repeat(np.arange(len(blocks.starts)), np.diff(np.append(blocks.starts, len(word))))
                total[word[firsts]] += np.add.reduceat(sums[of_block[order]], firsts) * factors[word[firsts], None]
        seen = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c) for c in total[seen].T)], names=["word", *names])

    parts = rows.mapInArrow(multiply, "word long, " + ", ".join(f"{n} double" for n in names))
    product = np.zeros((len(vocabulary), rank))
    for word, *values in parts.groupBy("word").agg(*(F.sum(n) for n in names)).collect():
        product[word] = values
    return np.linalg.qr(product)[0].astype(np.float32)


def longest_common_subsequence(places: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` and a text of ``size`` words.

    ``places`` maps each word of that text to the bits of its positions; a row of
    the textbook table is one integer, updated with a few operations per word.
    """
    full = (1 << size) - 1
    row = full
    for word in words:
        if bits := places.get(word):
            shared = row & bits
            row = ((row + shared) | (row - shared)) & full
    return size - row.bit_count()


def _search(rows: DataFrame, latent: LatentItems, kind, min_cosine: float, copied: float, paraphrased: float) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(latent)
    schema = StructType([rows.schema["_key"], StructField("item", kind), *StructType.fromDDL("cosine double, overlap double").fields])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        places = [_bits(w) for w in items.words]
        answers = [_bits(w[len(w) - n :]) for w, n in zip(items.words, items.answers)]
        for batch in batches:
            out: list[tuple[int, int, float, float]] = []
            done = 0
            for part in text_slices(batch, "_text"):
                out += [(done + r, i, c, o) for r, i, c, o in matches(part.column("_text"), items, places, answers)]
                done += part.num_rows
            at, which = np.array([o[0] for o in out], np.int64), [o[1] for o in out]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("_key").take(pa.array(at)),
                    pa.array([items.ids[i] for i in which], item_type),
                    pa.array([o[2] for o in out], pa.float64()),
                    pa.array([o[3] for o in out], pa.float64()),
                ],
                names=schema.names,
            )

    def matches(texts: pa.Array, items: LatentItems, places: list, answers: list) -> Iterator[tuple[int, int, float, float]]:
        blocks = _Blocks(texts, items.vocabulary)
        if not len(blocks.starts):
            return
        own = np.zeros((blocks.firsts[-1] + 1, items.axes.shape[1]), np.float32)
        own[blocks.block[blocks.starts]] = blocks.sums(items.axes, items.weights)
        row = np.repeat(np.arange(len(texts)), np.diff(blocks.firsts))
        passages = own[:-1].copy()
        inner = np.flatnonzero(row[1:] == row[:-1])
        passages[inner] += own[inner + 1]
        passages /= np.maximum(np.linalg.norm(passages, axis=1), 1e-9)[:, None]
        for some in range(0, len(items.vectors), ITEMS_PER_PASS):
            cosines = passages @ items.vectors[some : some + ITEMS_PER_PASS].T
            likeliest: dict[tuple[int, int], float] = {}  # several passages of an item can be like one of the text
            for b, v in np.argwhere(cosines >= min_cosine).tolist():
                at = b, int(items.owners[some + v])
                likeliest[at] = max(likeliest.get(at, 0.0), float(cosines[b, v]))
            for (b, i), cosine in likeliest.items():
                first, last = int(blocks.bounds[row[b]]), int(blocks.bounds[row[b] + 1])
                start = first + (b - int(blocks.firsts[row[b]])) * BLOCK_WORDS
                overlap, answered = compare(blocks.hashes, first, start, last, items.words[i], places[i], answers[i], items.answers[i])
                size = len(items.words[i])
                if overlap >= max(copied, min(1.0, 8 / size)) or (overlap >= max(paraphrased, min(1.0, 8 / size)) and answered):
                    yield int(row[b]), i, cosine, overlap

    def compare(hashes, first, start, last, item, place, answer, answer_size) -> tuple[float, bool]:
        """Overlap of an item with the words around a passage, and whether its answer is there."""
        size = len(item)
        words = hashes[max(first, start - size) : min(last, start + 2 * BLOCK_WORDS + size)].tolist()
        shifts = [k - (place[w].bit_length() - 1) for k, w in enumerate(words) if w in place and place[w].bit_count() == 1]
        if len(shifts) < 2:
            return 0.0, False
        # Where the item would begin, going by most of the words that it has once.
        begin = sorted(shifts)[len(shifts) // 2]
        near = words[max(0, begin - size // 8 - 1) : begin + size + size // 8 + 1]
        overlap = longest_common_subsequence(place, size, near) / size
        return overlap, longest_common_subsequence(answer, answer_size, near) >= 0.8 * answer_size

    item_type = to_arrow_type(kind)
    return rows.mapInArrow(search, schema)


def _bits(words: list[int]) -> dict[int, int]:
    out: dict[int, int] = {}
    for k, word in enumerate(words):
        out[word] = out.get(word, 0) | 1 << k
    return out
