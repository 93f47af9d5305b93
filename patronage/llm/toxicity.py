"""Severity of toxic text by cumulative-link ordinal regression.

A text has a grade from 0 (clean) upwards. One weighted sum over the text's
telling words serves all grades: the chance of grade k or worse is
sigmoid(sum - threshold k), with rising thresholds. The expected grade is the sum of
these chances. Features are whole words and word beginnings, so inflected and
compounded forms of an insult count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrow_columns import with_computed_columns
from patronage.llm.text_arrays import NON_WORD, text_bytes, text_slices, word_hashes

#: A feature is telling if its share among toxic rows exceeds that among others by so many standard errors.
TELLING = 6.0
#: Lengths in bytes of the word beginnings that are features besides whole words.
BEGINNINGS = (4, 5, 6, 7, 8)


@dataclass(frozen=True)
class SeverityModel:
    """Telling features (sorted hashes) with their weights, and a threshold for each grade above 0."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, sums: np.ndarray) -> np.ndarray:
        """Chance of each grade above 0, or a worse one, for each row."""
        return _sigmoid(sums[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _word_counts(
    rows: pa.RecordBatch, text: str, words: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature hash (or its place among ``words``) and weight of each distinct feature of each row.

    The weight is the logarithm of 1 plus the feature's count per thousand words.
    """
    data, offsets = text_bytes(rows.column(text))
    hashes, bounds, _, _ = word_hashes(data, offsets, NON_WORD, BEGINNINGS)
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(rows.num_rows), sizes * hashes.shape[1])
    hashes = hashes.ravel()
    if words is not None:
        likely = np.zeros(1 << 16, bool)
        likely[(words & np.uint64(0xFFFF)).astype(np.int64)] = True
        at = np.flatnonzero(likely[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        place = np.minimum(np.searchsorted(words, hashes[at]), max(len(words) - 1, 0))
        same = words[place] == hashes[at] if len(words) else np.zeros(0, bool)
        row, hashes = row[at][same], place[same].astype(np.uint64)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])])) if len(row) else np.zeros(0, np.int64)
    row, counts = row[first], np.diff(np.append(first, len(row))) if len(row) else first
    return row, hashes[first], np.log1p(1000 * counts / np.maximum(sizes[row], 1))


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    grades: int = 4,
    max_rows: int = 20_000,
    max_words: int = 256,
) -> SeverityModel:
    """Fit the model to at most ``max_rows`` labelled rows, those whose keys hash lowest.

    The model has at most ``max_words`` features: those whose share among toxic rows leads by most standard errors.

    ``label`` holds grades from 0 on. If it only says 0 or 1, the rows with 1 are
    spread over the grades 1 to ``grades`` - 1 in equal parts, by how much of their
    text is telling features. Rows without label or text are left
    out. With no row above grade 0 the model has no thresholds, and all severities are 0.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_grade"))
        .orderBy(F.xxhash64("_key"), "_key", "_grade")
        .limit(max_rows)
        .dropDuplicates(["_key"])
    )
    rows = documents.where(F.col(text).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    sample = rows.join(F.broadcast(chosen), "_key").select("_grade", "_text")

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                row, word, _ = _word_counts(part, "_text", None)
                toxic = part.column("_grade").to_numpy(zero_copy_only=False)[row] > 0
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(toxic.astype(np.int64))], names=["word", "toxic"])

    totals = {bool(r[0]): r[1] for r in sample.groupBy(F.col("_grade") > 0).count().collect()}
    toxic, clean = totals.get(True, 0), totals.get(False, 0)
    if not toxic:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0))
    seen = sample.mapInArrow(words_of, "word long, toxic long").groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    toxic_share, clean_share = F.col("t") / toxic, (F.col("n") - F.col("t")) / max(clean, 1)
    share = F.col("n") / (toxic + clean)
    error = F.sqrt(share * (1 - share) * (1 / toxic + 1 / max(clean, 1)) + 1e-9)
    lead = (toxic_share - clean_share) / error
    telling = seen.where((F.col("n") >= 3) & (lead >= TELLING) & (toxic_share >= 3 * clean_share))
    found = telling.select("word", lead.alias("lead")).orderBy(F.desc("lead"), "word").limit(max_words).collect()
    words = np.array(sorted(int(w) % (1 << 64) for w, _ in found), np.uint64)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                row, place, weight = _word_counts(part, "_text", words)
                edges = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32))
                places = pa.ListArray.from_arrays(edges, pa.array(place.astype(np.int32)))
                weights = pa.ListArray.from_arrays(edges, pa.array(weight))
                yield pa.RecordBatch.from_arrays([part.column("_grade"), places, weights], names=["grade", "place", "weight"])

    taken = sample.mapInArrow(features, "grade int, place array<int>, weight array<double>").toPandas()
    grade = taken["grade"].to_numpy(np.int64)
    x = np.zeros((len(taken), len(words)))
    for i, (place, weight) in enumerate(zip(taken["place"], taken["weight"])):
        x[i, place] = weight
    if grade.max() == 1 and grades > 2:
        held = x.sum(1)
        inner = np.quantile(held[grade == 1], np.arange(1, grades - 1) / (grades - 1))
        grade = np.where(grade == 1, 1 + np.searchsorted(inner, held), 0)
    return SeverityModel(words, *fit_cumulative_link(x, grade))


def fit_cumulative_link(x: np.ndarray, grade: np.ndarray, penalty: float = 1e-3, steps: int = 1500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds of the penalised maximum likelihood, by Adam steps over all rows."""
    levels = int(grade.max())
    shares = np.clip([(grade >= k).mean() for k in range(1, levels + 1)], 1e-4, 1 - 1e-4)
    start = np.maximum.accumulate(np.log(1 / shares - 1) + 1e-3 * np.arange(levels))
    # The first threshold is free; each next one lies exp(gap) above it, so their order holds.
    point = np.concatenate([np.zeros(x.shape[1]), start[:1], np.log(np.diff(start) + 1e-2)])
    mean, square = np.zeros_like(point), np.zeros_like(point)
    rows, n = np.arange(len(grade)), x.shape[1]
    for step in range(1, steps + 1):
        gaps = np.exp(point[n + 1 :])
        thresholds = point[n] + np.concatenate([[0], np.cumsum(gaps)])
        above = np.hstack([np.ones((len(x), 1)), _sigmoid((x @ point[:n])[:, None] - thresholds), np.zeros((len(x), 1))])
        slope = above * (1 - above)
        chance = np.maximum(above[rows, grade] - above[rows, grade + 1], 1e-12)
        by_sum = (slope[rows, grade] - slope[rows, grade + 1]) / chance
        by_threshold = np.zeros((len(x), levels + 2))
        by_threshold[rows, grade] -= slope[rows, grade] / chance
        by_threshold[rows, grade + 1] += slope[rows, grade + 1] / chance
        tail = by_threshold[:, 1:-1].mean(0)[::-1].cumsum()[::-1]
        gradient = np.concatenate([x.T @ by_sum / len(x) - penalty * point[:n], tail[:1], tail[1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        point = point + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return point[:n], point[n] + np.concatenate([[0], np.cumsum(np.exp(point[n + 1 :]))])


def score_severity(df: DataFrame, model: SeverityModel, text: str = "text", reject_from: float = 0.5) -> DataFrame:
    """``df`` with ``severity`` (expected grade) and ``toxic`` (chance of any grade above 0 is ``reject_from`` or more).

    A null text counts as empty; texts without telling words get the severity that the thresholds alone imply.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(rows: pa.RecordBatch) -> list[pa.Array]:
        fitted = shared.value
        row, place, weight = _word_counts(rows, text, fitted.words)
        sums = np.bincount(row, fitted.weights[place.astype(np.int64)] * weight, rows.num_rows)
        chances = fitted.chances(sums)
        toxic = chances[:, 0] >= reject_from if chances.shape[1] else np.zeros(rows.num_rows, bool)
        return [pa.array(chances.sum(1)), pa.array(toxic)]

    return with_computed_columns(df, text, "severity double, toxic boolean", score)
