"""Language identification by compression.

Each language has a dictionary: raw sample text that zstandard may copy from.
A text compresses best with the dictionary whose words it shares, so the
language with the smallest compressed size wins. Texts are compressed in blocks,
so a long text keeps leaning on the dictionary instead of on itself.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.arrow_columns import with_computed_columns

#: Returned for texts without any letter.
UNDETERMINED = "und"
BLOCK_BYTES = 4096
_LETTER = regex.compile(r"\p{L}")


def fit_language_dictionaries(
    df: DataFrame,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
    samples: int = 512,
    sample_chars: int = 400,
) -> dict[str, bytes]:
    """A dictionary of raw text for every language of the labelled rows, the most frequent first.

    The fit reads a bounded sample: from each language the ``samples`` rows whose
    keys hash lowest, and of each the first ``sample_chars`` characters from its
    first quarter on. Rows without text, language or key don't count; without any other row there are no dictionaries.
    """
    labelled = df.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    counts = labelled.groupBy(language).count().orderBy(F.desc("count"), language).collect()
    if not counts:
        return {}
    # Keys that hash low enough for a place among the lowest; the rest needn't be shuffled.
    share = F.create_map(*(F.lit(x) for name, n in counts for x in (name, min(1.0, 4 * samples / n))))
    low = F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share[F.col(language)] * 1_000_000
    order = Window.partitionBy(language).orderBy(F.pmod(F.xxhash64(key), F.lit(1_000_000)), key)
    chosen = (
        labelled.where(low)
        .select(key, language)
        .withColumn("_place", F.row_number().over(order))
        .where(F.col("_place") <= samples)
        .select(F.col(key).alias("_key"))
        .distinct()
    )
    part = F.substring(text, (F.length(text) / 4).cast("int") + F.lit(1), F.lit(sample_chars))
    rows = (
        labelled.join(F.broadcast(chosen), F.col(key) == F.col("_key"))
        .select(F.col(language), part.alias("part"))
        .orderBy(language, F.xxhash64("part"), "part")
        .limit(samples * 1000)
        .collect()
    )
    pieces: dict[str, list[str]] = {}
    for name, sample in rows:
        pieces.setdefault(name, []).append(sample)
    return {name: "\n".join(pieces[name]).encode() for name, _ in counts if name in pieces}


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...], level: int) -> list[zstandard.ZstdCompressor]:
    out = []
    for _, sample in dictionaries:
        shared = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(level=level)
        out.append(zstandard.ZstdCompressor(level=level, dict_data=shared, write_content_size=False, write_checksum=False))
    return out


def identify_language(
    df: DataFrame, dictionaries: dict[str, bytes], text: str = "text", min_margin: float = 0.01, level: int = 7
) -> DataFrame:
    """``df`` with ``language``, ``language_margin`` and ``language_accepted``.

    ``language`` is the name whose dictionary gives the smallest size; of equals,
    as for texts of a word or two, the first in ``dictionaries``. ``language_margin`` is the share by which the runner-up
    is larger, 0 to 1. A margin under ``min_margin`` is too narrow to trust:
    ``language_accepted`` is then false. Null texts and texts without a letter
    get language ``und``, margin 0, not accepted; so do all texts if there are no dictionaries.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple(dictionaries.items()))

    def identify(rows: pa.RecordBatch) -> list[pa.Array]:
        compressors = _compressors(shared.value, level)
        names, margins = [], []
        for value in rows.column(text).to_pylist():
            if not compressors or not value or not _LETTER.search(value):
                names.append(UNDETERMINED)
                margins.append(0.0)
                continue
            data = value.encode()
            blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            sizes = [sum(len(c.compress(b)) for b in blocks) for c in compressors]
            best, *others = sorted(sizes)
            names.append(shared.value[sizes.index(best)][0])
            margins.append((others[0] - best) / others[0] if others else 1.0)
        return [
            pa.array(names, pa.string()),
            pa.array(margins, pa.float64()),
            pa.array([n != UNDETERMINED and m >= min_margin for n, m in zip(names, margins)], pa.bool_()),
        ]

    return with_computed_columns(
        df, text, "language string, language_margin double, language_accepted boolean", identify
    )
