"""From raw documents to training tokens, stage by stage.

Toxic documents go, then lines that earlier documents already have, then near
copies of documents, then documents that give away benchmark items; what is left is
encoded. Each stage gets the written result of the one before, so a stopped run can be taken
up at any stage. All but the last return the columns of their input.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.bpe import bpe_encode
from patronage.llm.contamination import find_contamination
from patronage.llm.lines import remove_repeated_lines
from patronage.llm.near_duplicates import near_duplicate_groups
from patronage.llm.queries import tokenizer_file
from patronage.llm.steps import joined
from patronage.llm.toxicity import fit_severity, score_severity
from patronage.plans.workspace import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model, fitted to the labelled ones, doesn't take for toxic."""
    model = fit_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    # Plain numbers as names, so that no column of the documents is taken for a score.
    numbered = docs.toDF(*(f"_{k}" for k in range(len(docs.columns))))
    scored = score_severity(numbered, model, text=f"_{docs.columns.index('text')}")
    return scored.where("not toxic").select(numbered.columns).toDF(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines of earlier ones. A document of such lines only stays, with an empty text."""
    numbered = docs.toDF(*(f"_{k}" for k in range(len(docs.columns))))
    key, text = (f"_{docs.columns.index(name)}" for name in ("doc_id", "text"))
    out = remove_repeated_lines(numbered, key=key, text=text).select(numbered.columns).toDF(*docs.columns)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with 80 % common five-word shingles: the one with the smallest id."""
    groups = near_duplicate_groups(docs.select("doc_id", "text"))
    return _without(docs, groups.where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, neither copied nor paraphrased."""
    found = find_contamination(docs.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with ``token_ids`` and ``n_tokens``; ``lossless`` says that decoding gives the text back."""
    return bpe_encode(docs, tokenizer_file(), verify=True)


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` less those whose ids ``rows`` has."""
    return joined(docs, written(rows.select("doc_id").distinct(), "dropped-documents"), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
