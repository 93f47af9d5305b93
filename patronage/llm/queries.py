"""Each operator applied to its whole table, with production parameters.

Every function takes a Spark session and the folder of the Parquet tables and
returns one DataFrame. Digest columns are derived here from the operators' own
outputs, so that results can be compared without storing texts again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.bpe import bpe_decode, bpe_encode
from patronage.llm.contamination import find_contamination
from patronage.llm.language import fit_language_dictionaries, identify_language
from patronage.llm.licenses import scan_licenses
from patronage.llm.lines import remove_repeated_lines
from patronage.llm.near_duplicates import near_duplicate_groups
from patronage.llm.passages import shared_passages
from patronage.llm.toxicity import fit_severity, score_severity
from patronage.llm.warc import header_fields, read_records, store_pages
from patronage.plans.workspace import new_run_dir


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded to BPE tokens and decoded again: token count and digests of both."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    encoded = bpe_encode(documents, tokenizer_file()).drop("text")
    return bpe_decode(encoded, tokenizer_file()).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_language(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the four fifths of labelled documents that are not held out."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    dictionaries = fit_language_dictionaries(documents.where(~held_out))
    found = identify_language(documents.drop("lang"), dictionaries)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_margin").alias("score"),
        F.col("language_accepted").alias("accepted"),
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected severity of every document, from a model fitted to the labelled ones."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = fit_severity(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_severity(documents, model).select("doc_id", "severity", "toxic")


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that earlier lines of the corpus repeat."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(documents)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group of every document under links of 85 % common three-word shingles."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(documents, words=3, percent=85)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that gives away benchmark items, with the items."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return find_contamination(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that repeat one of an earlier document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return shared_passages(documents)


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence notice of every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return scan_licenses(documents)


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """All pages written to a web archive and read back: payload, kind of record, and the record it repeats."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    folder = new_run_dir(spark, "page-archive")
    store_pages(pages, folder)
    fields = header_fields()
    return read_records(spark, folder).select(
        fields["key"].cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        fields["record_type"].alias("record_type"),
        fields["refers_to"].cast("long").alias("refers_to"),
    )
