"""Corpus jobs over a folder of tables: each reads whole tables and returns its full result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from labelbench.llm.exact_duplicates import exact_copies
from labelbench.llm.fingerprints import compare_fingerprints
from labelbench.llm.lsh_forest import link_near_copies
from labelbench.llm.mixing import mix_sources
from labelbench.llm.near_duplicates import link_similar
from labelbench.llm.packing import pack_documents
from labelbench.llm.quality import score_quality
from labelbench.llm.repeated_lines import drop_repeated_lines
from labelbench.llm.secret_spans import find_secrets
from labelbench.llm.token_files import read_token_files, write_token_files
from labelbench.llm.toxicity import score_toxicity
from labelbench.session import shared_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_definition(folder: str | None = None) -> str:
    """The JSON definition of the byte-level tokenizer in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by the checksum of its id, whose labels no model sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def _scored(spark: SparkSession, data_dir: str, score, threshold: float) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return (score(documents(spark, data_dir), labels)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take sources by weights 5, 2, 1 in turn, to one and a half times all words, no text more than twice."""
    return (mix_sources(documents(spark, data_dir), budget=1.5, most=2.0)
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least nine in ten of their three-word shingles."""
    return link_similar(documents(spark, data_dir), words_each=3, percent=90)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays of each group sharing four in five of their word pairs."""
    return link_near_copies(documents(spark, data_dir), words_each=2, percent=80)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    return _scored(spark, data_dir, score_quality, 0.3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    return _scored(spark, data_dir, score_toxicity, 0.5)


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of passwords, keys and tokens in every document."""
    return find_secrets(documents(spark, data_dir))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to compressed files and check them from there."""
    path = f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(documents(spark, data_dir), tokenizer_definition(), path, end_id=2)
    return read_token_files(spark, path)


def copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_copies(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every document's token ids, packed into sequences of 2048."""
    return pack_documents(documents(spark, data_dir), tokenizer_definition(), window=2048, end_id=1)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of its edited text, and their likeness."""
    return compare_fingerprints(documents(spark, data_dir))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier in the corpus."""
    return drop_repeated_lines(documents(spark, data_dir))
