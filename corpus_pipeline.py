"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labelbench.llm.exact_duplicates import drop_exact_copies
from labelbench.llm.mixing import mix_sources, take_mix
from labelbench.llm.near_duplicates import one_of_each
from labelbench.llm.packing import pack_documents
from labelbench.llm.queries import documents, tokenizer_definition
from labelbench.llm.staging import stage
from labelbench.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out toxic documents, as learned from the labelled ones."""
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by sharing four in five of their five-word shingles."""
    return one_of_each(docs, words_each=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return take_mix(docs, mix_sources(docs))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack token ids into sequences of 2048."""
    return pack_documents(docs, tokenizer_definition())


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = documents(spark, data_dir)
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
