"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes the documents that the stage before kept, and its result is
written to the shared folder before the next one reads it, so a lost executor
or a failed stage never repeats the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockyard.llm.decontamination import without_contaminated
from dockyard.llm.line_rules import clean_by_line_rules
from dockyard.llm.mixing import mix_sources
from dockyard.llm.near_duplicates import without_near_duplicates
from dockyard.llm.repeated_text import without_repeated_text
from dockyard.llm.tables import written
from dockyard.sources.tables import read_table_files


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that break the quality rules; cut lines that a host repeats everywhere."""
    return clean_by_line_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur word for word elsewhere."""
    return without_repeated_text(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions, re-parameterised ones included."""
    return without_contaminated(docs, read_table_files(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Damp large sources, repeat small ones, and shuffle."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_text", repeated_text),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = read_table_files(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
