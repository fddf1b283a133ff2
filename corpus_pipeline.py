"""From raw documents to packed token ids: the stages of a training corpus, each stored before the next begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm import decontamination, language_mix, mixing, packing, simhash
from feedlens.sources.storage import fresh_output_dir, write_table
from feedlens.sources.tables import load_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written mainly in one language."""
    return language_mix.in_known_language(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the ``benchmark`` table."""
    return decontamination.uncontaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids."""
    return packing.packed_with(docs)


STAGES = [
    ("language", known_language),
    ("near-duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` table in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), fresh_output_dir(spark, name))
    return docs
