"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table, which is written as
Parquet and read again for the next. All but the last return the columns of
``documents``. ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsely.llm import decontamination, jaccard_join, languages, mixing, sharding
from sparsely.llm.jobs import MIX, held_out
from sparsely.llm.tables import read_table, staged


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set each document's language from its text; texts without a letter go."""
    model = languages.train(docs.where(~held_out()))
    found = languages.identified(docs, model).where(languages.readable())
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words."""
    return jaccard_join.one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return decontamination.without_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.repeated(docs, **MIX)


def cut_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give each row its shard and its place there."""
    return sharding.sharded(docs, sharding.document_dimensions())


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
