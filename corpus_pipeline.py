"""From raw documents to packed training sequences: a chain of stages, each stored before the next begins.

Every stage takes ``(spark, docs, tables)`` and returns a table: ``docs`` is what
the stage before it kept, ``tables`` the folder of the other inputs. All but the
last return the columns of the documents table, whatever others it has besides
those that the stages read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundsweep.llm import decontamination, near_duplicates, packing, personal_data, quality_rules
from groundsweep.llm.tokens import default_tokenizer
from groundsweep.sources.tables import read_table, stored


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
READ = ("doc_id", "text", "lang", "source", "n_chars")


def keeping_columns(stage: Stage) -> Stage:
    """Give the columns that no stage reads neutral names during the stage, so that none of its own can replace them."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        names = [name if name in READ else f"aside_{n}" for n, name in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), tables).select(*names).toDF(*docs.columns)

    return run


@keeping_columns
def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the fixed rules or lie beyond the limits of their language and source."""
    measured = quality_rules.with_measures(docs.select("lang", "source", "text")).drop("text")
    limits = stored(quality_rules.adaptive_limits(measured), "quality_rules")
    judged = quality_rules.judge(quality_rules.with_measures(docs), limits)
    return judged.where("kept")


@keeping_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once."""
    return near_duplicates.without_near_duplicates(docs)


@keeping_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_benchmark(docs, read_table(spark, tables, "benchmark"))


@keeping_columns
def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data, plain or disguised, by the name of its kind."""
    clean = personal_data.with_personal_data(docs, redacted=True)
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the documents and place them in training sequences; ``packing.training_sequences`` puts the ids together."""
    return packing.packed(packing.token_pieces(docs, default_tokenizer(), with_ids=True))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus/{name.replace(' ', '_')}")
    return docs
