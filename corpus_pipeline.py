"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, folder) and gets what the stage before it kept, written as Parquet
and read again. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import line_dedup, near_dedup, packing, private_data, quality_rules
from wardlens.llm.text import checked_broadcast, delete_saved, noting_saved, saved

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Scratch tables of the last stage that ran.
_scratch: list[str] = []


def _stage(function: Stage) -> Stage:
    """A stage first deletes the scratch tables of the one before it, whose result is written by then."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        delete_saved(spark, _scratch)
        with noting_saved(_scratch):
            return function(spark, docs, folder)

    return run_stage


@_stage
def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the fixed checks or the rules learned from the folder's labels reject."""
    judged, _ = quality_rules.judge(docs, spark.read.parquet(f"{folder}/labels.parquet"), carry=docs.columns)
    return judged.where("kept").select("doc.*")


@_stage
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove long lines that five documents share, except in the last document that has them."""
    return line_dedup.drop_repeated_lines(docs).select("doc.*")


@_stage
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the longest document of each group of near copies, the smallest id first.

    The longest one still has the lines that were taken from the others as repeated.
    """
    groups = near_dedup.near_groups(docs, words=3, max_bits=2)
    lengths = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"))
    size = F.struct("chars", (-F.col("doc_id")).alias("first"))
    best = groups.join(lengths, "doc_id").groupBy("component_id").agg(F.max_by("doc_id", size).alias("best"), F.count("*").alias("n")).where("n > 1")
    copies = groups.join(checked_broadcast(saved(best, "longest-copies")), "component_id").where("doc_id <> best").select("doc_id")
    return docs.join(checked_broadcast(saved(copies, "near-copies")), "doc_id", "left_anti").select(docs.columns)


@_stage
def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    return private_data.replace_private_data(docs, private_data.session_key(spark)).select("doc.*")


@_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens, with their token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("private data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents. Only the last stage's table stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    earlier: list[str] = []
    for name, stage in STAGES:
        result: list[str] = []
        rows = stage(spark, docs, folder)
        with noting_saved(result):
            docs = saved(rows, name.replace(" ", "-"))
        delete_saved(spark, earlier)
        earlier = result
    delete_saved(spark, _scratch)
    return docs
