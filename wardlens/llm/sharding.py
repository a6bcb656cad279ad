"""Assign records to weighted shards by rendezvous hashing, and number the records of a shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to n-1) that wins the record's draw.

    Each shard draws a number for the key from a hash of both; shard ``j`` wins with probability
    ``weights[j] / sum(weights)``. A draw depends on no other shard, so a new shard takes records
    only into itself, and a removed one gives up only its own. Records with a null key share one
    draw and so one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    draws = []
    for shard, weight in enumerate(weights):
        # 53 hash bits as a number strictly between 0 and 1
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(2**53)
        draws.append(F.struct((-F.lit(float(weight)) / F.ln(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    return draws[0]["shard"] if len(draws) == 1 else F.greatest(*draws)["shard"]


def number_within(df: DataFrame, group: str, order: Sequence[str], name: str, pieces: int = 1024) -> DataFrame:
    """``df`` with ``name``: each row's number within its ``group``, gapless from 0.

    Rows of a group are dealt over ``pieces`` by a hash of the first ``order`` column and numbered
    piece by piece, so no task sees a whole group. The pieces' offsets are at most
    ``pieces`` rows per group; ``group`` must have few values, such as shards.
    """
    piece = f"{name}_piece"
    dealt = df.withColumn(piece, F.pmod(F.xxhash64(order[0]), F.lit(pieces)).cast("int"))
    before = Window.partitionBy(group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(group, piece).count().select(group, piece, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(f"{name}_offset"))
    within = Window.partitionBy(group, piece).orderBy(*order)
    numbered = dealt.withColumn(name, F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(offsets), [group, piece]).withColumn(name, F.col(name) + F.col(f"{name}_offset")).drop(piece, f"{name}_offset")


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", weights: Sequence[float] = (1.0,) * 8, added_weight: float = 1.0) -> DataFrame:
    """One row per document: its id, size, text checksum, shard, slot in the shard, and the shard
    it would have after one more shard of ``added_weight`` joins.

    Size is the text's UTF-8 bytes plus 1, so a null or empty text has size 1. Repeated rows get
    the same shard and separate slots. Other columns of ``docs`` are not read.
    """
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col(id_col), weights).alias("shard"),
        rendezvous_shard(F.col(id_col), [*weights, added_weight]).alias("grown_shard"),
    )
    return number_within(rows, "shard", ["doc_id", "text_crc32", "size"], "slot")
