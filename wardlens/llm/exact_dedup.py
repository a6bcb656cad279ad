"""Find documents with equal texts by progressive refinement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.text import checked_broadcast, saved, whole_text, without_spaces

#: Repeated prefix hashes are broadcast (16 bytes each) up to this number; beyond it they are joined by shuffle.
BROADCAST_PREFIXES = 2_000_000


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = (), prefix_chars: int = 64) -> DataFrame:
    """One row per document with the id that stays for its text.

    Two texts are equal when they are identical after all spaces and line breaks are deleted; null
    counts as empty. Documents are first grouped by the length of that text, those of a shared
    length by a hash of its first ``prefix_chars`` characters, and only those that share both are
    hashed in full. Of equal texts the row with the longest original text stays, then the
    smallest id.

    Returns ``carry`` (columns of ``docs``, unchanged) and ``doc_id``, ``keep_id``, ``group_size``
    and ``kept``. Rows that repeat an id and its text count separately and share a decision.
    """
    text = whole_text(text_col)
    bare = without_spaces(text)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.struct(*carry).alias("carried") if carry else F.lit(None).cast("string").alias("carried"),
        F.length(text).alias("chars"),
        F.length(bare).alias("length"),
        F.xxhash64(F.length(bare), F.substring(bare, 1, prefix_chars)).alias("prefix"),
        bare.alias("bare"),
    )
    lengths = rows.groupBy("length", "prefix").count().withColumnRenamed("count", "n")
    by_prefix = saved(lengths, "text-prefixes")
    shared_lengths = by_prefix.groupBy("length").agg(F.sum("n").alias("rows")).where("rows > 1").select("length")
    repeated = saved(by_prefix.where("n > 1").join(shared_lengths, "length", "left_semi").select("prefix", F.lit(True).alias("repeated")), "repeated-prefixes")
    hashed = saved(
        rows.join(checked_broadcast(repeated, BROADCAST_PREFIXES), "prefix", "left").select(
            "doc_id", "carried", "chars", F.when(F.col("repeated"), F.unhex(F.sha2("bare", 256))).alias("digest")
        ),
        "text-hashes",
    )
    alone = hashed.where("digest is null").select("carried", "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    groups = saved(
        hashed.where("digest is not null")
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.min(F.struct((-F.col("chars")).alias("shortness"), "doc_id"))["doc_id"].alias("keep_id")),
        "text-groups",
    )
    together = hashed.where("digest is not null").join(groups, "digest").select("carried", "doc_id", "keep_id", "group_size")
    out = alone.unionByName(together).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return out.select("carried.*", "doc_id", "keep_id", "group_size", "kept") if carry else out.drop("carried")
